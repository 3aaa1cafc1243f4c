"""Small hand-checked cases: features, ranges, upsert, checks and freshness."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import features as feat
from ratewise.operators import merge as M
from ratewise.operators import quality, reports, requests as R, staging
from ratewise.sinks import raw_table

D = dt.date
UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2024, 1, 20, tzinfo=UTC)

# (series_id, date, value, daily_change, pct_change, ma_7, rolling_std_14), rounded to 6 decimals.
FEATURES = [
    ("FXUSDCAD", D(2023, 12, 20), 1.0, None, None, 1.0, 0.0),
    ("FXUSDCAD", D(2023, 12, 21), 2.0, 1.0, 1.0, 1.5, 0.5),
    ("FXUSDCAD", D(2023, 12, 22), 3.0, 1.0, 0.5, 2.0, 0.816497),
    ("FXUSDCAD", D(2023, 12, 27), 4.0, 1.0, 0.333333, 2.5, 1.118034),
    ("FXUSDCAD", D(2023, 12, 28), 5.0, 1.0, 0.25, 3.0, 1.414214),
    ("FXUSDCAD", D(2023, 12, 29), 6.0, 1.0, 0.2, 3.5, 1.707825),
    ("FXUSDCAD", D(2024, 1, 2), 7.0, 1.0, 0.166667, 4.0, 2.0),
    ("FXUSDCAD", D(2024, 1, 3), 8.0, 1.0, 0.142857, 5.0, 2.291288),
    ("FXUSDCAD", D(2024, 1, 4), 9.0, 1.0, 0.125, 6.0, 2.581989),
    ("FXUSDCAD", D(2024, 1, 5), 10.0, 1.0, 0.111111, 7.0, 2.872281),
    ("FXUSDCAD", D(2024, 1, 8), 11.0, 1.0, 0.1, 8.0, 3.162278),
    ("FXUSDCAD", D(2024, 1, 9), 12.0, 1.0, 0.090909, 9.0, 3.452053),
    ("FXUSDCAD", D(2024, 1, 10), 13.0, 1.0, 0.083333, 10.0, 3.741657),
    ("FXUSDCAD", D(2024, 1, 11), 14.0, 1.0, 0.076923, 11.0, 4.031129),
    ("FXUSDCAD", D(2024, 1, 12), 15.0, 1.0, 0.071429, 12.0, 4.031129),
    ("FXUSDCAD", D(2024, 1, 15), 16.0, 1.0, 0.066667, 13.0, 4.031129),
    ("FXEURCAD", D(2024, 1, 2), 2.0, None, None, 2.0, 0.0),
    ("FXEURCAD", D(2024, 1, 3), 0.0, -2.0, -1.0, 1.0, 1.0),
    ("FXEURCAD", D(2024, 1, 4), 4.0, 4.0, None, 2.0, 1.632993),
    ("FXGBPCAD", D(2024, 1, 2), 1.5, None, None, 1.5, 0.0),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def _feature_input(extra=()):
    rows = [(s, d, v, T0, "a") for s, d, v, *_ in FEATURES] + list(extra)
    random.Random(11).shuffle(rows)
    return rows


def _r6(x):
    return None if x is None else round(x, 6) + 0.0


def _features(spark, rows):
    reduced = staging.latest_per_key(staging.staging(_raw(spark, rows).repartition(3)))
    return feat.features(reduced)


def test_features_golden(spark):
    got = {(r["series_id"], r["observation_date"]): tuple(_r6(r[c]) for c in
           ("value", "daily_change", "pct_change", "ma_7", "rolling_std_14"))
           for r in _features(spark, _feature_input()).collect()}
    assert got == {(s, d): tuple(_r6(x) for x in rest) for s, d, *rest in FEATURES}


def test_null_value_row_changes_nothing(spark):
    base = sorted(map(tuple, _features(spark, _feature_input()).collect()))
    more = sorted(map(tuple, _features(spark, _feature_input([("FXUSDCAD", D(2023, 12, 26), None, T0, "a")])).collect()))
    assert base == more


def test_reduction_keeps_latest_load_then_greatest_value(spark):
    rows = [("FXA", D(2024, 1, 2), 1.0, T0, "a"), ("FXA", D(2024, 1, 2), 2.0, None, "a"),
            ("FXA", D(2024, 1, 3), 1.0, T1, "a"), ("FXA", D(2024, 1, 3), float("nan"), T1, "a"),
            ("FXA", D(2024, 1, 4), 5.0, None, "a"), ("FXA", D(2024, 1, 4), 3.0, None, "b")]
    got = {r["observation_date"]: r["value"] for r in staging.latest_per_key(_raw(spark, rows)).collect()}
    assert got[D(2024, 1, 2)] == 1.0 and got[D(2024, 1, 3)] != got[D(2024, 1, 3)] and got[D(2024, 1, 4)] == 5.0


def test_yearly_volatility_golden(spark):
    got = [(r["year"], round(r["avg_volatility"], 6)) for r in
           reports.yearly_volatility(_features(spark, _feature_input())).collect()]
    assert got == [(2023, 0.926095), (2024, 2.487709)]


def test_ranges_golden(spark):
    raw = _raw(spark, [("FXUSDCAD", D(2024, 1, 5), 1.0, T0, "a"), ("FXUSDCAD", D(2024, 1, 4), None, T0, "a"),
                       ("FXEURCAD", D(2024, 1, 10), None, T0, "a"), ("fxgbpcad", D(2024, 1, 9), 1.0, T0, "a"),
                       (None, D(2025, 1, 1), 1.0, T0, "a")])
    req = spark.createDataFrame(
        [(1, 10, T0, None, "FXUSDCAD", 0, None, None, D(2024, 1, 10)),
         (2, 10, T0, None, "FXEURCAD", 1, "2020-01-01", "", D(2024, 1, 10)),
         (3, 10, T0, None, "FXGBPCAD", 2, None, None, D(2024, 1, 10)),
         (4, 10, T0, None, "FXGBPCAD", 3, None, None, D(2024, 1, 10)),
         (5, 20, T0, "backfill", "FXUSDCAD", 0, None, "", D(2024, 1, 10)),
         (6, 30, T0, "backfill", "FXUSDCAD", 0, "2024-02-30", None, D(2024, 1, 10)),
         (7, 40, T0, "Backfill", "FXUSDCAD", 0, None, None, D(2024, 1, 10)),
         (8, 50, T0, "backfill", "FXUSDCAD", 0, "2024-03-01", "2024-01-01", D(2024, 1, 10))],
        schemas.REQUESTS)
    valid = R.validate_requests(req)
    reasons = {r["request_id"]: r["reason"] for r in valid.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "repeated_series", 5: None, 6: "bad_date", 7: "bad_mode", 8: None}
    inc = {r["request_id"]: (r["max_date"], r["start_date"], r["end_date"])
           for r in R.incremental_ranges(valid, raw).collect()}
    assert inc == {1: (D(2024, 1, 5), D(2024, 1, 6), D(2024, 1, 10)),
                   2: (D(2024, 1, 10), D(2024, 1, 11), D(2024, 1, 10)),
                   3: (None, D(2019, 1, 1), D(2024, 1, 10))}
    bf = {r["request_id"]: (r["start_date"], r["end_date"], r["fetchable"]) for r in R.backfill_ranges(valid).collect()}
    assert bf == {5: (D(2019, 1, 1), D(2024, 1, 10), True), 8: (D(2024, 3, 1), D(2024, 1, 1), False)}


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_upsert_golden(spark, tmp_path):
    path = str(tmp_path / "raw")
    raw = _raw(spark, [("FXUSDCAD", D(2023, 12, 29), 1.20, T0, "a"), ("FXUSDCAD", D(2024, 1, 2), 1.25, T0, "a"),
                       ("FXUSDCAD", D(2024, 1, 3), 1.27, T0, "a"), ("FXUSDCAD", D(2024, 1, 3), 1.99, T0, "a"),
                       ("FXEURCAD", D(2024, 1, 2), 1.50, T0, "a"), (None, D(2024, 1, 2), 9.0, T0, "a")])
    batch = _raw(spark, [("FXUSDCAD", D(2024, 1, 2), 1.26, T1, "b"), ("FXUSDCAD", D(2024, 1, 3), 1.27, T1, "b"),
                         ("FXUSDCAD", D(2024, 1, 4), 1.28, T1, "b")])
    assert raw_table.upsert(spark, path, spark.createDataFrame([], schemas.RAW)) == []
    assert not raw_table.exists(spark, path)
    first = str(tmp_path / "fresh")
    raw_table.upsert(spark, first, batch)  # a missing table is created from the batch
    assert raw_table.read(spark, first).count() == 3
    raw_table.write_by_year(raw, path)
    before = _files(path)
    assert raw_table.upsert(spark, path, batch) == [2024]
    after = _files(path)
    old_2023 = {p: m for p, m in before.items() if "obs_year=2023" in p}
    assert old_2023 and all(after.get(p) == m for p, m in old_2023.items())
    expected = sorted([
        ("FXUSDCAD", D(2023, 12, 29), 1.20, "a"), ("FXUSDCAD", D(2024, 1, 2), 1.26, "b"),
        ("FXUSDCAD", D(2024, 1, 3), 1.27, "b"), ("FXUSDCAD", D(2024, 1, 4), 1.28, "b"),
        ("FXEURCAD", D(2024, 1, 2), 1.50, "a"), (None, D(2024, 1, 2), 9.0, "a")],
        key=repr)

    def table():
        return sorted(((r[0], r[1], r[2], r[4]) for r in raw_table.read(spark, path).collect()), key=repr)

    assert table() == expected
    raw_table.upsert(spark, path, batch)  # a replay changes nothing
    assert table() == expected
    with pytest.raises(ValueError):
        raw_table.upsert(spark, path, _raw(spark, [(None, D(2024, 1, 2), 7.0, T1, "b")]))
    assert table() == expected


def test_repeated_batch_key_is_rejected(spark):
    stage = spark.createDataFrame(
        [(1, "FXA", D(2024, 1, 2), 1.0, T0, "s"), (1, "FXA", D(2024, 1, 2), 2.0, T0, "s"),
         (2, "FXA", D(2024, 1, 3), float("nan"), T1, "s"), (2, "FXA", D(2024, 1, 3), float("nan"), T1, "s"),
         (3, "FXA", D(2024, 1, 4), 0.0, T1, "s"), (3, "FXA", D(2024, 1, 4), -0.0, T1, "s")],
        schemas.STAGE_BATCHES)
    assert [r["batch_id"] for r in M.rejected_batches(stage).collect()] == [1]
    conflicts = [(r["batch_id"], r["n_rows"], r["n_values"]) for r in M.batch_key_conflicts(stage).collect()]
    assert conflicts == [(1, 2, 2)]
    # The current batch (latest load) is 3 or 2 (same time, larger id wins): batch 3, conflict-free.
    raw = _raw(spark, [("FXA", D(2024, 1, 2), 5.0, T0, "a")])
    got = sorted(((r[0], r[1], r[4]) for r in M.upsert_current(raw, stage).collect()), key=repr)
    assert got == [("FXA", D(2024, 1, 2), "a"), ("FXA", D(2024, 1, 4), "s")]
    # Replaying all: batch 1 is rejected whole, batches 2 and 3 are applied.
    got = sorted(((r[0], r[1], r[4]) for r in M.replay(raw, stage).collect()), key=repr)
    assert got == [("FXA", D(2024, 1, 2), "a"), ("FXA", D(2024, 1, 3), "s"), ("FXA", D(2024, 1, 4), "s")]


CHECK_ROWS = [("FXUSDCAD", D(2024, 1, 2), 1.25), ("FXUSDCAD", D(2024, 1, 2), 1.26), ("FXJPYCAD", D(2024, 1, 2), 0.01),
              (None, D(2024, 1, 3), 1.0), ("FXEURCAD", None, 1.5), ("FXGBPCAD", D(2024, 1, 3), None)]


def test_checks_on_dirty_rows(spark):
    df = _raw(spark, [(s, d, v, T0, "a") for s, d, v in CHECK_ROWS])
    nulls = {r["column_name"]: r["failures"] for r in quality.null_counts(df, staging.REQUIRED).collect()}
    assert nulls == {"series_id": 1, "observation_date": 1, "value": 1}
    bad = {r["series_id"]: r["n_rows"] for r in quality.unexpected_values(df, "series_id", ("FXUSDCAD", "FXEURCAD", "FXGBPCAD")).collect()}
    assert bad == {"FXJPYCAD": 1}
    dups = [(r[0], r[1], r[2]) for r in quality.repeated_keys(df, ("series_id", "observation_date")).collect()]
    assert dups == [("FXUSDCAD", D(2024, 1, 2), 2)]
    report = {(r[0], r[1], r[2]): (r[3], r[4]) for r in quality.check_report(df, staging.daily_rates(df)).collect()}
    assert report[("staging", "not_null", "series_id")] == (1, "fail")
    assert report[("staging", "accepted_values", "series_id")] == (1, "fail")
    assert report[("daily_rates", "unique_combination", "observation_date,series_id")] == (1, "fail")
    assert report[("daily_rates", "not_null", "value")] == (1, "fail")


@pytest.mark.parametrize("now,status", [
    (dt.datetime(2024, 1, 3, 0, 0, 0, tzinfo=UTC), "pass"),
    (dt.datetime(2024, 1, 3, 0, 0, 1, tzinfo=UTC), "warn"),
    (dt.datetime(2024, 1, 8, 0, 0, 0, tzinfo=UTC), "warn"),
    (dt.datetime(2024, 1, 8, 0, 0, 1, tzinfo=UTC), "error"),
])
def test_freshness_boundaries(spark, now, status):
    df = _raw(spark, [("FXA", D(2024, 1, 1), 1.0, T0, "a"), ("FXA", D(2023, 1, 1), 1.0, None, "a")])
    row = quality.freshness(df, now).collect()
    assert len(row) == 1 and row[0]["status"] == status


def test_freshness_of_empty_table_is_error(spark):
    row = quality.freshness(_raw(spark, []), T0).collect()
    assert [(r["newest_ingested_at"], r["age_seconds"], r["status"]) for r in row] == [(None, None, "error")]


def test_conflict_counts_against_brute_force(spark):
    rng = random.Random(3)
    pool = [1.0, 2.0, 2.5, float("nan"), 0.0, -0.0, 7.25]
    rows = [(rng.randint(1, 4), rng.choice(["FXA", "FXB"]), D(2024, 1, rng.randint(1, 3)), rng.choice(pool), T0, "s")
            for _ in range(600)]
    expected = {}
    for b, s, d, v, _, _ in rows:
        canon = "nan" if v != v else (0.0 if v == 0 else v)
        n, vals = expected.get((b, s, d), (0, set()))
        expected[(b, s, d)] = (n + 1, vals | {canon})
    expected = {k: (n, len(v)) for k, (n, v) in expected.items() if len(v) > 1}
    stage = spark.createDataFrame(rows, schemas.STAGE_BATCHES)
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in M.batch_key_conflicts(stage).collect()}
    assert got == expected


def test_raw_scan_fails_on_missing_or_retyped_column(spark, tmp_path):
    from ratewise.sources.tables import read_raw
    good = _raw(spark, [("FXA", D(2024, 1, 2), 1.0, T0, "a")])
    good.write.parquet(str(tmp_path / "good"))
    assert read_raw(spark, str(tmp_path / "good")).columns == list(schemas.RAW.fieldNames())
    good.drop("source").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="missing column source"):
        read_raw(spark, str(tmp_path / "missing"))
    good.withColumn("value", F.col("value").cast("string")).write.parquet(str(tmp_path / "retyped"))
    with pytest.raises(ValueError, match="column value is string"):
        read_raw(spark, str(tmp_path / "retyped"))
