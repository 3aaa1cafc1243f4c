"""Hand-worked cases of the loading rules: strict answers, load order over several calls, exact ages, safe publishing.

All answers, batches and rates here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import merge, payloads, quality
from ratewise.plans import replay
from ratewise.sinks import catalog, raw_table

DAY = dt.date(2026, 5, 4)
UTC = dt.timezone.utc

BODIES = {
    '{"observations": [{"d": "2026-05-04", "A": {"v": " 1.5 "}}]}': None,
    '{"observations": [{"d": "2026-05-04", "A": {"v": 1e-3}}], "other": "{}"}': None,
    '{}': None,
    '{} trailing': "not_json",
    '{} {}': "not_json",
    '{}, {}': "not_json",
    "{'observations': []}": "not_json",
    '{"observations": [], "observations": []}': None,
    '   ': "not_json",
    '[{}]': "not_json",
    '{"observations": "[]"}': "bad_observations",
    '{"observations": null}': "bad_observations",
    '{"observations": ["{}"]}': "bad_observations",
    '{"observations": [null]}': "bad_observations",
    '{"observations": [{"d": "2026-05-04", "A": "{\\"v\\": 1}"}]}': "bad_cell",
    '{"observations": [{"d": "2026-05-04", "A": null}]}': "bad_cell",
    '{"observations": [{"d": "2026-02-30", "A": {"v": 1}}]}': "bad_date",
    '{"observations": [{"d": "2026-05-04", "A": {"v": {"v": 1}}}]}': "bad_value",
    '{"observations": [{"d": "2026-05-04", "A": {"v": true}}]}': "bad_value",
}


def test_only_well_formed_answers_are_used(spark):
    made = spark.createDataFrame([(k, 200, "A", b) for k, b in enumerate(BODIES)], "payload_id long, http_status int, series_id string, body string")
    for name in ("request_id", "start_date", "end_date", "fetched_at"):
        made = made.withColumn(name, F.lit(None).cast(schemas.PAYLOADS[name].dataType))
    judged = payloads.judge(made).persist()
    reasons = {r.payload_id: r.reason for r in judged.select("payload_id", "reason").collect()}
    assert {b: reasons[k] for k, b in enumerate(BODIES)} == BODIES
    assert sorted(r.value for r in payloads.normalize(judged).collect()) == [0.001, 1.5]


def _batches(spark, *rows):
    """Rows of (batch_id, hour of loading, value), all for one series and day."""
    made = [(b, "A", DAY, float(v), dt.datetime(2026, 5, 5, hour, tzinfo=UTC), "rates_api") for b, hour, v in rows]
    return spark.createDataFrame(made, schemas.STAGE_BATCHES)


def test_a_late_batch_does_not_replace_a_newer_one(spark, tmp_path):
    newer, late, newest = (2, 9, 2.0), (3, 8, 1.0), (1, 10, 3.0)
    raw, log = f"{tmp_path}/raw", f"{tmp_path}/log"
    value = lambda: [r.value for r in raw_table.read(spark, raw).collect()]
    replay.apply_batches(spark, raw, _batches(spark, newer), log)
    replay.apply_batches(spark, raw, _batches(spark, newer, late), log)
    assert value() == [2.0]
    replay.apply_batches(spark, raw, _batches(spark, newer, late, newest), log)
    assert value() == [3.0]


def test_a_rejected_batch_is_listed_once(spark, tmp_path):
    stage = _batches(spark, (1, 8, 1.0), (2, 9, 2.0), (2, 9, 5.0))
    for _ in range(3):
        replay.apply_batches(spark, f"{tmp_path}/raw", stage, f"{tmp_path}/log")
    assert spark.read.parquet(f"{tmp_path}/log/rejected").count() == 1
    assert [r.batch_id for r in replay.rejected(spark, f"{tmp_path}/log").collect()] == [2]
    assert [r.value for r in raw_table.read(spark, f"{tmp_path}/raw").collect()] == [1.0]


def test_status_follows_the_exact_age(spark):
    now = dt.datetime(2026, 7, 15, tzinfo=UTC)
    ages = [dt.timedelta(days=2), dt.timedelta(days=2, milliseconds=500), dt.timedelta(days=7), dt.timedelta(days=7, microseconds=1)]
    made = spark.createDataFrame([(f"S{k}", now - age) for k, age in enumerate(ages)], "series_id string, ingested_at timestamp")
    names = spark.createDataFrame([(f"S{k}",) for k in range(5)], "series_id string")
    got = {r.series_id: r.status for r in quality.series_freshness(names, made, now).collect()}
    assert got == {"S0": "pass", "S1": "warn", "S2": "warn", "S3": "error", "S4": "error"}


def test_revisions_per_series(spark):
    nan = float("nan")
    days = [DAY + dt.timedelta(days=k) for k in range(6)]
    stored = [("A", days[0], 1.0), ("A", days[0], 4.0), ("A", days[1], nan), ("A", days[2], 5.0), ("A", None, 9.0),
              ("B", days[3], None), ("C", days[4], 7.0), ("C", days[5], nan)]
    staged = [("A", days[0], 2.0), ("A", days[1], nan), ("A", days[2], 5.0), ("A", days[2], 5.5),
              ("B", days[3], 1.0), ("C", days[4], 7.0), ("C", days[5], nan)]
    raw = spark.createDataFrame(stored, "series_id string, observation_date date, value double")
    stage = spark.createDataFrame(staged, "series_id string, observation_date date, value double")
    got = {tuple(r) for r in merge.revision_summary(stage, raw).collect()}
    assert got == {("A", 2, 2.0), ("B", 1, None)}


def test_a_failed_rebuild_leaves_the_published_table(spark, tmp_path):
    name = "publishing_test.rates"
    catalog.publish_table(spark.range(3), name, f"{tmp_path}/first", f"{tmp_path}")
    with pytest.raises(Exception):
        catalog.publish_table(spark.range(5).select(F.raise_error(F.lit("stop")).alias("id")), name, f"{tmp_path}/second", f"{tmp_path}")
    assert spark.table(name).count() == 3
    assert catalog.publish_table(spark.range(5), name, f"{tmp_path}/third", f"{tmp_path}").count() == 5


def test_files_of_a_split_year_hold_different_series(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.format_string("S%03d", F.col("id") % 200).alias("series_id"), F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") / 200).cast("int")).alias("observation_date"),
        F.rand(1).alias("value"), F.lit(None).cast("timestamp").alias("ingested_at"), F.lit("made up").alias("source"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        raw_table.write_by_year(rows, f"{tmp_path}/raw")
    finally:
        spark.conf.set(setting, before)
    files = (raw_table.read(spark, f"{tmp_path}/raw").groupBy(F.input_file_name().alias("file"))
             .agg(F.min("series_id").alias("low"), F.max("series_id").alias("high")).orderBy("low", "high").collect())
    assert len(files) > 1 and all(a.high <= b.low for a, b in zip(files, files[1:]))
