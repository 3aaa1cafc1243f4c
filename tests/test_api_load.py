"""Loads from recorded API answers against a plain-Python reading of the same rules."""

import datetime as dt
import os

import pytest

from ratewise import schemas
from ratewise.jobs import api, loading
from ratewise.operators import features as feat
from ratewise.operators import reconcile, staging
from ratewise.plans import api_load
from ratewise.sinks import raw_table
from ratewise.sources.recorded import fetch_recorded
from ratewise.sources.tables import read_observations, read_table
from tests.payload_rules import judge

UTC = dt.timezone.utc
DAY = dt.date


def plain(rows):
    """Rows as comparable text: NaN equals NaN."""
    return sorted(map(repr, map(tuple, rows)))


def api_values(answers):
    """{(series, date): value} of all usable answers, the last recording winning."""
    best = {}
    for a in answers:
        _, _, rows = judge(a.http_status, a.body, a.series_id)
        for place, (day, value) in enumerate(rows or []):
            key, rank = (a.series_id, day), (a.recorded_at, a.answer_id, place)
            if a.start_date <= day <= a.end_date and (key not in best or rank > best[key][0]):
                best[key] = (rank, value)
    return {key: value for key, (_, value) in best.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    """A table folder, its raw rows, its catalog's series and the API's values."""
    folder = os.path.join(data_root, request.param)
    raw = [tuple(r) for r in read_observations(spark, folder).collect()]
    series = {r.series_id for r in read_table(spark, folder, "rate_series").collect()}
    return folder, raw, series, api_values(read_table(spark, folder, "api_answers").collect())


def test_each_run_day_starts_after_the_last(spark, tables):
    folder, table, series, values = tables
    for day in map(DAY.fromisoformat, api.RUN_DAYS):
        marks = {}
        for s, d, *_ in table:
            if s is not None and d is not None:
                marks[s] = max(d, marks.get(s, d))
        table = table + [(s, d, v, dt.datetime(day.year, day.month, day.day), "rates_api") for (s, d), v in values.items()
                         if s in series and (d > marks[s] if s in marks else d >= DAY(2019, 1, 1)) and d <= day]
    assert plain(api.load_from_api(spark, folder).collect()) == plain(table)


def test_backfill_restates_the_range_and_publishes_in_the_namespace(spark, tables):
    folder, raw, series, values = tables
    start, end = DAY(2024, 3, 1), DAY(2026, 7, 15)
    chosen = sorted(series)[:2]
    new = {k: v for k, v in values.items() if k[0] in chosen and start <= k[1] <= end}
    table = [r for r in raw if (r[0], r[1]) not in new]
    table += [(s, d, v, dt.datetime(2026, 7, 15), "rates_api") for (s, d), v in new.items()]
    restated = spark.createDataFrame([(s, d, v, t and t.replace(tzinfo=UTC), o) for s, d, v, t, o in table], schemas.RAW)
    expected = feat.features(staging.latest_per_key(staging.staging(restated)))
    got = api.backfill_from_api(spark, folder, series=chosen, start="2024-03-01", namespace="restated_2024")
    assert plain(got.collect()) == plain(expected.collect())
    assert spark.table("restated_2024.observations").count() == sum(r[0] is not None and r[1] is not None and r[2] is not None for r in table)


def test_disagreements_with_the_api(spark, tables):
    folder, raw, _, values = tables
    stored = {(r.series_id, r.observation_date): r.value
              for r in staging.latest_per_key(staging.staging(read_observations(spark, folder))).collect()}
    want = []
    for key in stored.keys() | values.keys():
        a, b = stored.get(key), values.get(key)
        if repr(a) != repr(b):
            want.append((*key, "missing" if a is None else "extra" if b is None else "different", a, b))
    assert plain(api.reconcile_with_api(spark, folder).collect()) == plain(want)


def small(spark, path):
    """A raw table with one series, and recorded answers that reach past it.  Made up for the test."""
    raw_table.upsert(spark, path, spark.createDataFrame([("A", DAY(2025, 12, 30), 1.0, None, "old")], schemas.RAW))
    body = '{"observations": [%s]}' % ", ".join('{"d": "%s", "A": {"v": "%d"}}' % (d, k) for k, d in enumerate(
        ["2025-12-30", "2025-12-31", "2026-01-02", "2026-01-05", "2026-01-06"]))
    return spark.createDataFrame([(1, "A", DAY(2025, 12, 1), DAY(2026, 1, 31), dt.datetime(2026, 2, 1), 200, body),
                                  (2, "A", DAY(2025, 12, 1), DAY(2026, 1, 31), dt.datetime(2026, 2, 2), 500, "down")], schemas.API_ANSWERS)


@pytest.mark.parametrize("stop", ["write_stage", "load_counts", "upsert", "_switch"])
def test_a_rerun_after_a_stop_gives_the_same_table(spark, tmp_path, monkeypatch, stop):
    path, run = f"{tmp_path}/raw", f"{tmp_path}/run"
    answers = small(spark, path)
    series = spark.createDataFrame([("A",), ("B",)], "series_id string")
    load = lambda day, folder: api_load.load_new_days(spark, path, series, lambda r: fetch_recorded(answers, r), day, folder)

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(raw_table if stop in ("upsert", "_switch") else api_load.ingest, stop, fail)
        with pytest.raises(RuntimeError):
            load(DAY(2026, 1, 2), run)
    result = load(DAY(2026, 1, 2), run)
    load(DAY(2026, 1, 2), run)
    rows = lambda: sorted((str(r.observation_date), r.value, r.source) for r in raw_table.read(spark, path).collect())
    assert rows() == [("2025-12-30", 1.0, "old"), ("2025-12-31", 1.0, "rates_api"), ("2026-01-02", 2.0, "rates_api")]
    assert {tuple(r) for r in spark.read.parquet(result.counts_path).collect()} == {("A", 2), ("B", 0), (None, 2)}
    assert spark.read.parquet(result.quarantine_path).select("reason").collect() == [("http",)]
    lists = raw_table.superseded(spark, path)
    assert load(DAY(2026, 1, 2), f"{tmp_path}/next").stage_path is None  # nothing new: nothing written
    assert raw_table.superseded(spark, path) == lists
    load(DAY(2026, 1, 5), f"{tmp_path}/later")
    assert rows()[3:] == [("2026-01-05", 3.0, "rates_api")]


def test_repeats_and_nan_agree(spark):
    nan = float("nan")
    frame = lambda rows: spark.createDataFrame([("A", DAY(2026, 1, d), v) for d, v in rows], "series_id string, observation_date date, value double")
    got = reconcile.disagreements(frame([(1, nan), (2, nan), (3, 1.0), (4, 2.0)]), frame([(1, nan), (2, 1.0), (4, 2.0), (5, 0.0)]))
    assert {(r.observation_date.day, r.status) for r in got.collect()} == {(2, "different"), (3, "extra"), (5, "missing")}


def test_requests_are_served_from_recorded_answers(spark, data_root):
    landed = api.fetch_from_api(spark, os.path.join(data_root, "sf0.01"))
    assert landed.count() == landed.select("payload_id").distinct().count() > 0
    assert landed.filter("request_id IS NULL").isEmpty()


def test_a_repeated_row_of_a_run_brings_its_days(spark, tmp_path):
    """Only the answer to the second row of series A holds the second day; the run is made up."""
    at = dt.datetime(2026, 6, 1, tzinfo=UTC)
    requests = spark.createDataFrame([(k, 1, at, "backfill", "A", k, "", None, DAY(2026, 6, 1)) for k in (1, 2)], schemas.REQUESTS)
    bodies = ['{"observations": [{"d": "2026-05-0%d", "A": {"v": 1}, "A": {"v": %d}}]}' % (k, k) for k in (1, 2)]
    payloads = spark.createDataFrame([(k, k, "A", DAY(2019, 1, 1), DAY(2026, 6, 1), at, 200, b)
                                      for k, b in enumerate(bodies, 1)], schemas.PAYLOADS)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")  # the loads must not depend on it
    raw = f"{tmp_path}/raw"
    loading.ingest.load(spark, raw, requests, payloads, "backfill", f"{tmp_path}/run")
    assert {(r.observation_date.day, r.value) for r in raw_table.read(spark, raw).collect()} == {(1, 1.0), (2, 2.0)}
