"""Loads against a plain-Python reading of the rules, on the landed tables."""

import datetime as dt
import math
import os

import pytest

from ratewise import schemas
from ratewise.jobs import loading, requests as rjobs
from tests.payload_rules import judge as py_judge

T = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)


def _tables(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no table set")
    return path


def _norm_row(r):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r)


def py_batch(spark, tables_dir, ranges):
    """ranges: {request_id: (start, end)} -> {(series, date): value}."""
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(os.path.join(tables_dir, "rate_payloads.parquet")).collect()
    best = {}
    for p in payloads:
        reason, _, rows = py_judge(p["http_status"], p["body"], p["series_id"])
        if reason is None:
            k = (p["fetched_at"], p["payload_id"])
            if p["request_id"] not in best or k > best[p["request_id"]][0]:
                best[p["request_id"]] = (k, p, rows)
    out = {}
    for rid, (start, end) in ranges.items():
        if rid not in best:
            continue
        k, p, rows = best[rid]
        for pos, (d, v) in enumerate(rows):
            if start <= d <= end:
                key = (p["series_id"], d)
                rank = (p["fetched_at"], p["payload_id"], pos)
                if key not in out or rank > out[key][0]:
                    out[key] = (rank, v)
    return {k: v for k, (rank, v) in out.items()}


def _ranges(spark, tables_dir, mode):
    if mode == "incremental":
        return {r["request_id"]: (r["start_date"], r["end_date"])
                for r in rjobs.incremental_ranges(spark, tables_dir).collect()}
    return {r["request_id"]: (r["start_date"], r["end_date"])
            for r in rjobs.backfill_ranges(spark, tables_dir).collect() if r["fetchable"]}


def _stage_rows(batch):
    return sorted(_norm_row((s, d, v, T.replace(tzinfo=None), "rates_api")) for (s, d), v in batch.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["incremental", "backfill"])
def test_stage_and_ingest(spark, data_root, folder, mode):
    tables_dir = _tables(data_root, folder)
    batch = py_batch(spark, tables_dir, _ranges(spark, tables_dir, mode))
    job = loading.stage_incremental_batch if mode == "incremental" else loading.stage_backfill_batch
    got = sorted(_norm_row(tuple(r)) for r in job(spark, tables_dir).collect())
    assert got == _stage_rows(batch)

    raw = spark.read.schema(schemas.RAW).parquet(os.path.join(tables_dir, "rate_observations.parquet")).collect()
    expected = [_norm_row(tuple(r)) for r in raw if (r["series_id"], r["observation_date"]) not in batch]
    expected = sorted(expected + _stage_rows(batch), key=repr)
    ingest = loading.ingest_incremental if mode == "incremental" else loading.ingest_backfill
    got = sorted((_norm_row(tuple(r)) for r in ingest(spark, tables_dir).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_counts(spark, data_root, folder):
    tables_dir = _tables(data_root, folder)
    ranges = rjobs.incremental_ranges(spark, tables_dir).collect()
    batch = py_batch(spark, tables_dir, {r["request_id"]: (r["start_date"], r["end_date"]) for r in ranges})
    series = {r["series_id"] for r in ranges}
    per = {s: sum(1 for (bs, _) in batch if bs == s) for s in series}
    expected = sorted(per.items(), key=str) + [(None, sum(per.values()))]
    got = {r["series_id"]: r["n_rows"] for r in loading.load_counts(spark, tables_dir).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_reports_checks_on_loaded_table(spark, data_root, folder):
    from ratewise.operators import quality, staging
    from ratewise.sinks import raw_table
    tables_dir = _tables(data_root, folder)
    report = {(r[0], r[1], r[2]): (r[3], r[4]) for r in loading.refresh_end_to_end(spark, tables_dir).collect()}
    assert len(report) == 8
    # The published models are those of the loaded table.
    loaded = loading.ingest_incremental(spark, tables_dir)
    staged = staging.staging(loaded)
    expected = {(r[0], r[1], r[2]): (r[3], r[4])
                for r in quality.check_report(staged, staging.daily_rates(staged)).collect()}
    assert report == expected
    assert spark.table("analytics.features").count() == staging.latest_per_key(staged).count()
    assert spark.table("staging.observations").count() == staged.count()


def py_catch_up(spark, tables_dir):
    """Runs applied one at a time, exactly as a sequential loader would."""
    reqs = sorted((r for r in rjobs.validate_requests(spark, tables_dir).collect() if r["is_valid"]),
                  key=lambda r: r["request_id"])
    meta = {r["request_id"]: r for r in spark.read.schema(schemas.REQUESTS).parquet(
        os.path.join(tables_dir, "load_requests.parquet")).collect()}
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(os.path.join(tables_dir, "rate_payloads.parquet")).collect()
    best = {}
    for p in payloads:
        reason, _, rows = py_judge(p["http_status"], p["body"], p["series_id"])
        if reason is None:
            k = (p["fetched_at"], p["payload_id"])
            if p["request_id"] not in best or k > best[p["request_id"]][0]:
                best[p["request_id"]] = (k, rows)
    raw = spark.read.schema(schemas.RAW).parquet(os.path.join(tables_dir, "rate_observations.parquet")).collect()
    table = {}
    extra = []
    for r in raw:
        if r["series_id"] is None or r["observation_date"] is None:
            extra.append(_norm_row(tuple(r)))
        else:
            table.setdefault((r["series_id"], r["observation_date"]), []).append(_norm_row(tuple(r)))
    runs = {}
    for r in reqs:
        runs.setdefault((meta[r["request_id"]]["requested_at"], r["run_id"]), []).append(r)
    for (at, run_id), rs in sorted(runs.items()):
        for r in rs:
            sid = r["series_id"]
            if r["mode_resolved"] == "backfill":
                lo, hi, strict = r["start_date"], r["end_date"], False
            else:
                dates = [d for (s, d) in table if s == sid]
                mark = max(dates) if dates else None
                lo, hi, strict = (mark, meta[r["request_id"]]["as_of"], True) if mark else \
                    (dt.date(2019, 1, 1), meta[r["request_id"]]["as_of"], False)
            if r["request_id"] not in best:
                continue
            loaded = {}
            for d, v in best[r["request_id"]][1]:
                if (d > lo if strict else d >= lo) and d <= hi:
                    loaded[d] = v
            for d, v in loaded.items():
                table[(sid, d)] = [_norm_row((sid, d, v, at.replace(tzinfo=None) if at.tzinfo else at, "rates_api"))]
    out = extra + [row for rows in table.values() for row in rows]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catch_up_matches_sequential_runs(spark, data_root, folder):
    tables_dir = _tables(data_root, folder)
    got = sorted((_norm_row(tuple(r)) for r in loading.catch_up_runs(spark, tables_dir).collect()), key=repr)
    assert got == py_catch_up(spark, tables_dir)


def test_load_records_counts_and_quarantine(spark, data_root, tmp_path):
    from ratewise.plans import ingest
    from ratewise.sinks import raw_table
    from ratewise.sources.tables import read_observations, read_table
    tables_dir = _tables(data_root, "sf0.01")
    path = str(tmp_path / "raw")
    raw_table.write_by_year(read_observations(spark, tables_dir), path)
    result = ingest.load(spark, path, read_table(spark, tables_dir, "load_requests"),
                         read_table(spark, tables_dir, "rate_payloads"), "incremental", str(tmp_path / "run"))
    counts = {r["series_id"]: r["n_rows"] for r in spark.read.parquet(result.counts_path).collect()}
    expected = {r["series_id"]: r["n_rows"] for r in loading.load_counts(spark, tables_dir).collect()}
    assert counts == expected
    assert spark.read.parquet(result.quarantine_path).filter("body IS NULL AND reason <> 'http'").count() == 0


@pytest.mark.parametrize("mode", ["incremental", "backfill"])
def test_rerun_after_a_stop_mid_merge_gives_the_same_table(spark, data_root, tmp_path, mode):
    from pyspark.sql import functions as F
    from ratewise.plans import ingest
    from ratewise.sinks import raw_table
    from ratewise.sources.tables import read_observations, read_table
    tables_dir = _tables(data_root, "sf0.01")
    requests = read_table(spark, tables_dir, "load_requests")
    payloads = read_table(spark, tables_dir, "rate_payloads")
    whole = str(tmp_path / "whole")
    raw_table.write_by_year(read_observations(spark, tables_dir), whole)
    done = ingest.load(spark, whole, requests, payloads, mode, str(tmp_path / "run1"))
    assert done.stage_path
    # A load that stopped after merging only the latest year of its stage.
    stopped = str(tmp_path / "stopped")
    raw_table.write_by_year(read_observations(spark, tables_dir), stopped)
    stage = ingest.read_stage(spark, done.stage_path)
    last_year = max(raw_table.touched_years(stage))
    raw_table.upsert(spark, stopped, stage.filter(F.year("observation_date") == last_year))
    if len(raw_table.touched_years(stage)) > 1:
        assert _rows_of(raw_table.read(spark, stopped)) != _rows_of(raw_table.read(spark, whole))
    # The rerun finds its stage and merges it whole.
    ingest.load(spark, stopped, requests, payloads, mode, str(tmp_path / "run1"))
    assert _rows_of(raw_table.read(spark, stopped)) == _rows_of(raw_table.read(spark, whole))


def _rows_of(df):
    return sorted((_norm_row(tuple(r)) for r in df.collect()), key=repr)
