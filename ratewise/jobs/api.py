"""Jobs that fetch from the rates API, load what it has, and compare it with the raw table.

Without a ``base_url`` they are served from the ``api_answers`` table, a record of
the API's answers; with one they call the live service.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config
from ratewise.jobs.loading import raw_of_run
from ratewise.operators import payloads as P
from ratewise.operators import quality
from ratewise.operators import reconcile
from ratewise.operators import requests as R
from ratewise.operators import staging
from ratewise.plans import api_load, refresh
from ratewise.session import new_run_dir
from ratewise.sinks import raw_table
from ratewise.sources.http import fetch_payloads, http_transport
from ratewise.sources.recorded import fetch_recorded, landed
from ratewise.sources.tables import read_observations, read_table

RUN_DAYS = ("2026-06-22", "2026-07-06")


def _fetch(spark: SparkSession, tables_dir: str, base_url: str | None) -> api_load.Fetch:
    if base_url is None:
        answers = read_table(spark, tables_dir, "api_answers")
        return lambda ranges: fetch_recorded(answers, ranges)

    def live(ranges: DataFrame) -> DataFrame:
        # Written first: a plan that reads the answers twice must not call the service twice.
        path = new_run_dir(spark, "answers")
        fetch_payloads(ranges, http_transport(base_url)).write.parquet(path)
        return spark.read.parquet(path)
    return live


def _series(spark: SparkSession, tables_dir: str, series) -> DataFrame:
    """The catalog's series, or the given ids (one id or a list)."""
    if series is None:
        return read_table(spark, tables_dir, "rate_series").select("series_id")
    ids = [series] if isinstance(series, str) else list(series)
    return spark.createDataFrame([(s,) for s in ids], "series_id string")


def _day(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def fetch_from_api(spark: SparkSession, tables_dir: str, base_url: str | None = None, parallelism: int = 4,
                   timeout: float = 30.0, transport=None) -> DataFrame:
    """Fetch every valid request's range from the rates API and land the answers.

    Incremental requests fetch from the day after the stored mark through
    their as_of, backfill requests their resolved bounds; inverted ranges are
    skipped.  Answers are written, unparsed, with their status under a fresh
    run folder and returned read back, ready for ``normalize_payloads``.
    ``transport`` replaces the HTTP client.
    """
    columns = ("request_id", "series_id", "start_date", "end_date")
    valid = R.validate_requests(read_table(spark, tables_dir, "load_requests"))
    ranges = (R.incremental_ranges(valid, read_observations(spark, tables_dir)).select(*columns)
              .unionByName(R.backfill_ranges(valid).select(*columns)))
    if transport or base_url:
        answers = fetch_payloads(ranges, transport or http_transport(base_url, timeout), parallelism)
    else:
        # One recorded answer can serve many requests; each gets it as a payload of its own.
        answers = (fetch_recorded(read_table(spark, tables_dir, "api_answers"), ranges)
                   .withColumn("payload_id", F.xxhash64("request_id", "payload_id")))
    out = f"{new_run_dir(spark, 'fetch')}/payloads"
    answers.write.parquet(out)
    return spark.read.parquet(out)


def load_from_api(spark: SparkSession, tables_dir: str, run_days=RUN_DAYS, series=None,
                  base_url: str | None = None) -> DataFrame:
    """Load each series' new days on every run day in turn, into one table that lasts; returns that table.

    Each run starts after the dates that the run before left, stages its batch
    before it merges, and keeps unusable answers and row counts under its folder.
    """
    run = new_run_dir(spark, "api-load")
    path = raw_of_run(spark, run, tables_dir)
    wanted, fetch = _series(spark, tables_dir, series), _fetch(spark, tables_dir, base_url)
    for day in [run_days] if isinstance(run_days, str) else run_days:
        api_load.load_new_days(spark, path, wanted, fetch, _day(day), f"{run}/{_day(day)}")
    return raw_table.read(spark, path)


def backfill_from_api(spark: SparkSession, tables_dir: str, series=None, start=config.DEFAULT_START,
                      end=_dt.date(2026, 7, 15), namespace: str = "restated", day=config.DEFAULT_RUN_TIME.date(),
                      base_url: str | None = None) -> DataFrame:
    """Restate chosen series over a date range, publish the models in ``namespace`` and check them.

    Returns the published feature mart.  The check report lies in the run's
    folder; a failed check blocks nothing.
    """
    run = new_run_dir(spark, "api-backfill")
    path = raw_of_run(spark, run, tables_dir)
    api_load.restate(spark, path, _series(spark, tables_dir, series), _fetch(spark, tables_dir, base_url),
                     _day(start), _day(end), _day(day), f"{run}/load")
    staged, daily, features = refresh.publish_models(spark, path, run, namespace)
    quality.check_report(staged, daily).write.parquet(f"{run}/check_report")
    return features


def reconcile_with_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the raw table and the API disagree: missing, extra or different."""
    stored = staging.latest_per_key(staging.staging(read_observations(spark, tables_dir)))
    return reconcile.disagreements(stored, P.api_values(P.judge(landed(read_table(spark, tables_dir, "api_answers")))))
