"""Fetch from the rates API and load in one run: new days since the last run, or a restated range.

``fetch`` gives the landed answers to ranges (request_id, series_id, start_date,
end_date): the live service (``sources.http.fetch_payloads``) or recorded answers
(``sources.recorded.fetch_recorded``).  The ranges of all series are one
DataFrame, and a run has one fetch, one stage and one merge.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import payloads as P
from ratewise.operators import requests as R
from ratewise.plans import ingest
from ratewise.sinks import raw_table

Fetch = Callable[[DataFrame], DataFrame]


def _run(spark: SparkSession, raw_path: str, fetch: Fetch, ranges: DataFrame, day: _dt.date,
         run_dir: str) -> ingest.LoadResult:
    """Fetch ``ranges`` (series_id, start_date, end_date) and load the values inside them."""
    ranges_path = f"{run_dir}/ranges"
    if not raw_table.exists(spark, f"{ranges_path}/_SUCCESS"):
        # Kept before anything is merged: a rerun after a stop asks for the same days.
        numbered = ranges.select(F.xxhash64("series_id").alias("request_id"), "series_id", "start_date", "end_date")
        numbered.write.mode("overwrite").parquet(ranges_path)
    ranges = spark.read.schema("request_id long, series_id string, start_date date, end_date date").parquet(ranges_path)

    def to_batch(judged: DataFrame) -> DataFrame:
        bounds = ranges.select("series_id", "start_date", "end_date")
        values = (P.api_values(judged).join(bounds, "series_id")
                  .filter(F.col("observation_date").between(F.col("start_date"), F.col("end_date"))))
        at = _dt.datetime.combine(day, _dt.time(), _dt.timezone.utc)
        return ingest.stamp_lineage(values.select("series_id", "observation_date", "value"), at)

    return ingest.load_answers(spark, raw_path, fetch(ranges), to_batch, ranges, run_dir)


def load_new_days(spark: SparkSession, raw_path: str, series: DataFrame, fetch: Fetch, day: _dt.date, run_dir: str,
                  default_start: _dt.date = config.DEFAULT_START) -> ingest.LoadResult:
    """Load each series' days after its latest stored date through ``day``.

    A series without stored rows starts at ``default_start``.  Stored rows stay
    as they are.  The table lasts, so the next run starts where this one ended.
    Give each run its own ``run_dir``, and the same one again after a stop.
    """
    marks = R.catalog_marks(series.select("series_id").distinct(), raw_table.read(spark, raw_path))
    ranges = marks.select("series_id", F.coalesce(F.date_add("max_date", 1), F.lit(default_start)).alias("start_date"),
                          F.lit(day).alias("end_date"))
    return _run(spark, raw_path, fetch, ranges, day, run_dir)


def restate(spark: SparkSession, raw_path: str, series: DataFrame, fetch: Fetch, start: _dt.date, end: _dt.date,
            day: _dt.date, run_dir: str) -> ingest.LoadResult:
    """Replace every stored day from ``start`` through ``end`` for which the API has a value.

    Days without one keep their rows.  ``day`` is the load time of the new rows.
    """
    ranges = series.select("series_id").distinct().select(
        "series_id", F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
    return _run(spark, raw_path, fetch, ranges, day, run_dir)
