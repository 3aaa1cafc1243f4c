"""Serve date ranges from recorded answers of the rates API, in place of the live service.

The recorded table holds one answer per series and period, failed attempts and
later recordings included.  A range gets every recorded answer whose period
overlaps it, in the form in which live answers land (``sources.http``), so
judging, quarantine and loading are the same for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landed(answers: DataFrame) -> DataFrame:
    """Recorded answers as landed ones; the answer's id is its payload_id, and no request belongs to it."""
    return answers.select(
        F.col("answer_id").alias("payload_id"), F.lit(None).cast("long").alias("request_id"), "series_id", "start_date",
        "end_date", F.col("recorded_at").alias("fetched_at"), "http_status", "body")


def fetch_recorded(answers: DataFrame, ranges: DataFrame) -> DataFrame:
    """The recorded answers to ``ranges`` (request_id, series_id, start_date, end_date), one row per range and answer.

    Inverted ranges get none.  The span of all ranges is found first (one row),
    so that answers outside it are skipped by the scan.
    """
    ranges = ranges.filter(F.col("start_date") <= F.col("end_date"))
    low, high = ranges.agg(F.min("start_date"), F.max("end_date")).first()
    if low is None:
        return landed(answers).filter(F.lit(False))
    near = landed(answers.filter((F.col("end_date") >= F.lit(low)) & (F.col("start_date") <= F.lit(high))))
    asked = ranges.select("request_id", "series_id", F.col("start_date").alias("from"), F.col("end_date").alias("to"))
    return (near.drop("request_id").join(asked, "series_id")
            .filter((F.col("end_date") >= F.col("from")) & (F.col("start_date") <= F.col("to")))
            .select(*landed(answers).columns))
