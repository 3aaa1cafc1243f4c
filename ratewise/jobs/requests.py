"""Jobs over the loader's run arguments and the landed API answers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import payloads as P
from ratewise.operators import requests as R
from ratewise.session import new_run_dir
from ratewise.sources.tables import read_observations, read_table


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "load_requests")


def _judged(spark, tables_dir):
    return P.judge(read_table(spark, tables_dir, "rate_payloads"))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with its resolved mode and bounds; rejected rows are
    also written apart, with their reason, under a fresh run folder."""
    run = new_run_dir(spark, "requests")
    R.validated(_requests(spark, tables_dir)).write.mode("overwrite").parquet(f"{run}/validated")
    out = spark.read.parquet(f"{run}/validated")
    out.filter(~F.col("is_valid")).write.mode("overwrite").parquet(f"{run}/rejected")
    return out


def dedupe_series_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series per run with a usable mode: first position and times named."""
    return R.series_lists(_requests(spark, tables_dir))


def backfill_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved ranges of valid backfill requests; inverted ranges are kept as not fetchable."""
    return R.backfill_ranges(R.validate_requests(_requests(spark, tables_dir)))


def incremental_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of each valid incremental request: the day after its stored mark through as_of."""
    valid = R.validate_requests(_requests(spark, tables_dir))
    return R.incremental_ranges(valid, read_observations(spark, tables_dir))


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored date of every catalog series (NULL when it has no rows)."""
    return R.catalog_marks(read_table(spark, tables_dir, "rate_series"), read_observations(spark, tables_dir))


def normalize_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of every usable answer; unusable answers go to a quarantine
    folder with their reason and body instead of being dropped silently."""
    run = new_run_dir(spark, "normalize")
    judged = _judged(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        P.quarantine(judged).write.mode("overwrite").parquet(f"{run}/quarantine")
        P.normalize(judged).write.mode("overwrite").parquet(f"{run}/rows")
    finally:
        judged.unpersist()
    return spark.read.schema("payload_id long, series_id string, observation_date date, value double").parquet(f"{run}/rows")


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable answers with their first failing reason.

    The full quarantine, bodies included, is written apart from the loaded
    data under a fresh run folder; the returned frame is read back from it.
    """
    out = f"{new_run_dir(spark, 'quarantine')}/payloads"
    P.quarantine(_judged(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("payload_id", "request_id", "http_status", "reason")


def latest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, its usable answer fetched last and the rows that answer gives."""
    return P.latest_answers(_judged(spark, tables_dir))


def skipped_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable answer: observation elements, rows kept and elements skipped as blank."""
    return P.skipped(_judged(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, valid rows, and valid rows answered, failed or unanswered."""
    valid = R.validate_requests(_requests(spark, tables_dir))
    status = P.request_status(_judged(spark, tables_dir))
    joined = valid.join(status, "request_id", "left")
    v = F.col("is_valid")
    return (joined.groupBy("run_id")
            .agg(F.first("mode_resolved", ignorenulls=True).alias("mode_resolved"),
                 F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(v).alias("n_valid"),
                 F.count_if(v & F.col("answered")).alias("n_answered"),
                 F.count_if(v & ~F.col("answered")).alias("n_failed"),
                 F.count_if(v & F.col("answered").isNull()).alias("n_unanswered")))
