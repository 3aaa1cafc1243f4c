"""Jobs on how the rates stand over time: versions, calendar days, periods, gaps and outliers; and repair of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import config
from ratewise.operators import history, repair, reports, staging
from ratewise.operators.merge import rejected_batches
from ratewise.session import new_run_dir
from ratewise.sinks import raw_table
from ratewise.sources.tables import read_observations, read_table


def value_history(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every value of each series and day with the time it was current, to repeat an analysis on what was known then.

    A job that writes gives its ``run_dir``, where the ids of refused batches are then kept.
    """
    stage, refused = read_table(spark, tables_dir, "stage_batches"), None
    if run_dir:
        rejected_batches(stage).write.parquet(f"{run_dir}/refused")
        refused = spark.read.schema("batch_id long").parquet(f"{run_dir}/refused")
    return history.value_versions(read_observations(spark, tables_dir), stage, refused)


def calendar_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every calendar day of each catalog series, carried over weekends, holidays and gaps."""
    latest = staging.latest_per_key(staging.staging(read_observations(spark, tables_dir)))
    catalog = read_table(spark, tables_dir, "rate_series").select("series_id")
    return history.calendar_rates(latest.join(catalog, "series_id", "left_semi"))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing business days inside each series' span."""
    return history.series_gaps(staging.daily_rates(staging.staging(read_observations(spark, tables_dir))))


def value_outliers(spark: SparkSession, tables_dir: str, k: float = config.OUTLIER_DEVIATIONS) -> DataFrame:
    """Days whose return lies more than ``k`` standard deviations from the 14 returns before it."""
    return history.outliers(staging.latest_rows(staging.staging(read_observations(spark, tables_dir))), float(k))


def period_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, closing, highest and lowest rate of each series per month, quarter and year."""
    return reports.period_rates(staging.latest_per_key(staging.staging(read_observations(spark, tables_dir))))


def repair_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a repaired raw table: catalog ids restored, one row per series and day; returns it.

    Rows without a usable key go to a quarantine folder of the run, with the reason.
    """
    run = new_run_dir(spark, "repair")
    rows = repair.with_repaired_series(read_observations(spark, tables_dir), read_table(spark, tables_dir, "rate_series"))
    rows.filter("reason IS NOT NULL").drop("repaired").write.parquet(f"{run}/quarantine")
    usable = rows.filter("reason IS NULL").drop("series_id").withColumnRenamed("repaired", "series_id")
    raw_table.write_by_year(repair.one_row_per_key(usable), f"{run}/raw")
    return raw_table.read(spark, f"{run}/raw")
