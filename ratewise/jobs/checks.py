"""Jobs that run the data-quality checks on the raw table and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import config
from ratewise.jobs import models
from ratewise.operators import quality, staging
from ratewise.sources.tables import read_observations, read_table


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the three required raw columns, one row each."""
    return quality.null_counts(read_observations(spark, tables_dir), staging.REQUIRED)


def check_accepted_values(spark: SparkSession, tables_dir: str, accepted=config.ACCEPTED_SERIES) -> DataFrame:
    """Staging series ids outside the accepted list (exact text), with row counts; none means pass."""
    staged = staging.staging(read_observations(spark, tables_dir))
    return quality.unexpected_values(staged, "series_id", accepted)


def check_catalog_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw series ids missing from the series catalog (exact text), with row counts; none means pass."""
    raw = read_observations(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "rate_series")
    return quality.values_missing_from(raw, "series_id", catalog, "series_id")


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the daily rate table held by more than one row; none means pass."""
    daily = staging.daily_rates(staging.staging(read_observations(spark, tables_dir)))
    return quality.repeated_keys(daily, ("observation_date", "series_id"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (series, date) keys of the raw table as stored, NULL keys included, with counts."""
    return quality.repeated_keys(read_observations(spark, tables_dir), ("series_id", "observation_date"))


def check_freshness(spark: SparkSession, tables_dir: str, now=config.DEFAULT_RUN_TIME) -> DataFrame:
    """Age of the newest load time at ``now`` and its pass / warn / error status (one row)."""
    return quality.freshness(read_observations(spark, tables_dir), now)


def series_freshness(spark: SparkSession, tables_dir: str, now=config.DEFAULT_RUN_TIME) -> DataFrame:
    """Freshness of every catalog series, so one live series cannot hide a stale one."""
    catalog = read_table(spark, tables_dir, "rate_series")
    return quality.series_freshness(catalog, read_observations(spark, tables_dir), now)


def check_report(spark: SparkSession, tables_dir: str, accepted=config.ACCEPTED_SERIES) -> DataFrame:
    """Publish staging and the daily rate table, then run the eight assertions on them.

    Failed assertions block nothing: both stay published.
    """
    staged = models.build_staging(spark, tables_dir)
    return quality.check_report(staged, models.build_daily_rates(spark, tables_dir), accepted)
