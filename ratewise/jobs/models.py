"""Jobs that build the staging view, the daily fact table, the feature mart
and the reports and dashboard data sets derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import config, schemas
from ratewise.operators import features as feat
from ratewise.operators import reports, staging
from ratewise.session import new_run_dir
from ratewise.sinks.catalog import publish_table, publish_view, register_table
from ratewise.sources.tables import read_observations, table_path, read_raw

RAW_TABLE = "raw.observations"
STAGING_VIEW = "staging.observations"
DAILY_TABLE = "analytics.daily_rates"
FEATURES_TABLE = "analytics.features"


def _reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.latest_per_key(staging.staging(read_observations(spark, tables_dir)))


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table with its fixed five columns; fails on a missing or retyped column."""
    return read_observations(spark, tables_dir)


def build_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging view ``staging.observations`` over the raw table and read it."""
    path = table_path(tables_dir, "rate_observations")
    read_raw(spark, path)  # schema check before anything is published
    run = new_run_dir(spark, "staging")
    register_table(spark, RAW_TABLE, path, schemas.RAW, run)
    return publish_view(spark, STAGING_VIEW, staging.staging_view_sql(RAW_TABLE), run)


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the staging view drops because series, date or value is missing."""
    return staging.staging_rejects(read_observations(spark, tables_dir))


def build_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish ``analytics.daily_rates`` from staging."""
    run = new_run_dir(spark, "daily-rates")
    daily = staging.daily_rates(staging.staging(read_observations(spark, tables_dir)))
    return publish_table(daily, DAILY_TABLE, f"{run}/daily_rates", run)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish ``analytics.features`` from staging."""
    run = new_run_dir(spark, "features")
    return publish_table(features(spark, tables_dir), FEATURES_TABLE, f"{run}/features", run)


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature mart as a lazy DataFrame, without publishing it."""
    return feat.features(_reduced(spark, tables_dir))


def filter_series(spark: SparkSession, tables_dir: str, series_ids=config.REPORT_SERIES) -> DataFrame:
    """Daily rates of the given series (exact text), repeats kept."""
    daily = staging.daily_rates(staging.staging(read_observations(spark, tables_dir)))
    return staging.select_series(daily, series_ids)


def filter_date_range(spark: SparkSession, tables_dir: str, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Daily rates with start <= observation_date <= end, repeats kept."""
    daily = staging.daily_rates(staging.staging(read_observations(spark, tables_dir)))
    return staging.select_dates(daily, start, end)


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reduced row's difference from the previous row of its series."""
    return feat.daily_change(_reduced(spark, tables_dir))


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reduced row's simple return on the previous row, NULL after a zero."""
    return feat.pct_change(_reduced(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each row and up to six preceding rows of its series."""
    return feat.ma(_reduced(spark, tables_dir))


def rolling_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of each row and up to 13 preceding rows."""
    return feat.rolling_stddev(_reduced(spark, tables_dir))


def features_date_filtered(spark: SparkSession, tables_dir: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Feature rows dated start through end; frames still see earlier history."""
    return reports.date_window(features(spark, tables_dir), start, end)


def yearly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rolling volatility per calendar year over all series, by year."""
    return reports.yearly_volatility(features(spark, tables_dir))


def yearly_volatility_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows and mean rolling volatility per series and year."""
    return reports.yearly_volatility_by_series(features(spark, tables_dir))


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' latest feature row: date, value, last change and return."""
    return reports.latest_rates(features(spark, tables_dir))


def report_rates(spark: SparkSession, tables_dir: str, series_ids=config.REPORT_SERIES) -> DataFrame:
    """One row per date, one column per chosen series holding its value."""
    return reports.rates_wide(features(spark, tables_dir), series_ids)


def report_changes(spark: SparkSession, tables_dir: str, series_ids=None, start=None, end=None) -> DataFrame:
    """Daily change and return per series and day, optionally filtered."""
    return reports.changes(features(spark, tables_dir), series_ids, start, end)


def report_trend(spark: SparkSession, tables_dir: str, series_ids=None, start=None, end=None) -> DataFrame:
    """Value against its seven-row moving average per series and day."""
    return reports.trend(features(spark, tables_dir), series_ids, start, end)


def report_volatility(spark: SparkSession, tables_dir: str, series_ids=None, start=None, end=None) -> DataFrame:
    """Rolling volatility per series and day, optionally filtered."""
    return reports.volatility(features(spark, tables_dir), series_ids, start, end)
