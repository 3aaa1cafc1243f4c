"""Data-quality assertions as DataFrames of violations or of per-check counts.

Each check is one aggregate over its table.  Checks that return violations
pass when they return no rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise import config

MICROS = 1_000_000


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there (NaN is not NULL).

    A single pass computes every count, then ``stack`` turns the one wide row
    into one row per column.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, failures)")
            .select("column_name", F.col("failures").cast("long")))


def unexpected_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside ``accepted`` (exact text) with their row counts; NULL passes."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def values_missing_from(df: DataFrame, column: str, catalog: DataFrame, catalog_column: str) -> DataFrame:
    """Non-NULL values of ``column`` absent from a catalog column, with row counts.

    Rows are counted per value first (map-side partial aggregation), so the
    anti-join only sees one row per distinct value; Spark broadcasts the
    smaller side when its measured size is under the broadcast threshold.
    """
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))
    known = catalog.select(F.col(catalog_column).alias(column)).filter(F.col(column).isNotNull())
    return counts.join(known, column, "left_anti")


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Keys held by more than one row; NULL is a key value like any other."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def _now(now) -> Column:
    if isinstance(now, Column):
        return now
    if isinstance(now, _dt.datetime) and now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return F.lit(now).cast("timestamp")


def age_seconds(newest: Column, now) -> Column:
    """Whole seconds from ``newest`` to ``now``, rounded down."""
    diff = F.unix_micros(_now(now)) - F.unix_micros(newest)
    return ((diff - F.pmod(diff, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def freshness_status(newest: Column, now, warn_after: int = config.WARN_AFTER_SECONDS,
                     error_after: int = config.ERROR_AFTER_SECONDS) -> Column:
    """The status of the exact age of ``newest`` at ``now``: half a second above a limit is above it."""
    age = F.unix_micros(_now(now)) - F.unix_micros(newest)
    return (F.when(age.isNull(), F.lit("error"))
            .when(age <= warn_after * MICROS, F.lit("pass"))
            .when(age <= error_after * MICROS, F.lit("warn"))
            .otherwise(F.lit("error")))


def freshness(raw: DataFrame, now=config.DEFAULT_RUN_TIME,
              warn_after: int = config.WARN_AFTER_SECONDS,
              error_after: int = config.ERROR_AFTER_SECONDS) -> DataFrame:
    """Table-wide freshness: newest load time, its age and pass/warn/error.

    A global aggregate, so the result is exactly one row; an empty table (or
    one with no load times) gives NULL age and 'error'.
    """
    newest = raw.agg(F.max("ingested_at").alias("newest_ingested_at"))
    age = age_seconds(F.col("newest_ingested_at"), now)
    return newest.select("newest_ingested_at", age.alias("age_seconds"),
                         freshness_status(F.col("newest_ingested_at"), now, warn_after, error_after).alias("status"))


def series_freshness(catalog: DataFrame, raw: DataFrame, now=config.DEFAULT_RUN_TIME,
                     warn_after: int = config.WARN_AFTER_SECONDS,
                     error_after: int = config.ERROR_AFTER_SECONDS) -> DataFrame:
    """Freshness per catalog series, so one live series cannot hide a stale one."""
    newest = (raw.filter(F.col("series_id").isNotNull())
              .groupBy("series_id").agg(F.max("ingested_at").alias("newest_ingested_at")))
    return (catalog.select("series_id").join(newest, "series_id", "left")
            .select("series_id", "newest_ingested_at",
                    freshness_status(F.col("newest_ingested_at"), now, warn_after, error_after).alias("status")))


def check_report(staged: DataFrame, daily: DataFrame,
                 accepted: Sequence[str] = config.ACCEPTED_SERIES) -> DataFrame:
    """The eight assertions on staging and the daily fact table, one row each.

    failures is the NULL count for not_null, the number of distinct violating
    values for accepted_values and the number of repeated keys for
    unique_combination; status is 'pass' when failures is 0, else 'fail'.
    Staging needs one global aggregate; the fact table one grouped aggregate
    per key followed by a global one.  Each one-row result is turned into its
    rows with ``stack`` and the two parts are unioned, so nothing is joined.
    """
    bad = F.col("series_id").isNotNull() & ~F.col("series_id").isin(list(accepted))
    s = staged.agg(
        F.count_if(F.col("series_id").isNull()).alias("a"),
        F.count_if(F.col("observation_date").isNull()).alias("b"),
        F.count_if(F.col("value").isNull()).alias("c"),
        F.count_distinct(F.when(bad, F.col("series_id"))).alias("d"))
    per_key = (daily.groupBy("observation_date", "series_id")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("nv")))
    d = per_key.agg(
        F.count_if(F.col("n") > 1).alias("a"),
        F.coalesce(F.sum(F.when(F.col("observation_date").isNull(), F.col("n"))), F.lit(0)).alias("b"),
        F.coalesce(F.sum(F.when(F.col("series_id").isNull(), F.col("n"))), F.lit(0)).alias("c"),
        F.coalesce(F.sum("nv"), F.lit(0)).alias("d"))
    staging_rows = s.selectExpr(
        "stack(4, 'staging', 'not_null', 'series_id', a, 'staging', 'not_null', 'observation_date', b, "
        "'staging', 'not_null', 'value', c, 'staging', 'accepted_values', 'series_id', d) "
        "as (table_name, check_name, column_name, failures)")
    daily_rows = d.selectExpr(
        "stack(4, 'daily_rates', 'unique_combination', 'observation_date,series_id', a, "
        "'daily_rates', 'not_null', 'observation_date', b, 'daily_rates', 'not_null', 'series_id', c, "
        "'daily_rates', 'not_null', 'value', d) as (table_name, check_name, column_name, failures)")
    return (staging_rows.unionByName(daily_rows)
            .select("table_name", "check_name", "column_name", F.col("failures").cast("long").alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))))
