"""Staging view, its rejects, the daily fact table and the key reduction.

Staging keeps raw rows whose series, date and value are all present; NaN is a
value and stays.  Text is never trimmed or re-cased: series ids are compared
exactly everywhere in the package.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REQUIRED = ("series_id", "observation_date", "value")
RAW_COLUMNS = ("series_id", "observation_date", "value", "ingested_at", "source")


def _complete() -> Column:
    return F.col("series_id").isNotNull() & F.col("observation_date").isNotNull() & F.col("value").isNotNull()


def cast_observations(raw: DataFrame) -> DataFrame:
    """Typed projection of the five raw columns (strict casts)."""
    return raw.select(
        F.col("series_id").cast("string").alias("series_id"),
        F.col("observation_date").cast("date").alias("observation_date"),
        F.col("value").cast("double").alias("value"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
        F.col("source").cast("string").alias("source"),
    )


def staging(raw: DataFrame) -> DataFrame:
    """Rows with series, date and value present; lineage may be NULL, repeats stay.

    A plain ``isNotNull`` filter (not ``na.drop``, which would also drop NaN);
    Catalyst pushes it into the Parquet scan.
    """
    return cast_observations(raw).filter(_complete())


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops; with :func:`staging` it partitions the table."""
    return cast_observations(raw).filter(~_complete())


def daily_rates(staged: DataFrame) -> DataFrame:
    """The daily fact table: date, series and value of every staging row."""
    return staged.select("observation_date", "series_id", "value")


def select_series(df: DataFrame, series_ids: Iterable[str]) -> DataFrame:
    """Rows of the given series (exact text); pushed down as an IN filter."""
    ids = [series_ids] if isinstance(series_ids, str) else list(series_ids)
    return df.filter(F.col("series_id").isin(ids))


def select_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= observation_date <= end; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("observation_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("observation_date") <= F.lit(end).cast("date"))
    return df.filter(cond)


def latest_rows(staged: DataFrame) -> DataFrame:
    """Reduce staging to one row per (series_id, observation_date), with its load time.

    The kept row has the latest ``ingested_at`` (NULL counts as oldest), then
    the greater value (NaN greatest).  This is a max over a struct with a
    map-side partial step: a key repeated millions of times is folded before
    the shuffle.
    """
    best = F.max(F.struct("ingested_at", "value")).alias("best")
    return (staged.groupBy("series_id", "observation_date").agg(best)
            .select("series_id", "observation_date", F.col("best.value").alias("value"), "best.ingested_at"))


def latest_per_key(staged: DataFrame) -> DataFrame:
    """The series, date and value of :func:`latest_rows`."""
    return latest_rows(staged).drop("ingested_at")


def staging_view_sql(raw_table: str) -> str:
    """Definition of the published staging view over a catalog raw table.

    Same rows as :func:`staging`, written as SQL because a persistent view is
    stored as SQL text.
    """
    return (
        "SELECT CAST(series_id AS STRING) AS series_id, CAST(observation_date AS DATE) AS observation_date, "
        "CAST(value AS DOUBLE) AS value, CAST(ingested_at AS TIMESTAMP) AS ingested_at, "
        "CAST(source AS STRING) AS source "
        f"FROM {raw_table} "
        "WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND value IS NOT NULL")
