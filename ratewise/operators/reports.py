"""Reports over the feature mart: yearly volatility, latest rates, dashboard sets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.staging import select_dates, select_series


def _year():
    return F.year("observation_date").cast("long").alias("year")


def yearly_volatility(features: DataFrame) -> DataFrame:
    """Mean rolling_std_14 per calendar year, pooled over series, year ascending."""
    return (features.groupBy(_year())
            .agg(F.avg("rolling_std_14").alias("avg_volatility"))
            .orderBy("year"))


def yearly_volatility_by_series(features: DataFrame) -> DataFrame:
    """Row count and mean rolling_std_14 per series and calendar year."""
    return (features.groupBy("series_id", _year())
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("rolling_std_14").alias("avg_volatility")))


def latest_rates(features: DataFrame) -> DataFrame:
    """Each series' row with the greatest date: value, last change and return.

    A max over a struct led by the date; the feature window already hashes rows
    by series, so this aggregate adds no shuffle.
    """
    last = F.max(F.struct("observation_date", "value", "daily_change", "pct_change")).alias("last")
    return (features.groupBy("series_id").agg(last)
            .select("series_id", "last.observation_date", "last.value", "last.daily_change", "last.pct_change"))


def _filtered(features: DataFrame, series_ids: Iterable[str] | None, start, end) -> DataFrame:
    # Filters sit above the window: a date filter must not cut the history the
    # frames see.  Catalyst still pushes the series filter below the window,
    # because the window is partitioned by series.
    out = features
    if series_ids is not None:
        out = select_series(out, series_ids)
    return select_dates(out, start, end)


def rates_wide(features: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """One row per date on which a chosen series has a row, one column per series."""
    ids = list(series_ids)
    return (select_series(features, ids)
            .groupBy("observation_date")
            .pivot("series_id", ids)
            .agg(F.first("value")))


def changes(features: DataFrame, series_ids=None, start=None, end=None) -> DataFrame:
    return _filtered(features, series_ids, start, end).select(
        "observation_date", "series_id", "daily_change", "pct_change")


def trend(features: DataFrame, series_ids=None, start=None, end=None) -> DataFrame:
    return _filtered(features, series_ids, start, end).select("observation_date", "series_id", "value", "ma_7")


def volatility(features: DataFrame, series_ids=None, start=None, end=None) -> DataFrame:
    return _filtered(features, series_ids, start, end).select("observation_date", "series_id", "rolling_std_14")


def date_window(features: DataFrame, start, end) -> DataFrame:
    """Feature rows for one date range; frames still see all earlier history."""
    return select_dates(features, start, end)


def period_rates(reduced: DataFrame) -> DataFrame:
    """Per series and month, quarter and year: days with a rate, mean, closing, highest and lowest value.

    Only finite values above 0 are rates.  The rows are folded to months once;
    quarters and years are made of months.
    """
    usable = reduced.filter((F.col("value") > 0) & (F.col("value") < float("inf")))
    months = usable.groupBy("series_id", F.trunc("observation_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"), F.sum("value").alias("total"), F.max(F.struct("observation_date", "value")).alias("last"),
        F.max("value").alias("high"), F.min("value").alias("low"))
    starts = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("month", p).cast("date").alias("period_start"))
                       for p in ("month", "quarter", "year")))
    return (months.withColumn("p", F.explode(starts)).groupBy("series_id", "p.period", "p.period_start")
            .agg(F.sum("n_days").alias("n_days"), (F.sum("total") / F.sum("n_days")).alias("avg_value"),
                 F.max("last")["value"].alias("close_value"), F.max("high").alias("high_value"), F.min("low").alias("low_value")))
