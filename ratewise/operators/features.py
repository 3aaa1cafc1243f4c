"""Feature mart: change, return, moving average and rolling volatility.

All four features share one window ``partitionBy(series_id).orderBy(date)``,
so the plan has one exchange, one sort and one window operator.  Frames count
rows, not days: gaps and weekends are not filled, and frames cross year ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config


def series_window():
    return Window.partitionBy("series_id").orderBy("observation_date")


def change(value: Column, previous: Column) -> Column:
    """value - previous; NULL without a previous row, NaN if either is NaN."""
    return value - previous


def simple_return(value: Column, previous: Column) -> Column:
    """value / previous - 1, NULL when previous is 0 (or -0) or missing."""
    return F.when(previous != F.lit(0.0), F.try_divide(value, previous) - F.lit(1.0))


def moving_average(n: int = config.MA_ROWS) -> Column:
    """Mean of this row and up to n-1 preceding rows of the series."""
    return F.avg("value").over(series_window().rowsBetween(-(n - 1), Window.currentRow))


def rolling_std(n: int = config.STD_ROWS) -> Column:
    """Population standard deviation of this row and up to n-1 preceding levels."""
    return F.stddev_pop("value").over(series_window().rowsBetween(-(n - 1), Window.currentRow))


def with_previous(df: DataFrame) -> DataFrame:
    return df.withColumn("_prev", F.lag("value").over(series_window()))


def daily_change(reduced: DataFrame) -> DataFrame:
    return (with_previous(reduced)
            .select("series_id", "observation_date", "value",
                    change(F.col("value"), F.col("_prev")).alias("daily_change")))


def pct_change(reduced: DataFrame) -> DataFrame:
    return (with_previous(reduced)
            .select("series_id", "observation_date", "value",
                    simple_return(F.col("value"), F.col("_prev")).alias("pct_change")))


def ma(reduced: DataFrame, n: int = config.MA_ROWS) -> DataFrame:
    return reduced.select("series_id", "observation_date", "value", moving_average(n).alias("ma_7"))


def rolling_stddev(reduced: DataFrame, n: int = config.STD_ROWS) -> DataFrame:
    return reduced.select("series_id", "observation_date", "value", rolling_std(n).alias("rolling_std_14"))


def features(reduced: DataFrame, ma_rows: int = config.MA_ROWS, std_rows: int = config.STD_ROWS) -> DataFrame:
    """The feature mart over rows already reduced to one per key.

    The previous value is computed once and reused by change and return.
    One window task holds one whole series, which after the reduction is at
    most one row per day.
    """
    prev = F.col("_prev")
    return (with_previous(reduced)
            .select(
                "observation_date", "series_id", "value",
                change(F.col("value"), prev).alias("daily_change"),
                simple_return(F.col("value"), prev).alias("pct_change"),
                moving_average(ma_rows).alias("ma_7"),
                rolling_std(std_rows).alias("rolling_std_14")))
