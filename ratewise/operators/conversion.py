"""Amounts booked in many currencies, converted at the rate of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators import features as feat


def daily_quotes(reduced: DataFrame) -> DataFrame:
    """series_id, ``day``, ``rate`` and ``rate_date``: the rate that holds on every calendar day.

    A rate must be finite and above 0.  It holds until the next such rate, and
    at most until the series' last row, whatever that row holds.  Written out by
    day, rates join amounts by equality, and are as many as the calendar has days.
    """
    last_row = F.max("observation_date").over(Window.partitionBy("series_id"))
    rates = (reduced.withColumn("last_row", last_row)
             .filter((F.col("value") > 0) & (F.col("value") < F.lit(float("inf"))))  # NaN is greater than infinity
             .withColumn("next_date", F.lead("observation_date").over(feat.series_window())))
    until = F.coalesce(F.date_sub("next_date", 1), "last_row")
    return rates.select("series_id", F.explode(F.sequence("observation_date", until)).alias("day"),
                        F.col("value").alias("rate"), F.col("observation_date").alias("rate_date"))


def convert(amounts: DataFrame, quotes: DataFrame, amount: str, day: str) -> DataFrame:
    """``amounts`` with rate_date, rate and ``amount`` times rate; all three NULL where no rate holds.

    ``amounts`` names the series to convert with in ``series_id``; no row is lost.
    """
    return (amounts.join(quotes.withColumnRenamed("day", day), ["series_id", day], "left")
            .withColumn("amount", F.col(amount) * F.col("rate")))
