"""Rates over time: every version a value has had, a rate for every calendar day, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import features as feat
from ratewise.operators.merge import KEY, rejected_batches


def value_versions(raw: DataFrame, stage: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Every value each key has had, with the time it was current.

    Loaded rows are the complete rows of the raw table and all rows of staged
    batches that hold no key with two values.  Of the rows of one key and load
    time one counts: a staged row before a stored one, then the larger batch_id,
    then the greater value (NaN greatest).  A value equal to the one before it
    starts no new version.  A key's versions follow each other without a break,
    the last one without an end.

    ``refused`` has the ids of the batches to leave out, if they are stored
    already: Spark then knows how few they are and does not shuffle the staged
    rows to leave them out.
    """
    stored = raw.dropna(subset=["ingested_at", *KEY]).filter("value IS NOT NULL")
    accepted = stage.join(rejected_batches(stage) if refused is None else refused, "batch_id", "left_anti")
    place = lambda staged, batch: (F.col("ingested_at").alias("valid_from"), F.lit(staged).alias("staged"), batch.alias("batch_id"), "value")
    loaded = (stored.select(*KEY, *place(False, F.lit(None).cast("long")))
              .unionByName(accepted.select(*KEY, *place(True, F.col("batch_id")))))
    # Dealt out by key once, for the rows of one load time and for the windows over all load times of a key.
    at_once = (loaded.repartition(*KEY).groupBy(*KEY, "valid_from").agg(F.max(F.struct("staged", "batch_id", "value")).alias("row"))
               .select(*KEY, "valid_from", F.col("row.value").alias("value")))
    by_time = Window.partitionBy(*KEY).orderBy("valid_from")
    changes = (at_once.withColumn("before", F.lag("value").over(by_time))
               .filter("before IS NULL OR before != value"))
    return changes.select(*KEY, F.row_number().over(by_time).cast("long").alias("version"), "value", "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"))


def calendar_rates(reduced: DataFrame) -> DataFrame:
    """A rate for every calendar day from a series' first to its last date.

    A day without a rate takes the last one before it; nothing is carried past
    the last date.  Each rate is laid out over its own days only, so no join with
    a calendar is needed.
    """
    following = F.lead("observation_date").over(feat.series_window())
    last_day = F.coalesce(F.date_sub(following, 1), F.col("observation_date"))
    return (reduced.withColumn("last_day", last_day)
            .select("series_id", F.explode(F.sequence("observation_date", "last_day")).alias("calendar_date"), "value",
                    F.col("observation_date").alias("rate_date")))


def series_gaps(daily: DataFrame) -> DataFrame:
    """Runs of business days inside a series' span on which it has no row.

    A business day is one on which some series has a row, so weekends and
    holidays are no gaps.  The days are numbered once, in one task: they are as
    many as the calendar has, whatever the table holds.
    """
    days = daily.select("series_id", "observation_date").distinct()
    in_order = Window.orderBy("observation_date")
    calendar = days.select("observation_date").distinct().select(
        "observation_date", F.row_number().over(in_order).alias("place"),
        F.lag("observation_date").over(in_order).alias("day_before"),
        F.lead("observation_date").over(in_order).alias("day_after"))
    previous = F.lag(F.struct("observation_date", "place", "day_after")).over(feat.series_window())
    return (days.join(calendar, "observation_date").withColumn("previous", previous)
            .filter("place > previous.place + 1")
            .select("series_id", F.col("previous.day_after").alias("first_missing"), F.col("day_before").alias("last_missing"),
                    (F.col("place") - F.col("previous.place") - 1).cast("long").alias("n_missing"),
                    F.datediff("observation_date", "previous.observation_date").cast("long").alias("calendar_days")))


def outliers(latest: DataFrame, deviations: float = config.OUTLIER_DEVIATIONS, n: int = config.STD_ROWS) -> DataFrame:
    """Returns far outside the ``n`` returns before them, with the load time of their rows.

    ``latest`` has one row per key with its ingested_at.  Only finite returns
    are judged or counted, and only after ``n`` others.  The return itself is not
    part of its baseline, so a bad load cannot hide itself; it does count for
    later days.
    """
    returns = (feat.with_previous(latest)
               .withColumn("pct_change", feat.simple_return(F.col("value"), F.col("_prev")))
               .filter(F.abs("pct_change") < F.lit(float("inf"))))  # false for NULL and NaN, which is the greatest value
    before = feat.series_window().rowsBetween(-n, -1)
    judged = returns.select(
        *KEY, "value", "pct_change", F.avg("pct_change").over(before).alias("mean_return"),
        F.stddev_pop("pct_change").over(before).alias("std_return"), "ingested_at", F.count("pct_change").over(before).alias("n"))
    far = F.abs(F.col("pct_change") - F.col("mean_return")) > deviations * F.col("std_return") + 1e-9
    return judged.filter((F.col("n") == n) & far).drop("n")
