"""Repair raw rows: restore mistyped series ids and keep one row per series and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.merge import KEY, RAW_COLUMNS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(series_id: Column) -> Column:
    """A series id without spaces around it and with A-Z in lower case."""
    return F.translate(F.trim(series_id), UPPER, LOWER)


def with_repaired_series(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw rows with ``repaired``, the catalog id they belong to, and ``reason``, why they have none.

    An id of the catalog stays.  Another one is repaired if exactly one catalog id
    is written like it but for case and spaces around it.  Ids are matched once
    each, not once per row.
    """
    ids = raw.select("series_id").distinct().filter("series_id IS NOT NULL")
    exact = catalog.select("series_id", F.lit(True).alias("listed")).distinct()
    alike = catalog.select("series_id").distinct().groupBy(folded(F.col("series_id")).alias("folded")).agg(
        F.min("series_id").alias("only"), F.count("*").alias("n"))
    fate = (ids.join(exact, "series_id", "left").withColumn("folded", folded(F.col("series_id"))).join(alike, "folded", "left")
            .select("series_id", F.when(F.col("listed"), F.col("series_id")).when(F.col("n") == 1, F.col("only")).alias("repaired"),
                    F.when(F.col("n") > 1, "ambiguous_series").otherwise("unknown_series").alias("why")))
    reason = (F.when(F.col("series_id").isNull(), "no_series").when(F.col("observation_date").isNull(), "no_date")
              .when(F.col("repaired").isNull(), F.col("why")))
    return raw.join(fate, "series_id", "left").select(*(raw[c] for c in RAW_COLUMNS), "repaired", reason.alias("reason"))


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """The row to keep of each key: one with a value first, then the latest load, the greater value, the greater source.

    NULLs come last and NaN is the greatest value.  A grouped max with a
    map-side partial step.
    """
    best = F.max(F.struct(F.col("value").isNotNull().alias("filled"), "ingested_at", "value", "source")).alias("b")
    return rows.groupBy(*KEY).agg(best).select(*KEY, "b.value", "b.ingested_at", "b.source")
