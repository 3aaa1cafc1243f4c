"""Compare stored rates with the rates API's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.merge import KEY


def disagreements(stored: DataFrame, api: DataFrame) -> DataFrame:
    """Keys on which two tables of one value per key differ, with both values.

    status is 'missing' when only the API has a value, 'extra' when only the
    stored table has one and 'different' when the two are unequal; NaN equals
    NaN.  Both sides meet in one grouped aggregate, so a key takes part with two
    rows however often it was stored or recorded.
    """
    sides = (stored.select(*KEY, F.col("value").alias("stored_value"), F.lit(None).cast("double").alias("api_value"))
             .unionByName(api.select(*KEY, F.lit(None).cast("double").alias("stored_value"), F.col("value").alias("api_value"))))
    both = sides.groupBy(*KEY).agg(F.max("stored_value").alias("stored_value"), F.max("api_value").alias("api_value"))
    status = (F.when(F.col("stored_value").isNull(), "missing").when(F.col("api_value").isNull(), "extra")
              .when(F.col("stored_value") != F.col("api_value"), "different"))
    return both.withColumn("status", status).filter("status IS NOT NULL").select(*KEY, "status", "stored_value", "api_value")
