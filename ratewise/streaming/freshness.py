"""Watch load freshness while raw rows arrive.

A streaming global aggregate keeps the newest load time seen so far (one
value of state); each micro-batch stores it, and the verdict is computed
from the stored value against the caller's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config, schemas
from ratewise.operators import quality
from ratewise.sinks import raw_table
from ratewise.sources.stream import read_stream
from ratewise.streaming import runner


def freshness_stream(spark: SparkSession, source_path: str, state_dir: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    newest = read_stream(spark, source_path, schemas.RAW, max_files_per_trigger).agg(
        F.max("ingested_at").alias("newest_ingested_at"))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/newest")

    return runner.run(newest, on_batch, checkpoint, available_now, output_mode="complete")


def verdict(spark: SparkSession, state_dir: str, now=config.DEFAULT_RUN_TIME) -> DataFrame:
    path = f"{state_dir}/newest"
    if raw_table.exists(spark, path):
        newest = spark.read.schema("newest_ingested_at timestamp").parquet(path)
    else:
        newest = spark.createDataFrame([], "newest_ingested_at timestamp")
    rows = newest.select(F.col("newest_ingested_at").alias("ingested_at"))
    return quality.freshness(rows, now)
