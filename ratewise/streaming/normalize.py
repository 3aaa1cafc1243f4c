"""Normalize landed API answers continuously as they arrive.

Answers are judged per row as they arrive (no shuffle), repeat deliveries of
a payload_id are dropped against the ids seen so far (streaming state, one
small row per payload), usable answers become long rows and unusable ones
are quarantined with their reason and body.  The final result over the
whole stream equals the batch normalization of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import schemas
from ratewise.operators import payloads as P
from ratewise.sources.stream import read_stream
from ratewise.streaming import runner


def judged_stream(payloads: DataFrame) -> DataFrame:
    return P.judge_rows(payloads).dropDuplicates(["payload_id"])


def normalize_stream(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Run the stream; rows land in ``out_dir/rows``, quarantine in ``out_dir/quarantine``."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            P.normalize(batch).write.mode("overwrite").parquet(f"{out_dir}/rows/epoch={epoch}")
            P.quarantine(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}")
        finally:
            batch.unpersist()

    stream = judged_stream(read_stream(spark, source_path, schemas.PAYLOADS))
    return runner.run(stream, on_batch, checkpoint, available_now)


def read_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select("payload_id", "series_id", "observation_date", "value")
