"""Merge staged batches into the raw table as they arrive.

Batches arrive whole and in load order.  Each micro-batch is applied with
the batch-replay rules: conflicting batches are rejected whole (and listed),
the last accepted batch wins per key, untouched rows stay.  The upsert is
idempotent, so a retried micro-batch leaves the table as the first attempt
did, and the streaming checkpoint records which files were applied.

Staged rows far outnumber the keys they restate, so they are shuffled only
twice: to find the batches to refuse, and to find each key's last row.  Both
results are written to the log folder, and what follows reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import schemas
from ratewise.operators import merge as M
from ratewise.sinks import raw_table
from ratewise.sources.stream import read_stream
from ratewise.streaming import runner


def apply_stream(spark: SparkSession, stage_path: str, raw_path: str, log_dir: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    def on_batch(batch: DataFrame, epoch: int) -> None:
        def kept(df: DataFrame, part: str) -> DataFrame:
            path = f"{log_dir}/{part}/epoch={epoch}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        refused = kept(M.rejected_batches(batch), "refused")
        kept(M.batch_key_conflicts(batch.join(refused, "batch_id", "left_semi")), "rejected")
        raw_table.upsert(spark, raw_path, kept(M.last_rows(batch.join(refused, "batch_id", "left_anti")), "winners"))

    stream = read_stream(spark, stage_path, schemas.STAGE_BATCHES, max_files_per_trigger)
    return runner.run(stream, on_batch, checkpoint, available_now)
