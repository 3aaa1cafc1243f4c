"""Running a micro-batch job with exactly-once output.

Every streaming job here writes through ``foreachBatch``.  Each micro-batch's
output goes to folders keyed by the batch (epoch) id and is written in
overwrite mode, or is an idempotent upsert, so a micro-batch that is retried
after a failure rewrites the same result; the checkpoint records offsets
only after the batch function returns, so a restart neither skips nor
repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Start ``stream`` with ``on_batch`` as sink; with ``available_now`` wait until caught up."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
