"""Apply staged load batches to the raw table in load order.

The order is ``(ingested_at, batch_id)``.  A batch that holds one key twice
with different values is rejected whole and listed with its conflicting
keys.  Applying the remaining batches one by one is equivalent to one
set-based merge of each key's row from the last batch holding it, so the
whole backlog is applied with a single aggregate and a single upsert.

The log folder remembers between calls which batches were read, and per key
the place in that order of the batch it was last taken from.  A batch that
arrives late therefore never replaces the row of a batch loaded after it: any
split of the batches over several calls ends at the same table.  The batch ids
are logged last; a stop before that applies the same batches again, which
leaves the table as it was.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import merge as M
from ratewise.sinks import raw_table

WINNERS_SCHEMA = ("series_id string, observation_date date, value double, ingested_at timestamp, source string, "
                  "batch_id bigint, call bigint")


def apply_batches(spark: SparkSession, raw_path: str, stage: DataFrame, log_dir: str) -> list[int]:
    """Apply every batch of ``stage`` not read before to the table at ``raw_path``.

    Appends to ``log_dir/rejected`` the conflicting keys of rejected batches,
    to ``log_dir/winners`` the rows that go into the table, and to
    ``log_dir/applied`` and ``log_dir/refused`` the batch ids.  Returns the
    years rewritten.  Which batches conflict is found once and written to
    ``log_dir/conflicting``; the later steps read that short list, so no staged
    rows are held in memory between them.
    """
    call = time.time_ns()
    applied_path, refused_path, winners_path = (f"{log_dir}/{part}" for part in ("applied", "refused", "winners"))
    pending = stage
    for path in (applied_path, refused_path):
        if raw_table.exists(spark, path):
            pending = pending.join(spark.read.schema("batch_id bigint").parquet(path), "batch_id", "left_anti")
    conflicting = f"{log_dir}/conflicting/call={call}"
    M.rejected_batches(pending).write.parquet(conflicting)
    bad = spark.read.schema("batch_id bigint").parquet(conflicting)
    (M.batch_key_conflicts(pending.join(bad, "batch_id", "left_semi"))
     .write.mode("append").parquet(f"{log_dir}/rejected"))
    accepted = pending.join(bad, "batch_id", "left_anti")
    best = F.max(F.struct("ingested_at", "batch_id", "value", "source")).alias("b")
    winners = accepted.groupBy(*M.KEY).agg(best)
    if raw_table.exists(spark, winners_path):
        earlier = (spark.read.schema(WINNERS_SCHEMA).parquet(winners_path).groupBy(*M.KEY)
                   .agg(F.max(F.struct("ingested_at", "batch_id")).alias("last")))
        newer = F.col("last").isNull() | (F.struct("b.ingested_at", "b.batch_id") >= F.col("last"))
        winners = winners.join(earlier, M.KEY, "left").filter(newer)
    (winners.select(*M.KEY, "b.value", "b.ingested_at", "b.source", "b.batch_id")
     .write.parquet(f"{winners_path}/call={call}"))
    rows = spark.read.schema(WINNERS_SCHEMA).parquet(winners_path).filter(F.col("call") == call)
    years = raw_table.upsert(spark, raw_path, rows.select(*M.RAW_COLUMNS))
    bad.write.mode("append").parquet(refused_path)
    accepted.select("batch_id").distinct().write.mode("append").parquet(applied_path)
    return years


def rejected(spark: SparkSession, log_dir: str) -> DataFrame:
    """The conflicting keys of all rejected batches, each once even if a stopped call listed them before."""
    return spark.read.parquet(f"{log_dir}/rejected").distinct()
