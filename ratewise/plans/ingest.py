"""Incremental and backfill loads of many series at once.

A load is one chain of DataFrame operations for all requested series:

    requests -> validation -> ranges --+
    payloads -> judging -> answer per request -> rows in range -> batch -> stage -> upsert
                       +-> quarantine

Each request uses its latest-fetched usable answer; where several requests
give one (series_id, observation_date), the answer fetched last wins, then
the larger payload_id, then the later element of the answer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import config, schemas
from ratewise.operators import payloads as P
from ratewise.operators import requests as R
from ratewise.sinks import raw_table


def _ts(value):
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def stamp_lineage(rows: DataFrame, run_time=config.DEFAULT_RUN_TIME, source: str = config.API_SOURCE) -> DataFrame:
    """Add the load time of the run (one instant for every row) and the source label."""
    return rows.withColumns({"ingested_at": _ts(run_time), "source": F.lit(source)})


def batch_from_ranges(ranges: DataFrame, judged: DataFrame, run_time=config.DEFAULT_RUN_TIME,
                      source: str = config.API_SOURCE) -> DataFrame:
    """Typed, lineage-stamped rows of the chosen answers inside each request's range.

    ``ranges`` has request_id, start_date and end_date.  The joins are keyed
    by request and carry one row per request on the small side.
    """
    answers = P.latest_answers(judged).select("request_id", "payload_id")
    rows = P.normalized_rows(judged).join(answers, ["request_id", "payload_id"], "left_semi")
    in_range = (rows.join(ranges.select("request_id", "start_date", "end_date"), "request_id")
                .filter(F.col("observation_date").between(F.col("start_date"), F.col("end_date"))))
    best = F.max(F.struct("fetched_at", "payload_id", "pos", "value")).alias("b")
    rows = (in_range.groupBy("series_id", "observation_date").agg(best)
            .select("series_id", "observation_date", F.col("b.value").alias("value")))
    return stamp_lineage(rows, run_time, source)


def incremental_batch(requests: DataFrame, judged: DataFrame, raw: DataFrame,
                      run_time=config.DEFAULT_RUN_TIME, default_start=config.DEFAULT_START) -> DataFrame:
    valid = R.validate_requests(requests, default_start)
    return batch_from_ranges(R.incremental_ranges(valid, raw, default_start, R.loadable()), judged, run_time)


def backfill_batch(requests: DataFrame, judged: DataFrame, run_time=config.DEFAULT_RUN_TIME,
                   default_start=config.DEFAULT_START) -> DataFrame:
    ranges = R.backfill_ranges(R.validate_requests(requests, default_start), R.loadable()).filter("fetchable")
    return batch_from_ranges(ranges, judged, run_time)


def write_stage(batch: DataFrame, stage_path: str) -> bool:
    """Write the batch to its per-run stage folder, replacing an earlier stage.

    Writes nothing and returns False for an empty batch.  The batch is kept
    (memory, spilling to disk) between the emptiness test and the write so
    the load is computed once; a lost executor only recomputes its part.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if batch.isEmpty():
            return False
        batch.write.mode("overwrite").parquet(stage_path)
        return True
    finally:
        batch.unpersist()


def read_stage(spark: SparkSession, stage_path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW).parquet(stage_path)


def load_counts(requested_series: DataFrame, stage: DataFrame) -> DataFrame:
    """Rows processed per requested series (0 when nothing new) plus a NULL-keyed total."""
    counts = stage.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    per = (requested_series.select("series_id").distinct().join(counts, "series_id", "left")
           .select("series_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")))
    return per.rollup("series_id").agg(F.sum("n_rows").cast("long").alias("n_rows"))


@dataclass
class LoadResult:
    """What one load did: where the stage, quarantine and row counts are, and the years rewritten."""

    stage_path: str | None
    quarantine_path: str
    years: list
    counts_path: str | None = None


def load_answers(spark: SparkSession, raw_path: str, answers: DataFrame, to_batch: Callable[[DataFrame], DataFrame],
                 requested: DataFrame, run_dir: str) -> LoadResult:
    """Load landed answers into the raw table at ``raw_path``.

    Quarantines unusable answers (bodies included) apart from the data, stages
    under ``run_dir`` the batch that ``to_batch`` makes of the judged answers,
    counts its rows for every series of ``requested`` and upserts it; an empty
    batch writes nothing.  Rerunning with the same ``run_dir`` after a stop merges
    the batch already staged there, so the table ends as one uninterrupted load
    leaves it.
    """
    stage_path = f"{run_dir}/stage"
    quarantine_path = f"{run_dir}/quarantine"
    counts_path = f"{run_dir}/counts"
    staged = raw_table.exists(spark, f"{stage_path}/_SUCCESS")
    if not staged:
        # Judged answers feed the quarantine and the batch; keep them for the load so the answers are parsed once.
        judged = P.judge(answers).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            P.quarantine(judged).write.mode("overwrite").parquet(quarantine_path)
            staged = write_stage(to_batch(judged), stage_path)
        finally:
            judged.unpersist()
    if not raw_table.exists(spark, f"{counts_path}/_SUCCESS"):
        # Before the merge: the requested series may depend on what the table holds.
        stage = read_stage(spark, stage_path) if staged else spark.createDataFrame([], schemas.RAW)
        load_counts(requested, stage).write.mode("overwrite").parquet(counts_path)
    if not staged:
        return LoadResult(None, quarantine_path, [], counts_path)
    years = raw_table.upsert(spark, raw_path, read_stage(spark, stage_path))
    return LoadResult(stage_path, quarantine_path, years, counts_path)


def load(spark: SparkSession, raw_path: str, requests: DataFrame, payloads: DataFrame, mode: str,
         run_dir: str, run_time=config.DEFAULT_RUN_TIME, default_start=config.DEFAULT_START) -> LoadResult:
    """Load the answers to all requests of one mode, as :func:`load_answers` does."""
    if mode not in config.MODES:
        raise ValueError(f"unknown load mode {mode!r}")
    valid = R.validate_requests(requests, default_start)
    if mode == "incremental":
        ranges = R.incremental_ranges(valid, raw_table.read(spark, raw_path), default_start, R.loadable())
    else:
        ranges = R.backfill_ranges(valid, R.loadable()).filter("fetchable")
    return load_answers(spark, raw_path, payloads, lambda judged: batch_from_ranges(ranges, judged, run_time),
                        ranges, run_dir)
