"""Streaming jobs run to completion over the landed tables (available-now trigger).

Each job reads its landed table as a stream, keeps its checkpoint and state
under a fresh run folder and returns the final result, read back.  Pointed at
a folder that keeps receiving files, and started with ``available_now=False``,
the same functions run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise import config
from ratewise.jobs.loading import raw_of_run
from ratewise.session import new_run_dir
from ratewise.sinks import raw_table
from ratewise.sources.tables import table_path
from ratewise.streaming import apply_batches, features, freshness, normalize


def stream_normalize_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize answers as a stream; repeat deliveries give their rows once."""
    run = new_run_dir(spark, "stream-normalize")
    normalize.normalize_stream(spark, table_path(tables_dir, "rate_payloads"), f"{run}/out", f"{run}/checkpoint")
    return normalize.read_rows(spark, f"{run}/out")


def stream_apply_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply staged batches as a stream in load order; ends at the batch replay's table."""
    run = new_run_dir(spark, "stream-apply")
    path = raw_of_run(spark, run, tables_dir)
    apply_batches.apply_stream(spark, table_path(tables_dir, "stage_batches"), path, f"{run}/log",
                               f"{run}/checkpoint")
    return raw_table.read(spark, path)


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the feature mart current from a stream of raw rows in any order."""
    run = new_run_dir(spark, "stream-features")
    features.features_stream(spark, table_path(tables_dir, "rate_observations"), f"{run}/state", f"{run}/checkpoint")
    return features.read_features(spark, f"{run}/state")


def stream_freshness(spark: SparkSession, tables_dir: str, now=config.DEFAULT_RUN_TIME) -> DataFrame:
    """Watch the newest load time as a stream; ends with the batch freshness verdict."""
    run = new_run_dir(spark, "stream-freshness")
    freshness.freshness_stream(spark, table_path(tables_dir, "rate_observations"), f"{run}/state", f"{run}/checkpoint")
    return freshness.verdict(spark, f"{run}/state", now)
