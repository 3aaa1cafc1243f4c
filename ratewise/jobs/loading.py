"""Jobs that load landed answers into the raw table, stage batches and merge them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ratewise import config, schemas
from ratewise.operators import merge as M
from ratewise.operators import payloads as P
from ratewise.operators import requests as R
from ratewise.plans import ingest
from ratewise.session import new_run_dir
from ratewise.sinks import raw_table
from ratewise.sources.tables import read_observations, read_table, table_path


def raw_of_run(spark: SparkSession, run_dir: str, tables_dir: str) -> str:
    """A raw table of this run that begins as the landed one; only years that the run changes are written."""
    read_observations(spark, tables_dir)  # schema check
    path = f"{run_dir}/raw"
    raw_table.begin(spark, path, table_path(tables_dir, "rate_observations"))
    return path


def _stage_job(spark, tables_dir, mode, run_time):
    run = new_run_dir(spark, f"stage-{mode}")
    requests = read_table(spark, tables_dir, "load_requests")
    judged = P.judge(read_table(spark, tables_dir, "rate_payloads")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if mode == "incremental":
            batch = ingest.incremental_batch(requests, judged, read_observations(spark, tables_dir), run_time)
        else:
            batch = ingest.backfill_batch(requests, judged, run_time)
        stage_path = f"{run}/stage"
        if not ingest.write_stage(batch, stage_path):
            return spark.createDataFrame([], schemas.RAW)
    finally:
        judged.unpersist()
    return ingest.read_stage(spark, stage_path)


def stage_incremental_batch(spark: SparkSession, tables_dir: str, run_time=config.DEFAULT_RUN_TIME) -> DataFrame:
    """The staged batch of an incremental load, before it is merged."""
    return _stage_job(spark, tables_dir, "incremental", run_time)


def stage_backfill_batch(spark: SparkSession, tables_dir: str, run_time=config.DEFAULT_RUN_TIME) -> DataFrame:
    """The staged batch of a backfill load, before it is merged."""
    return _stage_job(spark, tables_dir, "backfill", run_time)


def _ingest_job(spark, tables_dir, mode, run_time):
    run = new_run_dir(spark, f"ingest-{mode}")
    raw_path = raw_of_run(spark, run, tables_dir)
    ingest.load(spark, raw_path, read_table(spark, tables_dir, "load_requests"),
                read_table(spark, tables_dir, "rate_payloads"), mode, f"{run}/load", run_time)
    return raw_table.read(spark, raw_path)


def ingest_incremental(spark: SparkSession, tables_dir: str, run_time=config.DEFAULT_RUN_TIME) -> DataFrame:
    """The raw table after loading every pending incremental request."""
    return _ingest_job(spark, tables_dir, "incremental", run_time)


def ingest_backfill(spark: SparkSession, tables_dir: str, run_time=config.DEFAULT_RUN_TIME) -> DataFrame:
    """The raw table after restating history from every valid backfill request."""
    return _ingest_job(spark, tables_dir, "backfill", run_time)


def load_counts(spark: SparkSession, tables_dir: str, run_time=config.DEFAULT_RUN_TIME) -> DataFrame:
    """Rows the incremental load processes per requested series, and in total."""
    requests = read_table(spark, tables_dir, "load_requests")
    raw = read_observations(spark, tables_dir)
    ranges = R.incremental_ranges(R.validate_requests(requests), raw)
    stage = _stage_job(spark, tables_dir, "incremental", run_time)
    return ingest.load_counts(ranges, stage)


def write_raw_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw table partitioned by year and clustered by series; read it back."""
    run = new_run_dir(spark, "raw-by-year")
    path = f"{run}/raw"
    raw_table.write_by_year(read_observations(spark, tables_dir), path)
    return raw_table.read_by_year(spark, path)


def _stage(spark, tables_dir):
    return read_table(spark, tables_dir, "stage_batches")


def batch_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of a staged batch carried by rows with different values."""
    return M.batch_key_conflicts(_stage(spark, tables_dir))


def merge_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows paired with the stored rows of their key: old and new values."""
    return M.matched(_stage(spark, tables_dir), read_observations(spark, tables_dir))


def merge_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose key is not stored yet (the inserts)."""
    return M.unmatched(_stage(spark, tables_dir), read_observations(spark, tables_dir))


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch, merged alone: keys updated and inserted, rows kept, conflict."""
    return M.merge_summary(_stage(spark, tables_dir), read_observations(spark, tables_dir))


def revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: dates whose stored value staged rows change, and the largest change."""
    return M.revision_summary(_stage(spark, tables_dir), read_observations(spark, tables_dir))


def _upsert_current(spark, tables_dir, path, stage):
    """Merge the current batch into the table at ``path``; refuse a conflicting batch."""
    batch = M.current_batch(stage)
    conflicts = M.rejected_batches(batch)
    if not conflicts.isEmpty():
        return []
    return raw_table.upsert(spark, path, M.one_row_per_key(batch))


def upsert_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after merging the batch loaded last (unchanged if it conflicts)."""
    run = new_run_dir(spark, "upsert")
    path = raw_of_run(spark, run, tables_dir)
    _upsert_current(spark, tables_dir, path, _stage(spark, tables_dir))
    return raw_table.read(spark, path)


def upsert_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch loaded last twice; the second merge must change nothing."""
    run = new_run_dir(spark, "upsert-twice")
    path = raw_of_run(spark, run, tables_dir)
    stage = _stage(spark, tables_dir)
    _upsert_current(spark, tables_dir, path, stage)
    _upsert_current(spark, tables_dir, path, stage)
    return raw_table.read(spark, path)


def replay_stage_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after applying every conflict-free staged batch in load order."""
    from ratewise.plans import replay

    run = new_run_dir(spark, "replay")
    path = raw_of_run(spark, run, tables_dir)
    replay.apply_batches(spark, path, _stage(spark, tables_dir), f"{run}/log")
    return raw_table.read(spark, path)


def features_after_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every staged batch, then rebuild and publish the feature mart from the result."""
    from ratewise.jobs.models import FEATURES_TABLE
    from ratewise.operators import features as feat
    from ratewise.operators import staging
    from ratewise.plans import replay
    from ratewise.sinks.catalog import publish_table

    run = new_run_dir(spark, "replay-features")
    path = raw_of_run(spark, run, tables_dir)
    replay.apply_batches(spark, path, _stage(spark, tables_dir), f"{run}/log")
    reduced = staging.latest_per_key(staging.staging(raw_table.read(spark, path)))
    return publish_table(feat.features(reduced), FEATURES_TABLE, f"{run}/features", run)


def refresh_end_to_end(spark: SparkSession, tables_dir: str, mode: str = "incremental",
                       run_time=config.DEFAULT_RUN_TIME, namespace: str | None = None) -> DataFrame:
    """Load, rebuild the staging view and both marts (in ``namespace`` if given), then return the eight checks."""
    from ratewise.plans import refresh

    run = new_run_dir(spark, f"refresh-{mode}")
    path = raw_of_run(spark, run, tables_dir)
    report = refresh.refresh(spark, path, read_table(spark, tables_dir, "load_requests"),
                             read_table(spark, tables_dir, "rate_payloads"), run, mode, run_time,
                             namespace=namespace)
    out = f"{run}/check_report"
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catch_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw table by replaying every loader run in request order."""
    from ratewise.plans import catchup

    run = new_run_dir(spark, "catch-up")
    path = raw_of_run(spark, run, tables_dir)
    judged = P.judge(read_table(spark, tables_dir, "rate_payloads")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = catchup.catch_up_batch(read_table(spark, tables_dir, "load_requests"), judged,
                                       raw_table.read(spark, path))
        stage_path = f"{run}/stage"
        staged = ingest.write_stage(batch, stage_path)
    finally:
        judged.unpersist()
    if staged:
        raw_table.upsert(spark, path, ingest.read_stage(spark, stage_path))
    return raw_table.read(spark, path)
