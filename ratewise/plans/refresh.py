"""One scheduled run: load, publish the models, then check them.

Order matters and matches the scheduled job it replaces: the load writes the
raw table, the staging view and both marts are published from it, and only
then do the eight assertions run.  A failing check blocks nothing: the new
tables stay published and the report says what failed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratewise import config
from ratewise.operators import features as feat
from ratewise.operators import quality, staging
from ratewise.plans import ingest
from ratewise.sinks import raw_table
from ratewise.sinks.catalog import publish_table, publish_view


class Names(NamedTuple):
    """Catalog names of the raw table and the models."""

    raw: str = "raw.observations"
    staging: str = "staging.observations"
    daily: str = "analytics.daily_rates"
    features: str = "analytics.features"


def names_in(namespace: str | None) -> Names:
    """All names in ``namespace``, exactly as it is written; each in its own default namespace without one."""
    if namespace is None:
        return Names()
    quoted = "`" + namespace.replace("`", "``") + "`"
    return Names(*(f"{quoted}.{name}" for name in ("raw_observations", "observations", "daily_rates", "features")))


def publish_models(spark: SparkSession, raw_path: str, run_dir: str,
                   namespace: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish the raw table and the staging view, and rebuild both marts."""
    names = names_in(namespace)
    publish_view(spark, names.raw, raw_table.view_sql(spark, raw_path), run_dir)
    staged = publish_view(spark, names.staging, staging.staging_view_sql(names.raw), run_dir)
    daily = publish_table(staging.daily_rates(staged), names.daily, f"{run_dir}/daily_rates", run_dir)
    features = publish_table(feat.features(staging.latest_per_key(staged)), names.features,
                             f"{run_dir}/features", run_dir)
    return staged, daily, features


def refresh(spark: SparkSession, raw_path: str, requests: DataFrame, payloads: DataFrame, run_dir: str,
            mode: str = "incremental", run_time=config.DEFAULT_RUN_TIME,
            accepted=config.ACCEPTED_SERIES, namespace: str | None = None) -> DataFrame:
    """Load into ``raw_path``, publish the models and return the check report."""
    ingest.load(spark, raw_path, requests, payloads, mode, f"{run_dir}/load", run_time)
    staged, daily, _ = publish_models(spark, raw_path, run_dir, namespace)
    return quality.check_report(staged, daily, accepted)
