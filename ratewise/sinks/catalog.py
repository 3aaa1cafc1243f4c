"""Publishing tables and views in catalog namespaces.

Tables are external: their files live at a path the caller chooses (a
fresh folder per run), and the catalog entry points at it.  Replacing a
table therefore never deletes files that an earlier, still-running reader
may use; the old folder is left for the retention policy of the storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (written as in SQL, in backticks if need be) unless it is there."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def _make_room(spark: SparkSession, name: str, kind: str) -> None:
    """Drop a catalog entry of another kind, or an external table, that ``name`` has now.

    Neither owns files.  A managed table does, and is never dropped.
    """
    if not spark.catalog.tableExists(name):
        return
    found = spark.catalog.getTable(name).tableType
    if found == "MANAGED":
        raise ValueError(f"{name} is a managed table; publishing would delete its files")
    if found == "VIEW" and kind != "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif found != "VIEW":
        spark.sql(f"DROP TABLE {name}")


def _ensure_namespace_of(spark: SparkSession, name: str, location_root: str | None) -> None:
    namespace = name.rpartition(".")[0]
    ensure_namespace(spark, namespace, f"{location_root}/{namespace.strip('`')}.db" if location_root else None)


def register_table(spark: SparkSession, name: str, path: str, schema=None, location_root: str | None = None) -> None:
    """Point the catalog table ``namespace.table`` at existing Parquet files."""
    _ensure_namespace_of(spark, name, location_root)
    _make_room(spark, name, "TABLE")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def publish_table(df: DataFrame, name: str, path: str, location_root: str | None = None) -> DataFrame:
    """Write ``df`` in full to the new folder ``path``, then point the external table ``name`` at it.

    When the write fails, the table stays as it was.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    register_table(spark, name, path, df.schema, location_root)
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, select_sql: str, location_root: str | None = None) -> DataFrame:
    """Create or replace the persistent view ``name`` defined by ``select_sql``."""
    _ensure_namespace_of(spark, name, location_root)
    _make_room(spark, name, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)
