"""Parquet scans with declared schemas.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files).  Readers pass the declared schema so Spark skips
inference and prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratewise import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw observation table at ``path`` with its fixed five columns.

    The stored schema is read from the file footers first, so a missing column
    or a changed type fails here instead of turning into NULLs downstream.
    Rows come back exactly as stored: NULLs, NaN, repeats and text untouched.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, schemas.RAW, f"raw table {path}")
    return spark.read.schema(schemas.RAW).parquet(path).select(*schemas.RAW.fieldNames())


def read_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, "rate_observations"))


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """A published model (view or table) by its catalog name, e.g. ``analytics.features``."""
    return spark.table(name)
