"""The raw observation table: Parquet files by observation year, and a short list of the current ones.

A table lives under one folder:

* ``years/version=V/obs_year=YYYY/`` holds the rows of a year as one write left them;
* ``current/V/`` names, after write V, the folder that holds each year now.

A write puts the years it changes in new folders, once, and then adds the list
that names them.  A write that stops before its list is complete changes nothing,
and a reader keeps the files it started with.  Lists and years are never removed
here; :func:`superseded` names the ones that storage may clear away.

A table may also begin as landed Parquet files that stay where they are
(:func:`begin`): its years are read from there until a write replaces them, so
starting to load into a large landed table copies nothing.

Rows are dealt to tasks by ranges of year, series and date before a write, so
the files of a large year hold different series, and each file is sorted: a
series filter skips whole files and row groups by their min/max statistics.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators.merge import RAW_COLUMNS, merge

LIST_SCHEMA = "folder string, obs_year int, landed boolean"


@dataclass
class Current:
    """Where a table's rows are: each written year's folder below ``years/``, and the landed files with the others."""

    years: dict[int | None, str] = field(default_factory=dict)
    landed: str | None = None


def exists(spark: SparkSession, path: str) -> bool:
    return _files(spark, path)[0].exists(_hadoop_path(spark, path))


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the names in that folder (none if it is missing)."""
    folder = _hadoop_path(spark, path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return fs, sorted(names)


def _lists(spark: SparkSession, path: str) -> list[str]:
    """Versions with a complete list, oldest first."""
    return [v for v in _files(spark, f"{path}/current")[1] if exists(spark, f"{path}/current/{v}/_SUCCESS")]


def current(spark: SparkSession, path: str) -> Current:
    """Where the rows of the table at ``path`` are now; a missing table has none."""
    lists = _lists(spark, path)
    state = Current()
    if lists:  # one row for each observation year
        for row in spark.read.schema(LIST_SCHEMA).parquet(f"{path}/current/{lists[-1]}").collect():
            if row.landed:
                state.landed = row.folder
            else:
                state.years[row.obs_year] = row.folder
    return state


def _switch(spark: SparkSession, path: str, version: str, state: Current) -> None:
    """Make ``state`` the table's current list; the write takes effect when it ends."""
    rows = [(folder, year, False) for year, folder in state.years.items()]
    rows += [(state.landed, None, True)] if state.landed else []
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.parquet(f"{path}/current/{version}")


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def begin(spark: SparkSession, path: str, landed: str) -> None:
    """Start the table at ``path`` with the rows of the Parquet files at ``landed``, which are left as they are."""
    _switch(spark, path, _new_version(), Current(landed=landed))


def with_year(df: DataFrame) -> DataFrame:
    return df.select(*RAW_COLUMNS, F.year("observation_date").alias("obs_year"))


def write_by_year(df: DataFrame, path: str) -> list[int | None]:
    """Write raw rows by observation year, replacing only the years present; returns those years."""
    spark, version = df.sparkSession, _new_version()
    state = current(spark, path)
    order = ("obs_year", "series_id", "observation_date")
    folder = f"{path}/years/version={version}"
    (with_year(df).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.partitionBy("obs_year").parquet(folder))
    names = [name for name in _files(spark, folder)[1] if name.startswith("obs_year=")]
    written = {int(y) if y.lstrip("-").isdigit() else None: f"version={version}/{name}"
               for name in names for y in [name.partition("=")[2]]}
    state.years.update(written)
    _switch(spark, path, version, state)
    return list(written)


def _not_in(years) -> Column:
    """Rows whose observation year is not among ``years`` (None: rows without a date)."""
    dated = [y for y in years if y is not None]
    keep = ~F.year("observation_date").isin(dated) if dated else F.lit(True)
    return F.coalesce(keep, F.lit(None not in years))


def _rows(spark: SparkSession, path: str, state: Current) -> DataFrame:
    parts = []
    if state.landed:
        landed = spark.read.schema(schemas.RAW).parquet(state.landed).filter(_not_in(state.years))
        parts.append(with_year(landed))
    if state.years:
        files = spark.read.schema(schemas.RAW_BY_YEAR).option("basePath", f"{path}/years").parquet(
            *(f"{path}/years/{folder}" for folder in state.years.values()))
        parts.append(files.select(*schemas.RAW_BY_YEAR.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schemas.RAW_BY_YEAR)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The table with its obs_year column."""
    return _rows(spark, path, current(spark, path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table as the five raw columns; a missing table has no rows."""
    return read_by_year(spark, path).select(*RAW_COLUMNS)


def read_years(spark: SparkSession, path: str, years: list[int]) -> DataFrame:
    """The table's rows of the given observation years, reading only their folders and date ranges."""
    state = current(spark, path)
    wanted = Current({y: f for y, f in state.years.items() if y in years}, None)
    out = _rows(spark, path, wanted).select(*RAW_COLUMNS)
    rest = [y for y in years if y not in state.years]
    if state.landed and rest:
        dates = F.col("observation_date").between(F.lit(_dt.date(min(rest), 1, 1)), F.lit(_dt.date(max(rest), 12, 31)))
        landed = spark.read.schema(schemas.RAW).parquet(state.landed)
        out = out.unionByName(landed.filter(dates & F.year("observation_date").isin(rest)).select(*RAW_COLUMNS))
    return out


def view_sql(spark: SparkSession, path: str) -> str:
    """A SELECT of the five raw columns over the table's current files, for a catalog view."""
    state = current(spark, path)
    columns = ", ".join(RAW_COLUMNS)
    folders: dict[str, list[str]] = {}
    for folder in state.years.values():
        version, _, year = folder.partition("/")
        folders.setdefault(version, []).append(year)
    parts = [f"SELECT {columns} FROM parquet.`{path}/years/{version}/{{{','.join(sorted(years))}}}`"
             for version, years in folders.items()]
    if state.landed:
        dated = ", ".join(str(y) for y in state.years if y is not None)
        keep = f"year(observation_date) NOT IN ({dated})" if dated else "true"
        parts.append(f"SELECT {columns} FROM parquet.`{state.landed}` WHERE coalesce({keep}, {None not in state.years})")
    if not parts:
        parts = [f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}' for f in schemas.RAW)} WHERE false"]
    return " UNION ALL ".join(parts)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of year versions and lists that the current table no longer uses."""
    used = set(current(spark, path).years.values())
    out = [f"{path}/current/{v}" for v in _files(spark, f"{path}/current")[1] if v not in _lists(spark, path)[-1:]]
    for version in _files(spark, f"{path}/years")[1]:
        out += [f"{path}/years/{version}/{name}" for name in _files(spark, f"{path}/years/{version}")[1]
                if name.startswith("obs_year=") and f"{version}/{name}" not in used]
    return out


def touched_years(batch: DataFrame) -> list[int]:
    """Distinct observation years of a batch (at most a few hundred values).

    Raises when a batch row has a NULL series or date: such a row can never
    match a stored key, so it would be inserted again by every replay.
    """
    stats = batch.agg(
        F.count_if(F.col("series_id").isNull() | F.col("observation_date").isNull()).alias("null_keys"),
        F.collect_set(F.year("observation_date")).alias("years")).collect()[0]
    if stats["null_keys"]:
        raise ValueError(f"batch has {stats['null_keys']} rows with a NULL series_id or observation_date")
    return sorted(stats["years"])


def upsert(spark: SparkSession, path: str, batch: DataFrame) -> list[int]:
    """Merge a conflict-free batch (one row per key) into the table at ``path``.

    Creates the table when it is missing, writes nothing for an empty batch and
    otherwise writes the touched years once.  Returns those years.  A repeated
    upsert of the same batch leaves the same rows.
    """
    years = touched_years(batch)
    if years:
        write_by_year(merge(read_years(spark, path, years), batch), path)
    return years
