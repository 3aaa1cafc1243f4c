"""Physical plans keep the shape the design relies on."""

import os

import pytest

from ratewise.jobs import checks, models
from ratewise.jobs import requests as rjobs
from ratewise.sinks import raw_table


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_features_use_one_window_and_one_lag(spark, tables, capsys):
    text = plan(models.features(spark, tables), capsys)
    assert text.count("Window (") == 1
    assert text.count("lag(") == 1


def test_payload_path_runs_without_python(spark, tables, capsys):
    text = plan(rjobs.normalize_payloads(spark, tables), capsys)
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in text


def test_series_filter_reaches_scan_below_window(spark, tables, capsys):
    text = plan(models.report_rates(spark, tables), capsys)
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters" in scan and "In(series_id" in scan.split("ReadSchema")[0]


def test_null_check_reads_only_its_columns(spark, tables, capsys):
    text = plan(checks.check_not_null(spark, tables), capsys)
    assert "ReadSchema: struct<series_id:string,observation_date:date,value:double>" in text


def test_upsert_reads_only_touched_years(spark, tables, tmp_path, capsys):
    from pyspark.sql import functions as F
    path = str(tmp_path / "raw")
    raw_table.write_by_year(models.scan_raw(spark, tables), path)
    df = raw_table.read_by_year(spark, path).filter(F.col("obs_year").isin([2026]))
    text = plan(df, capsys)
    assert "PartitionFilters: [isnotnull(obs_year" in text and "obs_year#" in text
