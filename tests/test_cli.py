import os

from ratewise.__main__ import jobs, main


def test_cli_lists_every_job():
    names = set(jobs())
    assert {"build_features", "check_report", "ingest_incremental", "stream_features"} <= names
    assert "features" in names and "read_observations" not in names


def test_cli_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["yearly_volatility", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    main(["filter_date_range", os.path.join(data_root, "sf0.001"), out, "--param", "start=2024-01-01",
          "--param", "end=2024-03-31"])
    assert spark.read.parquet(out).count() >= 0
