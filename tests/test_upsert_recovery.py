"""The raw table keeps every row through stops, and leaves landed files alone."""

import datetime as dt

from ratewise.sinks import raw_table

FIELDS = "series_id string, observation_date date, value double, ingested_at timestamp, source string"


def rows(spark, *entries):
    at = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(s, dt.date.fromisoformat(d), v, at, "rates_api") for s, d, v in entries], FIELDS)


def content(spark, path):
    return sorted((r.series_id, str(r.observation_date), r.value) for r in raw_table.read(spark, path).collect())


def test_a_stop_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "raw")
    raw_table.upsert(spark, path, rows(spark, ("A", "2025-01-02", 1.0), ("B", "2025-01-02", 2.0), ("A", "2026-01-02", 3.0)))
    before = content(spark, path)
    reader = raw_table.read(spark, path)
    batch = rows(spark, ("A", "2025-01-02", 9.0))
    with monkeypatch.context() as m:
        m.setattr(raw_table, "_switch", lambda *args: None)
        raw_table.upsert(spark, path, batch)
    assert content(spark, path) == before
    raw_table.upsert(spark, path, batch)
    assert content(spark, path) == [("A", "2025-01-02", 9.0), ("A", "2026-01-02", 3.0), ("B", "2025-01-02", 2.0)]
    assert reader.count() == 3  # a reader keeps the files it started with


def test_landed_files_stay_and_untouched_years_are_read_from_them(spark, tmp_path):
    landed, path = str(tmp_path / "landed"), str(tmp_path / "raw")
    rows(spark, ("A", "2024-01-02", 1.0), ("A", "2025-01-02", 2.0)).unionByName(
        spark.createDataFrame([("A", None, 5.0, None, "no date")], FIELDS)).write.parquet(landed)
    raw_table.begin(spark, path, landed)
    assert raw_table.upsert(spark, path, rows(spark, ("A", "2025-01-02", 7.0), ("B", "2026-01-02", 8.0))) == [2025, 2026]
    want = [("A", "2024-01-02", 1.0), ("A", "2025-01-02", 7.0), ("A", "None", 5.0), ("B", "2026-01-02", 8.0)]
    assert content(spark, path) == want
    assert sorted((r.series_id, str(r.observation_date), r.value) for r in spark.sql(raw_table.view_sql(spark, path)).collect()) == want
    assert sorted(d.name for d in next((tmp_path / "raw" / "years").iterdir()).iterdir() if d.is_dir()) == ["obs_year=2025", "obs_year=2026"]
