"""Versions of values, from made-up loads."""

import datetime as dt
import math

from ratewise import schemas
from ratewise.operators import history, merge

DAY = dt.date(2026, 3, 2)
STAGE = "batch_id long, series_id string, observation_date date, value double, ingested_at timestamp, source string"


def hour(n):
    return dt.datetime(2026, 6, 1, n, tzinfo=dt.timezone.utc)


def loads(spark):
    raw = [("A", DAY, 1.0, hour(1), "x"), ("A", DAY, 1.0, hour(1), "x"), ("A", DAY, 9.0, hour(3), "x"), ("A", DAY, 8.0, None, "x"),
           ("A", None, 7.0, hour(1), "x"), (None, DAY, 7.0, hour(1), "x"), ("B", DAY, None, hour(1), "x"), ("B", DAY, math.nan, hour(2), None)]
    stage = [(1, "A", DAY, 1.0, hour(2), "x"), (1, "A", DAY, 1.0, hour(2), "x"),
             (2, "A", DAY, 3.0, hour(3), "x"), (3, "A", DAY, 2.0, hour(3), "x"),
             (4, "A", DAY, 5.0, hour(4), "x"), (4, "C", DAY, 1.0, hour(4), "x"), (4, "C", DAY, 2.0, hour(4), "x"),  # refused
             (5, "A", DAY, 1.0, hour(5), "x"), (5, "B", DAY, math.nan, hour(5), "x")]
    return spark.createDataFrame(raw, schemas.RAW), spark.createDataFrame(stage, STAGE)


def stored(spark, df, path):
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def test_versions_of_odd_loads(spark, tmp_path):
    """Repeated and incomplete rows, loads at one time, and a refused batch, whether or not its id is stored before."""
    raw, stage = loads(spark)
    expected = [("A", 1, 1.0, 1, 3), ("A", 2, 2.0, 3, 5), ("A", 3, 1.0, 5, None), ("B", 1, "nan", 2, None)]
    for refused in (None, stored(spark, merge.rejected_batches(stage), str(tmp_path / "refused"))):
        got = history.value_versions(raw, stage, refused).selectExpr(
            "series_id", "version", "value", "hour(valid_from) AS since", "hour(valid_to) AS until").orderBy("series_id", "version").collect()
        assert [(r.series_id, r.version, "nan" if math.isnan(r.value) else r.value, r.since, r.until) for r in got] == expected
        assert history.value_versions(raw.limit(0), stage.limit(0), refused).count() == 0


def test_loaded_rows_are_shuffled_once(spark, tmp_path, capsys):
    raw, stage = loads(spark)
    refused = stored(spark, merge.rejected_batches(stage), str(tmp_path / "refused"))
    capsys.readouterr()
    history.value_versions(raw, stage, refused).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
