"""Hand-worked rows for repairs, periods, gaps, calendar days and outliers."""

import datetime as dt

from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import history, repair, reports

DAY, NAN = dt.date, float("nan")
VALUES = "series_id string, observation_date date, value double"


def test_ids_are_restored_only_where_one_catalog_id_fits(spark):
    catalog = spark.createDataFrame([("FXA",), ("FXB",), ("fxb",), ("É",)], "series_id string")
    day = DAY(2026, 1, 2)
    raw = spark.createDataFrame([(s, d, 1.0, None, None) for s, d in [
        ("FXA", day), (" fxa ", day), ("FXB", day), ("Fxb", day), ("é", day), ("FX A", day), (None, day), ("FXA", None)]], schemas.RAW)
    got = {(r.series_id, r.observation_date is None): (r.repaired, r.reason) for r in repair.with_repaired_series(raw, catalog).collect()}
    assert got == {("FXA", False): ("FXA", None), (" fxa ", False): ("FXA", None), ("FXB", False): ("FXB", None),
                   ("Fxb", False): (None, "ambiguous_series"), ("é", False): (None, "unknown_series"), ("FX A", False): (None, "unknown_series"),
                   (None, False): (None, "no_series"), ("FXA", True): ("FXA", "no_date")}


def test_periods_count_usable_rates_only(spark):
    rows = [("A", DAY(2025, 12, 31), 9.0), ("A", DAY(2026, 1, 2), 2.0), ("A", DAY(2026, 1, 5), NAN), ("A", DAY(2026, 2, 2), 4.0), ("A", DAY(2026, 2, 3), 0.0)]
    got = {(r.period, str(r.period_start)): tuple(r)[3:] for r in reports.period_rates(spark.createDataFrame(rows, VALUES)).collect()}
    assert got[("quarter", "2026-01-01")] == got[("year", "2026-01-01")] == (2, 3.0, 4.0, 4.0, 2.0)
    assert got[("month", "2026-02-01")] == (1, 4.0, 4.0, 4.0, 4.0) and len(got) == 7


def test_gaps_skip_days_without_any_rate(spark):
    days = {"A": (1, 2, 5, 6, 7, 8), "B": (2, 7), "C": (6,)}
    rows = [(s, DAY(2026, 1, d), 1.0) for s, own in days.items() for d in own] * 2
    got = [tuple(r) for r in history.series_gaps(spark.createDataFrame(rows, VALUES)).collect()]
    assert got == [("B", DAY(2026, 1, 5), DAY(2026, 1, 6), 2, 5)]


def test_calendar_days_carry_the_last_rate_and_end_with_the_series(spark):
    rows = [("A", DAY(2026, 1, 2), 1.0), ("A", DAY(2026, 1, 5), NAN), ("B", DAY(2026, 1, 9), 0.0)]
    got = {(r.series_id, r.calendar_date.day): (repr(r.value), r.rate_date.day) for r in history.calendar_rates(spark.createDataFrame(rows, VALUES)).collect()}
    assert got == {("A", 2): ("1.0", 2), ("A", 3): ("1.0", 2), ("A", 4): ("1.0", 2), ("A", 5): ("nan", 5), ("B", 9): ("0.0", 9)}


def test_outliers_do_not_depend_on_the_scale_of_a_series(spark):
    values = [1 + k % 3 / 100 for k in range(20)] + [5.0, 1.0, 0.0, 1.0, NAN, 1.0, 1.0]
    rows = [(s, DAY(2026, 1, 1) + dt.timedelta(days=k), v * scale) for s, scale in (("A", 1.0), ("B", 1e4)) for k, v in enumerate(values)]
    rows += [("flat", DAY(2026, 1, 1) + dt.timedelta(days=k), 2.0 if k < 16 else 2.001) for k in range(18)]
    latest = spark.createDataFrame(rows, VALUES).withColumn("ingested_at", F.lit(None).cast("timestamp"))
    got = sorted((r.series_id, (r.observation_date - DAY(2026, 1, 1)).days) for r in history.outliers(latest).collect())
    assert got == [("A", 20), ("B", 20), ("flat", 16)]
