"""First-known features, correlations and forecasts against plain readings of their rules."""

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.jobs import analysis, models
from ratewise.operators import conversion, correlation, first_known, forecast

DAY = dt.date(2026, 3, 2)
VERSIONS = "series_id string, observation_date date, version long, value double, valid_from timestamp, valid_to timestamp"


def _plain_first_known(versions):
    out = {}
    for series, day, version, _, known_at, _ in versions:
        if version != 1:
            continue
        known = [v for s, d, _, v, start, end in sorted(versions, key=lambda r: r[1])
                 if s == series and d <= day and start <= known_at and (end is None or end > known_at)]
        value, before = known[-1], known[-2] if len(known) > 1 else None
        out[series, day] = (
            known_at.replace(tzinfo=None), value, None if before is None else value - before,
            None if not before else value / before - 1,
            sum(known[-7:]) / len(known[-7:]), statistics.pstdev(known[-14:]) if not any(map(math.isnan, known[-14:])) else math.nan)
    return out


def test_first_known_features(spark):
    """Made-up versions: days loaded out of order and together, revisions, zeros and NaN."""
    rng = random.Random(3)
    versions = []
    for series in ("A", "B"):
        for k in range(60):
            times = sorted(rng.sample(range(40), rng.choice([1, 1, 2, 3])))
            for n, t in enumerate(times):
                value = rng.choice([0.0, math.nan] + [round(rng.uniform(1, 9), 3) for _ in range(20)])
                stamp = lambda x: dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=x)
                versions.append((series, DAY + dt.timedelta(days=k), n + 1, value, stamp(t), stamp(times[n + 1]) if n + 1 < len(times) else None))
    got = first_known.features_as_first_known(spark.createDataFrame(versions, VERSIONS)).collect()
    expected = _plain_first_known(versions)
    assert len(got) == len(expected)
    for row in got:
        want = expected[row.series_id, row.observation_date]
        assert row.known_at == want[0]
        for a, b in zip(row[3:], want[1:]):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-9, abs=1e-9, nan_ok=True)), (row, want)


def test_first_known_without_versions(spark):
    assert first_known.features_as_first_known(spark.createDataFrame([], VERSIONS)).count() == 0


def test_correlations_of_odd_series(spark, monkeypatch):
    """Constant returns, one huge return, few common days and several blocks."""
    monkeypatch.setattr(correlation, "BLOCK_SERIES", 2)
    rng = np.random.default_rng(1)
    series = {f"S{k}": {d: float(x) for d, x in enumerate(rng.normal(0, 0.01, 80)) if rng.random() < 0.8} for k in range(5)}
    series["FLAT"] = {d: 0.25 for d in range(50)}
    series["HUGE"] = {**series["S1"], 79: 1e9}
    series["LATE"] = {79: 0.1, 200: 0.2}
    rows = [(s, DAY + dt.timedelta(days=d), x) for s, values in series.items() for d, x in values.items()]
    df = spark.createDataFrame(rows, "series_id string, observation_date date, pct_change double")
    got = {(r.series_a, r.series_b): (r.n_days, r.correlation) for r in correlation.return_correlations(df, len(series)).collect()}
    expected = {}
    for a in series:
        for b in series:
            days = sorted(series[a].keys() & series[b].keys())
            if a < b and len(days) > 1:
                x, y = [series[a][d] for d in days], [series[b][d] for d in days]
                expected[a, b] = (len(days), None if len(set(x)) == 1 or len(set(y)) == 1 else statistics.correlation(x, y))
    assert got.keys() == expected.keys()
    for pair, (n, r) in expected.items():
        assert got[pair][0] == n
        assert got[pair][1] == (None if r is None else pytest.approx(r, abs=1e-7)), pair


def test_correlations_send_each_series_to_a_bounded_number_of_tasks(spark, monkeypatch):
    """However many series there are, a series is not sent once more for every few of them."""
    tasks = lambda n: correlation.return_correlations(spark.createDataFrame(
        [("A", DAY, 0.1)], "series_id string, observation_date date, pct_change double"), n).rdd.getNumPartitions()
    assert tasks(2000) == tasks(20000)
    monkeypatch.setattr(correlation, "TILE", 3)
    rng = np.random.default_rng(2)
    series = {f"S{k}": rng.normal(0, 0.01, 30) for k in range(20)}
    df = spark.createDataFrame([(s, DAY + dt.timedelta(days=d), float(x)) for s, values in series.items() for d, x in enumerate(values)],
                               "series_id string, observation_date date, pct_change double")
    for n in (1, 20, 400):  # one block, and more blocks than have series
        got = {(r.series_a, r.series_b): r.correlation for r in correlation.return_correlations(df, n).collect()}
        assert got == {(a, b): pytest.approx(np.corrcoef(series[a], series[b])[0, 1], abs=1e-9) for a in series for b in series if a < b}


def test_quotes_skip_bad_rates_and_end_with_the_series(spark):
    day = lambda k: DAY + dt.timedelta(days=k)
    rates = spark.createDataFrame([("A", day(0), 2.0), ("A", day(2), 0.0), ("A", day(3), math.nan), ("A", day(5), 3.0), ("A", day(7), math.nan)],
                                  "series_id string, observation_date date, value double")
    got = {(r.day - DAY).days: (r.rate, (r.rate_date - DAY).days) for r in conversion.daily_quotes(rates).collect()}
    assert got == {**{k: (2.0, 0) for k in range(5)}, **{k: (3.0, 5) for k in (5, 6, 7)}}


def test_forecasts_beat_unchanged_volatility(spark, sf001):
    """Held-out days, and forecasts that later values do not change."""
    out = analysis.forecast_volatility(spark, sf001)
    error = spark.table(analysis.FORECAST_ERRORS_TABLE).first()
    assert error.n_rows > 0 and error.forecast_error <= 0.9 * error.unchanged_error
    assert out.filter("forecast is null or not forecast > 0 or forecast = double('infinity')").count() == 0
    cut, seen = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    mart = models.features(spark, sf001)
    early = forecast.with_inputs(mart.filter(F.col("observation_date") <= F.lit(seen)))
    again = {(r.series_id, r.observation_date): r.forecast for r in forecast.forecast(early, forecast.train(early, cut), cut).collect()}
    before = {(r.series_id, r.observation_date): r.forecast for r in out.filter(F.col("observation_date") <= F.lit(seen)).collect()}
    assert again.keys() == before.keys()
    assert all(again[k] == pytest.approx(before[k], rel=1e-9) for k in before)
