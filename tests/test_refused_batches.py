"""Finding the batches that a merge must refuse, from made-up rows."""

import datetime as dt
import math

from ratewise.operators import merge

DAY = dt.date(2026, 3, 2)
STAGE = "batch_id long, series_id string, observation_date date, value double, ingested_at timestamp, source string"


def staged(spark, values):
    """One batch for each list of values, all of one key."""
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, "A", DAY, v, at, "x") for k, each in enumerate(values) for v in each], STAGE)


def test_odd_values_of_one_key(spark):
    nan = math.nan
    stage = staged(spark, [[1.0], [1.0, 1.0], [1.0, 2.0], [0.0, -0.0], [nan, nan], [nan, 1.0], [None], [None, 1.0], [None, 1.0, 2.0]])
    got = {r.batch_id: r.conflict for r in merge.key_value_spread(stage).collect()}
    assert got == {0: False, 1: False, 2: True, 3: False, 4: False, 5: True, 6: None, 7: False, 8: True}
    assert sorted(r.batch_id for r in merge.rejected_batches(stage).collect()) == [2, 5, 8]


def test_keys_without_a_batch_or_series_are_compared_too(spark):
    rows = [(None, "A", DAY, 1.0), (None, "A", DAY, 2.0), (1, None, DAY, 1.0), (1, None, DAY, 1.0), (2, "A", None, 1.0)]
    stage = spark.createDataFrame([(*r, None, None) for r in rows], STAGE)
    assert {(r.batch_id, r.series_id): r.conflict for r in merge.key_value_spread(stage).collect()} == {
        (None, "A"): True, (1, None): False, (2, "A"): False}


def test_no_table_of_all_keys_is_held(spark, capsys):
    """Keys are as many as rows: they reach their task once, and are compared in sorted order."""
    capsys.readouterr()
    merge.key_value_spread(staged(spark, [[1.0]])).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan
    assert plan.index("SortAggregate") < plan.index("Exchange") and "Aggregate" not in plan[plan.index("Exchange"):]
