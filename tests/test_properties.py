"""Properties of the feature mart on the landed tables."""

import math
import os

from pyspark.sql import functions as F

from ratewise.operators import features as feat
from ratewise.operators import staging
from ratewise.sources.tables import read_observations


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
                  key=repr)


def _features(raw):
    return feat.features(staging.latest_per_key(staging.staging(raw)))


def test_partitioning_and_row_order_change_nothing(spark, data_root):
    raw = read_observations(spark, os.path.join(data_root, "sf0.01"))
    one = _features(raw.coalesce(1))
    many = _features(raw.repartition(7).orderBy(F.rand(seed=1)))
    assert _rows(one) == _rows(many)


def test_one_series_never_affects_another(spark, data_root):
    raw = read_observations(spark, os.path.join(data_root, "odd"))
    series = [r[0] for r in raw.select("series_id").distinct().collect() if r[0] is not None]
    whole = _features(raw)
    for sid in series[:3]:
        alone = _features(raw.filter(F.col("series_id") == sid))
        assert _rows(alone) == _rows(whole.filter(F.col("series_id") == sid))
