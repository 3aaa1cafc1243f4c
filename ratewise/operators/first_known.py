"""Features from what was known when a day was first loaded, for backtests that must not see revisions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import features as feat


def known_frames(versions: DataFrame, rows: int) -> DataFrame:
    """For every key the time it was first loaded, and the last ``rows`` values up to its date that were known then.

    A series' load times are gone through in order, with the values current at
    each.  A task holds the versions of one series: its days and their revisions.
    """
    def replay(group: pa.Table) -> pa.Table:
        group = group.sort_by("valid_from")
        dates, place = np.unique(group["observation_date"].to_numpy(), return_inverse=True)
        loaded, value, first = (group[c].to_numpy() for c in ("valid_from", "value", "first"))
        current, known = np.zeros(len(dates)), np.zeros(len(dates), bool)
        at, frames = [], []
        starts = np.flatnonzero(np.concatenate([[True], loaded[1:] != loaded[:-1]]))
        for a, b in zip(starts, [*starts[1:], len(loaded)]):
            current[place[a:b]] = value[a:b]
            new = a + np.flatnonzero(first[a:b])
            if not len(new):
                continue
            known[place[new]] = True
            places = np.flatnonzero(known)
            ends = np.searchsorted(places, place[new], "right")
            at.append(new)
            frames += [current[places[max(0, end - rows):end]] for end in ends]
        chosen = group.take(pa.array(np.concatenate(at)))
        return pa.table({"series_id": chosen["series_id"], "observation_date": chosen["observation_date"],
                         "known_at": chosen["valid_from"], "known": pa.array(frames, pa.list_(pa.float64()))})

    return (versions.select("series_id", "observation_date", "valid_from", "value", (F.col("version") == 1).alias("first"))
            .groupBy("series_id").applyInArrow(
                replay, "series_id string, observation_date date, known_at timestamp, known array<double>"))


def mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)


def features_as_first_known(versions: DataFrame, ma_rows: int = config.MA_ROWS, std_rows: int = config.STD_ROWS) -> DataFrame:
    """The feature mart as each day first had it; ``versions`` come from ``history.value_versions``.

    Days loaded later than the row's own are skipped as if they had no row, and
    of revised days the value current at that time counts.
    """
    known, value = F.col("known"), F.col("value")
    frame = lambda n: F.slice(known, F.greatest(F.lit(1), F.size(known) - (n - 1)), F.lit(n))
    average = mean(frame(std_rows))
    return (known_frames(versions, max(ma_rows, std_rows, 2))
            .withColumn("value", F.element_at("known", -1)).withColumn("previous", F.get("known", F.size("known") - 2))
            .withColumn("average", average)
            .select("series_id", "observation_date", "known_at", "value",
                    feat.change(value, F.col("previous")).alias("daily_change"),
                    feat.simple_return(value, F.col("previous")).alias("pct_change"),
                    mean(frame(ma_rows)).alias("ma_7"),
                    F.sqrt(mean(F.transform(frame(std_rows), lambda x: (x - F.col("average")) * (x - F.col("average")))))
                    .alias("rolling_std_14")))
