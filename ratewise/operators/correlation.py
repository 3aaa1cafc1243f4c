"""How closely the returns of any two series move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Series are dealt to blocks of at least about this many; one task compares two blocks.
BLOCK_SERIES = 32
#: Every series is sent once per block, so there are no more blocks than this ...
MOST_BLOCKS = 12
#: ... unless they would grow beyond this many series, which is what a task can hold.
MOST_SERIES = 4096
#: Series on either side of one matrix product within a task.
TILE = 256
#: Below this share of its sum of squares a sum of squared deviations is computed anew from the deviations.
CANCELLED = 1e-6


def correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson correlation from deviations; NaN when either side is constant."""
    if x.min() == x.max() or y.min() == y.max():
        return float("nan")
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


class Series:
    """Some series' returns on a calendar of days, as matrices of one row per series."""

    def __init__(self, days: list[np.ndarray], returns: list[np.ndarray], calendar: np.ndarray):
        self.days, self.returns = days, returns
        owner, day = np.repeat(np.arange(len(days)), [len(d) for d in days]), np.searchsorted(calendar, np.concatenate(days))
        self.has = np.zeros((len(days), len(calendar)))
        self.value = np.zeros_like(self.has)
        self.has[owner, day] = 1
        self.value[owner, day] = np.concatenate([r - np.median(r) for r in returns])


def all_correlations(x: Series, y: Series) -> tuple[np.ndarray, np.ndarray]:
    """Common days, and correlation over them, of every series of ``x`` with every one of ``y``."""
    common = x.has @ y.has.T
    with np.errstate(all="ignore"):
        x_total, x_squares = x.value @ y.has.T, x.value**2 @ y.has.T
        y_total, y_squares = x.has @ y.value.T, x.has @ (y.value**2).T
        x_spread, y_spread = x_squares - x_total**2 / common, y_squares - y_total**2 / common
        out = (x.value @ y.value.T - x_total * y_total / common) / np.sqrt(x_spread * y_spread)
        unsure = ~((x_spread > CANCELLED * x_squares) & (y_spread > CANCELLED * y_squares) & np.isfinite(out)) & (common > 1)
    for a, b in zip(*np.nonzero(unsure)):
        _, at_x, at_y = np.intersect1d(x.days[a], y.days[b], assume_unique=True, return_indices=True)
        out[a, b] = correlation(x.returns[a][at_x], y.returns[b][at_y])
    return common, np.clip(out, -1, 1)


def lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column as views of its values."""
    ends = column.offsets.to_numpy()
    return np.split(column.flatten().to_numpy(), ends[1:-1] - ends[0])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every two series of a block, or of two blocks, a tile of pairs at a time."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    names = pa.chunked_array([b["series_id"] for b in batches]).combine_chunks()
    gaps, returns = ([one for b in batches for one in lists(b[c])] for c in ("gaps", "returns"))
    days = [np.cumsum(g, dtype=np.int32) for g in gaps]
    calendar = np.unique(np.concatenate([np.unique(np.concatenate(days[k:k + TILE])) for k in range(0, len(days), TILE)]))
    order = pc.sort_indices(names).to_numpy()  # by bytes, which is code point order
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    block, other = (np.concatenate([b[c].to_numpy() for b in batches]) for c in ("block", "other"))
    within = block[0] == other[0]
    sides = [np.flatnonzero(block == k) for k in (block[0], other[0])]
    tiles = [[side[k:k + TILE] for k in range(0, len(side), TILE)] for side in sides]
    matrices = lambda rows: Series([days[k] for k in rows], [returns[k] for k in rows], calendar)
    for n, left in enumerate(tiles[0]):
        x = matrices(left)
        for right in tiles[1][n if within else 0:]:  # within a block each two tiles meet once
            common, found = all_correlations(x, matrices(right))
            wanted = common > 1
            if left[0] == right[0]:
                wanted = np.triu(wanted, 1)
            i, j = np.nonzero(wanted)
            a, b = left[i], right[j]
            first = place[a] < place[b]
            yield pa.record_batch({
                "series_a": names.take(pa.array(np.where(first, a, b))), "series_b": names.take(pa.array(np.where(first, b, a))),
                "n_days": pa.array(common[i, j].astype(np.int64)), "correlation": pa.array(found[i, j], from_pandas=True)})


def return_correlations(returns: DataFrame, n_series: int) -> DataFrame:
    """series_a, series_b, n_days and correlation of every two series with returns on two or more common days.

    ``returns`` has one finite ``pct_change`` per series and day; ``n_series``
    is about how many series there are.  The result has a row for every two
    series, so the arithmetic grows with their square; what is shuffled does not,
    as blocks of series grow instead of their number.  Each series travels as one
    row to the tasks that compare its block with another; within a task all pairs
    come from a few matrix products, so no row per pair and day is ever made.
    """
    blocks = max(1, min(-(-n_series // BLOCK_SERIES), MOST_BLOCKS), -(-n_series // MOST_SERIES))
    series = (returns.groupBy("series_id")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("observation_date").alias("day"), "pct_change"))).alias("r"))
              .select("series_id", F.col("r.day").alias("days"), F.col("r.pct_change").alias("returns"),
                      F.pmod(F.xxhash64("series_id"), F.lit(blocks)).cast("int").alias("block"))
              # Days between returns are nearly always 1 or 3, which the shuffle's compression makes small.
              .withColumn("gaps", F.zip_with("days", F.concat(F.array(F.lit(0)), F.slice("days", 1, F.size("days") - 1)), lambda d, p: d - p)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    pair = (high * (high + 1) / 2).cast("int") + low  # numbers the pairs of blocks from 0
    placed = (series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select("series_id", "gaps", "returns", "block", "other", pair.alias("pair"))
              .repartitionById(blocks * (blocks + 1) // 2, F.col("pair")))
    return placed.mapInArrow(compare, "series_a string, series_b string, n_days long, correlation double")
