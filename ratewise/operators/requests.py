"""Loader run arguments: validation, series lists, high-water marks and ranges.

A run names a mode, optional backfill bounds and a list of series; each
named series is one row of the requests table.  Everything here is a
set-based operation over all runs at once, instead of one run at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise import config
from ratewise.functions.parsing import blank, iso_date


def _bound(text, default):
    """A typed backfill bound: default when blank, the strict date otherwise."""
    return F.when(blank(text), default).otherwise(iso_date(text))


def validate_requests(requests: DataFrame, default_start: _dt.date = config.DEFAULT_START) -> DataFrame:
    """Resolve mode and bounds of every request row and flag invalid ones.

    reason is the first failing rule of: 'bad_mode' (mode not NULL,
    'incremental' or 'backfill', exact), 'bad_date' (a backfill bound that is
    neither blank nor a real YYYY-MM-DD date), 'repeated_series' (the run names
    the same series text at a smaller position).  Bounds are set only for
    backfill rows.  The repeat test compares each row with the smallest
    position of its (run, series), a grouped minimum with a map-side partial
    step joined back on the two keys, so even a run naming one series
    millions of times is folded before any shuffle.
    """
    mode = F.col("mode")
    resolved = (F.when(mode.isNull(), F.lit("incremental"))
                .when(mode.isin(*config.MODES), mode))
    backfill = resolved == F.lit("backfill")
    start = _bound(F.col("start_date"), F.lit(default_start))
    end = _bound(F.col("end_date"), F.col("as_of"))
    bad_date = backfill & (start.isNull() | end.isNull())
    firsts = requests.groupBy("run_id", "series_id").agg(F.min("position").alias("_first"))
    requests = requests.join(firsts, ["run_id", "series_id"], "left")
    first_pos = F.col("_first")
    reason = (F.when(resolved.isNull(), F.lit("bad_mode"))
              .when(bad_date, F.lit("bad_date"))
              .when(F.col("position") > first_pos, F.lit("repeated_series")))
    out = requests.select(
        "request_id", "run_id", "series_id",
        resolved.alias("mode_resolved"),
        F.when(backfill & ~bad_date, start).alias("start_date"),
        F.when(backfill & ~bad_date, end).alias("end_date"),
        reason.alias("reason"),
        "as_of", "requested_at", "position")
    return out.withColumn("is_valid", F.col("reason").isNull())


def validated(requests: DataFrame, default_start: _dt.date = config.DEFAULT_START) -> DataFrame:
    """The public columns of :func:`validate_requests`."""
    return validate_requests(requests, default_start).select(
        "request_id", "run_id", "series_id", "mode_resolved", "start_date", "end_date", "reason", "is_valid")


def series_lists(requests: DataFrame) -> DataFrame:
    """Distinct series per run with a usable mode, first position and times named."""
    mode = F.col("mode")
    ok = mode.isNull() | mode.isin(*config.MODES)
    return (requests.filter(ok).groupBy("run_id", "series_id")
            .agg(F.min("position").alias("first_position"), F.count(F.lit(1)).alias("times")))


def high_water_marks(raw: DataFrame) -> DataFrame:
    """Latest non-NULL date per stored series text; rows with NULL value count.

    A grouped max with a map-side partial step: the shuffle carries one row
    per series and input partition, however large the table is.
    """
    return (raw.filter(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull())
            .groupBy("series_id").agg(F.max("observation_date").alias("max_date")))


def catalog_marks(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """The mark of every catalog series, NULL when it has no stored rows."""
    return catalog.select("series_id").join(high_water_marks(raw), "series_id", "left")


def loadable() -> Column:
    """Whether a load takes the answer of a validated request.

    Only an invalid mode or bound keeps a run from loading.  A row that repeats a
    series of its run is flagged and not fetched again, but an answer it already
    has is as good as any other and may hold days that the first row's lacks.
    """
    return F.col("is_valid") | (F.col("reason") == "repeated_series")


def backfill_ranges(valid: DataFrame, take: Column | None = None) -> DataFrame:
    """Ranges of valid backfill requests (or those that ``take`` admits); inverted ranges are kept as not fetchable."""
    take = F.col("is_valid") if take is None else take
    return (valid.filter(take & (F.col("mode_resolved") == "backfill"))
            .select("request_id", "series_id", "start_date", "end_date",
                    (F.col("start_date") <= F.col("end_date")).alias("fetchable")))


def incremental_ranges(valid: DataFrame, raw: DataFrame, default_start: _dt.date = config.DEFAULT_START,
                       take: Column | None = None) -> DataFrame:
    """Range of each valid incremental request (or those that ``take`` admits): the day after its mark through as_of.

    Typed bounds are ignored; a series with no stored rows starts at the
    default start; rows whose start is after their end are kept (nothing to
    fetch).  The marks are one row per series, joined to the requests.
    """
    take = F.col("is_valid") if take is None else take
    req = valid.filter(take & (F.col("mode_resolved") == "incremental"))
    marks = high_water_marks(raw)
    return (req.select("request_id", "series_id", "as_of").join(marks, "series_id", "left")
            .select("request_id", "series_id", "max_date",
                    F.coalesce(F.date_add("max_date", 1), F.lit(default_start)).alias("start_date"),
                    F.col("as_of").alias("end_date")))
