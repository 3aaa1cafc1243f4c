"""Keyed upsert of staged batches into the raw table, and what-if reports on it.

The merge matches rows on (series_id, observation_date) by equality of exact
text and date, so stored rows with a NULL in either column never match.
Matched stored rows (all of them, repeats included) are replaced by one row
copied from the batch; new keys are inserted; nothing else changes.  As a
plan that is an anti-join of the stored table with the batch keys, plus a
union with the batch: Spark broadcasts the keys when their measured size is
under the broadcast threshold and falls back to a shuffle join otherwise.

Replaying many batches in load order needs no loop: the row a key ends with
is the one from the last accepted batch holding it, which is a max over
``(ingested_at, batch_id)`` per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


KEY = ["series_id", "observation_date"]
RAW_COLUMNS = ["series_id", "observation_date", "value", "ingested_at", "source"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull())


def key_value_spread(stage: DataFrame) -> DataFrame:
    """Per (batch_id, key): whether its rows carry more than one value.

    ``min != max`` equals "more than one distinct value" under Spark's double
    semantics (NaN equals NaN, -0.0 equals 0.0); NULLs do not count.

    A batch seldom repeats a key, so there are about as many keys as rows.  They
    are dealt out first: folding them before the shuffle would hold a task's
    rows and spare none.  Over structs Spark takes min and max from sorted rows,
    which needs about half the memory of a hash table with an entry for each key.
    """
    value = F.when(F.col("value").isNotNull(), F.struct("value"))
    return (stage.select("batch_id", *KEY, "value").repartition("batch_id", *KEY).groupBy("batch_id", *KEY)
            .agg((F.min(value)["value"] != F.max(value)["value"]).alias("conflict")))


def rejected_batches(stage: DataFrame) -> DataFrame:
    """Ids of batches holding one key twice with different values."""
    return key_value_spread(stage).filter("conflict").select("batch_id").distinct()


def canonical_value() -> Column:
    """The value with every NaN and both zeros folded to one representation."""
    v = F.col("value")
    return F.when(F.isnan(v), F.lit(float("nan"))).when(v == 0.0, F.lit(0.0)).otherwise(v)


def batch_key_conflicts(stage: DataFrame) -> DataFrame:
    """Keys of a batch carried by rows with different values, with row and value counts.

    Rows are counted per key and value before any shuffle, so a key that is
    repeated often reaches its task as a few counts.
    """
    per_value = stage.groupBy("batch_id", *KEY, canonical_value().alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("batch_id", *KEY)
            .agg(F.sum("n").alias("n_rows"), F.count("value").alias("n_values"))
            .filter(F.col("n_values") > 1))


def one_row_per_key(batch: DataFrame) -> DataFrame:
    """Collapse exact repeats of a conflict-free batch to one row per key."""
    best = F.max(F.struct("ingested_at", "value", "source")).alias("b")
    return batch.groupBy(*KEY).agg(best).select(*KEY, "b.value", "b.ingested_at", "b.source")


def merge(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """The raw table after upserting ``batch`` (one row per key)."""
    keys = batch.select(*KEY)
    kept = raw.select(*RAW_COLUMNS).join(keys, KEY, "left_anti")
    return kept.unionByName(batch.select(*RAW_COLUMNS))


def current_batch_id(stage: DataFrame) -> Column:
    """Scalar: id of the batch loaded last (latest ingested_at, then larger id)."""
    return stage.select(F.max(F.struct("ingested_at", "batch_id"))["batch_id"]).scalar()


def current_batch(stage: DataFrame) -> DataFrame:
    return stage.filter(F.col("batch_id") == current_batch_id(stage))


def upsert_current(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Merge the current batch, or leave ``raw`` unchanged when it conflicts."""
    batch = current_batch(stage)
    ok = batch.join(rejected_batches(batch), "batch_id", "left_anti")
    return merge(raw, one_row_per_key(ok))


def replay_winners(stage: DataFrame) -> DataFrame:
    """Per key, the row of the last accepted batch (by ingested_at, then batch_id).

    Conflicting batches are dropped whole first.  The max over a struct runs
    with a map-side partial step, so a key restated by thousands of batches
    is folded before the shuffle.
    """
    return last_rows(stage.join(rejected_batches(stage), "batch_id", "left_anti"))


def last_rows(accepted: DataFrame) -> DataFrame:
    """Per key, the row of the last of these batches that holds it."""
    best = F.max(F.struct("ingested_at", "batch_id", "value", "source")).alias("b")
    return accepted.groupBy(*KEY).agg(best).select(*KEY, "b.value", "b.ingested_at", "b.source")


def replay(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """The raw table after applying every accepted batch in load order."""
    return merge(raw, replay_winners(stage))


def matched(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Every staged row paired with every stored row of its key: old and new values.

    The stored side is the buffered side of the join: it holds few rows per
    key, while a staged key may repeat across many batches.
    """
    stored = _keyed(raw).select(*KEY, F.col("value").alias("old_value"))
    pairs = stage.select("batch_id", *KEY, F.col("value").alias("new_value")).join(stored, KEY, "inner")
    same = F.coalesce(F.col("new_value") == F.col("old_value"), F.lit(False))
    return pairs.select("batch_id", *KEY, "new_value", "old_value", (~same).alias("changed"))


def unmatched(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Staged rows whose key is not stored (the inserts), all columns, repeats kept."""
    return stage.join(_keyed(raw).select(*KEY), KEY, "left_anti").select(*stage.columns)


def merge_summary(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Per batch, considered alone against the stored table: keys updated and
    inserted, stored rows kept, and whether it conflicts."""
    per_key = key_value_spread(stage)
    stored = _keyed(raw).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_stored"))
    total = raw.select(F.count(F.lit(1))).scalar()
    per_batch = (per_key.join(stored, KEY, "left").groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("n_keys"),
                      F.count("n_stored").alias("n_updated"),
                      F.coalesce(F.sum("n_stored"), F.lit(0)).alias("hit"),
                      F.max("conflict").alias("conflicting")))
    return per_batch.select(
        "batch_id", "n_keys", "n_updated",
        (F.col("n_keys") - F.col("n_updated")).alias("n_inserted"),
        (total - F.col("hit")).cast("long").alias("n_kept"),
        "conflicting")


def value_range(df: DataFrame, prefix: str) -> DataFrame:
    """Per key: least and greatest value (NaN greatest), the same without NaN, and whether a NULL occurs."""
    v = F.col("value")
    number = F.when(~F.isnan(v), v)
    return _keyed(df).groupBy(*KEY).agg(
        F.min(v).alias(f"{prefix}_min"), F.max(v).alias(f"{prefix}_max"), F.min(number).alias(f"{prefix}_low"),
        F.max(number).alias(f"{prefix}_high"), F.max(v.isNull()).alias(f"{prefix}_null"))


def revision_summary(stage: DataFrame, raw: DataFrame) -> DataFrame:
    """Per series: distinct dates with a changed stored value, largest absolute change.

    Staged and stored rows are reduced to their range of values per key first,
    so the join has one row per key however often the key was restated.
    """
    both = value_range(stage, "new").join(value_range(raw, "old"), KEY)
    one_value = (F.col("new_min") == F.col("new_max")) & (F.col("old_min") == F.col("old_max")) & (F.col("new_min") == F.col("old_min"))
    changed = F.col("new_null") | F.col("old_null") | ~F.coalesce(one_value, F.lit(False))
    most = F.greatest(F.col("new_high") - F.col("old_low"), F.col("old_high") - F.col("new_low"))
    return (both.filter(changed).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_changed_keys"), F.max(F.when(most > 0, most)).alias("max_abs_change")))
