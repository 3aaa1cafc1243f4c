"""Documents that share most of their five-word shingles, found exactly.

Two documents link when their sets of shingles have a Jaccard similarity of at
least 0.75.  Then at most a seventh of the two sizes together differs.  The
universe of shingles is hashed into segments, by size band, and a document is
indexed under its subset in each segment; in some segments also under that
subset less any one shingle.  Segments outnumber the differences that a linked
pair may have, so the pair meets under at least one key, and in fact under so
many that a document which meets others under too few keys can be dropped.

First a part of each set's shingles, those with the lowest hashes, tells whether
any other document can link with it at all, which for most it cannot; only the
rest are indexed.  A linked document lacks at most a quarter of the set's
shingles, so all of the part beyond that number must occur in other documents.
That holds for every set, so no link is lost.

The documents left form clusters by the keys they share, in which pairs are
verified on whole sets.  Pairs are never written out: a task reports how its
documents hang together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm import groups, tables
from ratewise.llm.components import components
from ratewise.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
#: A pair links when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: What a key costs that unrelated texts share, in keys; how many shingles of a text are usually such; what a shingle
#: costs of a set that fills too few segments.
FALSE_KEY_COST, COMMON_SHINGLES, SHORT_COST = 120.0, 9, 4.0
#: Segments are planned for this many times the differences of a linked pair; a document can then leave out its commonest keys.
MARGIN = 1.5
#: Shares of the range of hashes that a set's first part may take; small sets need a larger one to hold enough shingles.
FIRST_SHARES = (0.4, 0.5, 0.625, 0.75, 1.0)
#: A table of at most this many short rows may be sent to every task, so that texts need no shuffle.
BROADCAST_ROWS = 1_000_000
#: Most documents, and about the most shingles, in a block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000
SHINGLES_AT_ONCE = 4096
#: Odd constants that keep segments, bands and single shingles apart.
SEGMENT_CODE, BAND_CODE, SINGLE_CODE = (np.uint64(c) for c in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


def differences(size: int, top: int) -> int:
    """The most shingles by which a set of this size and a linked one below ``top`` can differ."""
    other = min(size * 100 // PERCENT, top - 1)
    return (size + other) * (100 - PERCENT) // (100 + PERCENT)


@lru_cache(maxsize=64)
def allocation(band: int) -> tuple[int, int]:
    """Segments with plain keys, and with one-deletion keys, for sets of 2**band to 2**(band + 1) shingles.

    The cheapest choice: keys written, keys that unrelated texts would share,
    and single-shingle keys for sets that fill too few segments.
    """
    size, top = 3 << band >> 1 or 1, 2 << band
    most, common = differences(size, top), min(0.5, COMMON_SHINGLES / size)
    best = (math.inf, 1, 0)
    for deleting in sorted({0, 1, 2, 3, most // 8, most // 4, most // 2, (most + 2) // 2}):
        for plain in {max(0, most + 1 - 2 * deleting) + extra for extra in {*range(9), *(most * k // 16 for k in range(1, 32))}}:
            slots = plain + 2 * deleting
            if not slots:
                continue
            k = size / slots
            full, none, one = 1 - math.exp(-k), math.exp(-2 * k), 2 * k * math.exp(-2 * k)
            held = 2 - 2 * none - one
            spread = plain * full * (1 - full) + deleting * (4 - 4 * none - 3 * one - held**2)
            short = 0.5 * math.erfc((plain * full + deleting * held - MARGIN * most - 0.5) / math.sqrt(2 * spread + 1e-9))
            keys = plain * full + deleting * (1 - none + 2 * k - one)
            false = (plain * (math.exp(-k * (1 - common)) - math.exp(-k))
                     + deleting * 2 * k * math.exp(-2 * k * (1 - common)))
            best = min(best, (keys + SHORT_COST * short * size + FALSE_KEY_COST * false, plain, deleting))
    return best[1:]


def band_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """A set's keys in a size band, and the least number of them that it shares with the sets linked to it."""
    plain, deleting = allocation(band)
    codes = mix(shingles + BAND_CODE)
    slot = (mix(codes + np.uint64(band)) % np.uint64(plain + 2 * deleting)).astype(np.int64)
    slot = np.where(slot < plain, slot, plain + (slot - plain) // 2)
    order = np.argsort(slot, kind="stable")
    slot, codes = slot[order], codes[order]
    starts = np.flatnonzero(np.diff(slot, prepend=-1))
    sizes = np.diff(starts, append=len(slot))
    where = slot[starts]
    sums = np.add.reduceat(codes, starts)
    salt = where.astype(np.uint64) * SEGMENT_CODE + np.array([band], np.uint64) * BAND_CODE
    keys = [mix(sums + salt)]
    wide = np.repeat((where >= plain) & (sizes > 1), sizes)
    if wide.any():
        keys.append(mix(np.repeat(sums + salt, sizes)[wide] - codes[wide]))
    held = int(np.where(where < plain, 1, np.minimum(sizes, 2)).sum())
    spare = held - differences(len(shingles), 2 << band)
    if spare < 1:  # too few segments hold shingles to be sure: index every shingle
        keys.append(mix(codes * SINGLE_CODE + np.uint64(band)))
    return np.unique(np.concatenate(keys)), max(1, spare - deleting)


def bands(size: int) -> list[int]:
    """The size bands in which a set is indexed: its own, and the next if it can link into that."""
    band = size.bit_length() - 1
    return [band, band + 1] if size * 100 >= PERCENT * (2 << band) else [band]


def lacking(size: int) -> int:
    """The most of a set's shingles that a linked set can lack."""
    return size * (100 - PERCENT) // 100


@lru_cache(maxsize=64)
def first_limit(band: int) -> int:
    """The hash up to which shingles belong to the first part, for all sets in a size band."""
    size = 1 << band
    enough = lambda share: size * share - 3 * math.sqrt(size * share * (1 - share)) > lacking(size)
    return min(2**64 - 1, int(next(share for share in FIRST_SHARES if share == 1 or enough(share)) * 2**64))


def first_part(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """A set's first part in a size band, and how many of it every linked set has; from 0 down, that tells nothing."""
    part = shingles[:np.searchsorted(shingles, np.uint64(first_limit(band)), "right")]
    return part, len(part) - lacking(len(shingles))


def first_keys(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    part, least = first_part(shingles, band)
    return mix(part * SINGLE_CODE + np.uint64(band)), least


def set_code(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a set; equal sets have equal numbers."""
    return int(mix(np.add.reduce(mix(shingles ^ SINGLE_CODE), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def typed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def document_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the set's number ``node`` (null for the empty set), and whether its first part is too small to judge it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, unsure = [], [], []
            for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(shingles))
                nodes.append(set_code(shingles) if len(shingles) else None)
                unsure.append(len(shingles) > 0 and any(first_part(shingles, band)[1] < 1 for band in bands(len(shingles))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(unsure, pa.bool_())], ["doc_id", "n_shingles", "node", "unsure"])

    return typed(docs).mapInArrow(run, "doc_id long, n_shingles long, node long, unsure boolean")


def index(docs: DataFrame, keys_of: Callable[[np.ndarray, int], tuple[np.ndarray, int]]) -> DataFrame:
    """key, node, band and ``least``, the keys that the node must share, for every distinct set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, rows, held = set(), [], 0
            for shingles in shingle_sets(batch.column(0), SHINGLE_WORDS):
                node = set_code(shingles) if len(shingles) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                for band in bands(len(shingles)):
                    keys, least = keys_of(shingles, band)
                    rows.append((keys, node, band, least))
                    held += len(keys)
                if held > 500_000:
                    yield entries(rows)
                    rows, held = [], 0
            if rows:
                yield entries(rows)

    return typed(docs).select("text").mapInArrow(run, "key long, node long, band int, least int")


def entries(rows: list[tuple[np.ndarray, int, int, int]]) -> pa.RecordBatch:
    counts = [len(r[0]) for r in rows]
    repeated = lambda k, kind: pa.array(np.repeat(np.array([r[k] for r in rows], kind), counts))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)), repeated(1, np.int64),
                                       repeated(2, np.int32), repeated(3, np.int32)], ["key", "node", "band", "least"])


def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of index rows sorted by key and node, those whose key has several nodes, once each."""
    last = None  # the latest row, and whether it has been passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last[0], batch]).combine_chunks().to_batches()[0]
        key, node = (batch.column(k).to_numpy() for k in (0, 1))
        as_last = np.zeros(len(key), bool)
        as_last[1:] = key[1:] == key[:-1]
        again = as_last.copy()
        again[1:] &= node[1:] == node[:-1]
        other = as_last & ~again
        keep = other.copy()
        keep[:-1] |= other[1:]
        # A repeated row before another node's: the first of its copies stands for it.
        run = np.flatnonzero(~again)
        several = np.add.reduceat(keep, run) > 0
        keep[:] = False
        keep[run] = several
        if last is not None:
            keep[0] &= not last[1]
        last = (batch.slice(run[-1], 1), bool(several[-1]) or last is not None and last[1] and run[-1] == 0)
        yield batch.filter(pa.array(keep))


def meeting(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index rows whose key has several nodes, and the nodes (by band) that have enough such rows."""
    met = tables.keep(rows.repartition("key").sortWithinPartitions("key", "node")
                      .mapInArrow(shared, "key long, node long, band int, least int"), "shared-keys")
    return met, met.groupBy("node", "band", "least").agg(F.count("*").alias("n")).filter("n >= least").select("node", "band")


def candidates(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """doc_id, node, n_shingles and text of one document for every set that may link with another set."""
    _, enough = meeting(index(docs, first_keys))
    able = enough.select("node").union(sets.filter("unsure").select("node")).distinct()
    one = tables.keep(sets.join(able, "node").groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id")), "candidates")
    small = one.count() <= BROADCAST_ROWS
    return tables.keep(typed(docs).join(F.broadcast(one) if small else one, "doc_id"), "candidate-texts")


def clusters(chosen: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the candidates that share enough keys with others.

    A linked pair shares at least ``least`` keys of either document.  So each
    may leave out its ``least - 1`` commonest keys: both keep the rarest one
    that they share, while passages that many documents quote join no clusters.
    """
    met, enough = meeting(index(chosen, band_keys))
    often = met.groupBy("key").agg(F.count("*").alias("often"))
    commonest = Window.partitionBy("node", "band").orderBy(F.desc("often"), "key")
    left = tables.keep(met.join(enough, ["node", "band"]).join(often, "key").withColumn("rank", F.row_number().over(commonest))
                       .filter("rank >= least").select("key", "node"), "kept-keys")
    hubs = left.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return components(left.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest position that it reaches through links."""
    sizes = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, token, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    common = counts[token] > 1
    owner, (names, token) = owner[common], np.unique(token[common], return_inverse=True)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(names), SHINGLES_AT_ONCE):
        a, b = np.searchsorted(token, [first, first + SHINGLES_AT_ONCE])
        part = np.zeros((len(sets), min(SHINGLES_AT_ONCE, len(names) - first)), np.float32)
        part[owner[a:b], token[a:b] - first] = 1
        both += part @ part.T
    link = (100 + PERCENT) * both.astype(np.int64) >= PERCENT * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(link, label[None, :], len(sets)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def verified(chosen: DataFrame, clustered: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect exactly the nodes which links connect."""
    clustered = clustered.withColumnRenamed("component", "group")
    blocks = chosen.select("node", "n_shingles").join(clustered, "node").groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    texts = chosen.select("node", F.col("text").alias("content"))
    return groups.links(texts.join(clustered, "node"), blocks, texts,
                        lambda found: linked(list(shingle_sets(found.combine_chunks(), SHINGLE_WORDS))))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that a document reaches through links.

    Words are lower-cased (A-Z).  A text with fewer than SHINGLE_WORDS words has
    one shingle; one without words, or null, has none and links with nothing.
    Documents with equal sets link and are compared with others only once.
    """
    sets = tables.keep(document_sets(docs), "shingle-sets")
    chosen = candidates(docs, sets)
    parts = components(verified(chosen, clusters(chosen)))
    named = sets.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    first = (named.filter("node is not null").groupBy("part").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    return named.join(first, "part", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents."""
    return near_copies(tables.load(spark, tables_dir, "documents"))
