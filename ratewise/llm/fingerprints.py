"""Fingerprints under which texts a few edits apart stay alike.

A random walk reads a text character by character: at every step a shared
random table says, for the step and the character under the walk, whether it
stays or moves on.  Two texts that differ by an edit fall back into step soon
after it, so few steps show different characters: edit distance becomes Hamming
distance.  Each step votes on one bit of the fingerprint by the character it
sees, which turns walks of any length into 512 bits.

Alike documents are found by bands of sampled bits and verified on all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm import groups, tables
from ratewise.llm.components import components

BITS = 512
#: Steps after which the random tables repeat, and kinds of characters they tell apart.
PERIOD, KINDS = 1 << 14, 256
#: Steps between checks for texts whose walk has ended.
STRIDE = 256
BLOCK_CHARS = 1 << 22
SEED = 5


@lru_cache(maxsize=1)
def walk_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each step: move (0 or 1) and vote (-1 or 1) by kind of character, and the bit voted on.

    Kind 0 marks a text's end, where the walk stays and no longer votes.
    """
    rng = np.random.default_rng(SEED)
    move = rng.integers(0, 2, (PERIOD, KINDS), np.int32)
    vote = rng.integers(0, 2, (PERIOD, KINDS), np.int32) * 2 - 1
    move[:, 0] = vote[:, 0] = 0
    bit = np.concatenate([rng.permutation(BITS) for _ in range(PERIOD // BITS)])
    return move, vote, bit


def fingerprint_block(texts: list[str]) -> np.ndarray:
    """BITS bits for each text, packed in bytes; all walks go in step, the longest texts first."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    chars = np.frombuffer("\0".join([*(texts[k] for k in order), ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = (chars * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(KINDS - 1) + np.uint32(1)
    ends = np.cumsum(lengths[order] + 1) - 1
    kinds[ends] = 0
    kinds = kinds.astype(np.intp)
    at = ends - lengths[order]
    votes = np.zeros((BITS, len(texts)), np.int32)
    move, vote, bit = walk_tables()
    live = int((lengths > 0).sum())
    step = 0
    while live:
        here, tally = at[:live], votes[:, :live]
        for k in range(step % PERIOD, step % PERIOD + STRIDE):
            seen = kinds.take(here)
            tally[bit[k]] += vote[k].take(seen)
            here += move[k].take(seen)
        step += STRIDE
        walking = np.flatnonzero(here < ends[:live])
        live = int(walking[-1]) + 1 if len(walking) else 0
    out = np.empty((len(texts), BITS // 8), np.uint8)
    out[order] = np.packbits(votes.T > 0, axis=1)
    return out


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of every text; null counts as the empty text, whose bits are all 0."""
    out: list[bytes] = []
    block, size = [], 0
    for k, text in enumerate(texts):
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS or k == len(texts) - 1:
            out += [f.tobytes() for f in fingerprint_block(block)]
            block, size = [], 0
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps text columns to the new names."""
    kept = [c for c in docs.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [pa.array(fingerprints(batch.column(c).to_pylist()), pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *done], [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(run, ", ".join([*fields, *(f"`{c}` binary" for c in columns.values())]))


def likeness(a: str, b: str) -> F.Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 for those of unrelated texts."""
    words = [F.conv(F.hex(F.substring(F.col(c), F.lit(1 + 8 * k), F.lit(8))), 16, -10).cast("long") for k in range(BITS // 64) for c in (a, b)]
    apart = sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(words[2::2], words[3::2])), F.bit_count(words[0].bitwiseXOR(words[1])))
    return F.greatest(F.lit(0.0), F.cos(apart * (np.pi / BITS)))


MIN_LIKENESS = 0.9
#: The most bits by which alike fingerprints differ.
MOST_APART = int(np.arccos(MIN_LIKENESS) * BITS / np.pi)
#: The chance that a pair as far apart as alike ones can be shares no band; for closer pairs it is far less.
MISS = 0.001
#: About the most fingerprints that share a band's bits, and the most in a block; a task compares up to two blocks.
BAND_FINGERPRINTS, BLOCK_FINGERPRINTS = 1500, 2000


def bands(documents: int) -> np.ndarray:
    """The places of the bits that each band samples, one row a band.

    Bands are as wide as it takes to part unrelated documents into groups of
    BAND_FINGERPRINTS, and so many that alike ones share one but for MISS.
    """
    width = max(0, math.ceil(math.log2(max(1, documents) / BAND_FINGERPRINTS)))
    if not width:
        return np.zeros((1, 0), np.int64)
    share = math.prod((BITS - MOST_APART - k) / (BITS - k) for k in range(width))
    count, rng = math.ceil(math.log(MISS) / math.log(1 - share)), np.random.default_rng(SEED)
    each = BITS // width  # bands without a common bit
    return np.concatenate([rng.permutation(BITS)[:each * width].reshape(each, width) for _ in range(-(-count // each))])[:count]


def banded(marked: DataFrame) -> DataFrame:
    """node, its fingerprint as ``content``, and for every band a ``group``: a number for the band and the bits sampled in it."""
    places = bands(marked.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = np.unpackbits(as_bytes(batch.column(1)), axis=1)
            for k, chosen in enumerate(places):
                key = bits[:, chosen] @ (1 << np.arange(len(chosen), dtype=np.int64)) + (k << 32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key, pa.int64())], ["node", "content", "group"])

    return marked.select("node", "fingerprint").mapInArrow(run, "node long, content binary, group long")


def as_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BITS // 8)


def linked(marks: np.ndarray) -> np.ndarray:
    """For each fingerprint the smallest position that it reaches through alike ones.

    Half of the bits already part most pairs by more than alike ones may differ in all.
    """
    signs = np.unpackbits(marks, axis=1).astype(np.float32) * 2 - 1
    half = signs[:, ::2].copy()
    label = np.arange(len(marks), dtype=np.int32)
    some = np.flatnonzero((half @ half.T >= BITS // 2 - 2 * MOST_APART).sum(axis=1) > 1)
    link = signs[some] @ signs[some].T >= BITS - 2 * MOST_APART
    near = np.arange(len(some), dtype=np.int32)
    while len(some):
        new = np.where(link, near[None, :], np.int32(len(some))).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == near).all():
            break
        near = new
    label[some] = some[near]
    return label


def links(one: DataFrame) -> DataFrame:
    """Links ``a`` - ``b`` that connect exactly the nodes which alike pairs within the bands connect."""
    rows = banded(one)
    blocks = rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_FINGERPRINTS).cast("int").alias("blocks"))
    return groups.links(rows, blocks, one.select("node", F.col("fingerprint").alias("content")), lambda marks: linked(as_bytes(marks)))


def alike(marked: DataFrame) -> DataFrame:
    """doc_id and alike_id: the smallest document that one reaches through alike ones, itself included.

    ``marked`` has ``doc_id`` and ``fingerprint``; two documents are alike from
    MIN_LIKENESS on.  Documents without a partner have no row.  Equal
    fingerprints are compared with others only once.
    """
    one = tables.keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct-fingerprints")
    parts = components(links(one))
    named = one.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    first = named.groupBy("part").agg(F.min("node").alias("alike_id"), F.sum("n").alias("n")).filter("n > 1").drop("n")
    return marked.select("doc_id", "fingerprint").join(named.join(first, "part").select("fingerprint", "alike_id"), "fingerprint").select("doc_id", "alike_id")
