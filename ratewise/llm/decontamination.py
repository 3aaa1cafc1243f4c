"""Find and remove passages of test sets in training texts.

Test items and texts are normalised alike: A-Z lower-cased, and everything but
letters, digits and characters beyond ASCII taken as a separator.  Every run of
WINDOW consecutive words of an item is hashed, and the hash set is broadcast.  One
pass over the texts looks up each of their windows in it and compares the words of
every hit with those of the item, so a clash of hashes counts for nothing.

The broadcast is bounded: a larger test set is split by INDEX_BYTES, and the
texts are read once for each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.words import Block, Words, blocks, windows, words

WINDOW = 10
#: Text of the items indexed at once; the index takes about ten times as much memory.
INDEX_BYTES = 16 << 20
#: A text with a larger share of its words in test items is dropped, a smaller one loses the passages.
MAX_HIT_SHARE = 0.5

NORMAL = np.full(256, 32, np.uint8)
for _first, _last in (b"09", b"az", (0x80, 0xFF)):
    NORMAL[_first:_last + 1] = np.arange(_first, _last + 1)
NORMAL[65:91] = np.arange(97, 123)

FOUND = "array<struct<first:bigint,last:bigint,begin:bigint,end:bigint>>"


@dataclass
class Windows:
    """All item windows of one length: their hashes in order, the first word of each, and a bitmap to rule out most misses."""

    hashes: np.ndarray
    starts: np.ndarray
    sieve: np.ndarray


@dataclass
class Index:
    """The items' words, one space after each, with the byte where each begins and the item that holds it."""

    ids: list[str]
    text: bytes
    places: np.ndarray
    owners: np.ndarray
    windows: dict[int, Windows]


def build_index(items: Iterable[tuple[str, str]]) -> Index:
    """The index of (id, text) items; one of fewer than WINDOW words is one window, one without words has none."""
    ids, parts, counts = [], [], []
    for item, text in items:
        found = (text or "").encode().translate(NORMAL.tobytes()).split()
        if found:
            ids.append(item)
            parts.append(b" ".join(found) + b" ")
            counts.append(len(found))
    text = b"".join(parts)
    found = words(Block(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
    owners = np.repeat(np.arange(len(ids)), counts)
    sizes = np.array(counts, np.int64)[owners]
    by_length = {}
    for length in sorted({min(n, WINDOW) for n in counts}):
        runs = windows(found.hashes, length)
        starts = np.flatnonzero((owners[:len(runs)] == owners[length - 1:]) & (np.minimum(sizes[:len(runs)], WINDOW) == length))
        order = np.argsort(runs[starts], kind="stable")
        hashes = runs[starts][order]
        sieve = np.zeros(1 << max(16, (16 * len(hashes)).bit_length()), bool)
        sieve[hashes & np.uint64(len(sieve) - 1)] = True
        by_length[length] = Windows(hashes, starts[order], sieve)
    return Index(ids, text, np.append(found.starts, len(text)), owners, by_length)


def matches(block: Block, found: Words, index: Index) -> Iterator[tuple[int, int, int, list[int]]]:
    """Every place in a normalised block where a window of an item occurs: first word, word after the last, row, items."""
    normal = block.data
    for length, known in index.windows.items():
        runs = windows(found.hashes, length)
        at = np.flatnonzero(known.sieve[runs & np.uint64(len(known.sieve) - 1)])
        low = np.searchsorted(known.hashes, runs[at])
        high = np.searchsorted(known.hashes, runs[at], "right")
        rows = np.searchsorted(found.bounds, at, "right") - 1
        real = (low < high) & (at + length <= found.bounds[rows + 1])
        for i, a, b, row in zip(at[real], low[real], high[real], rows[real]):
            end = min(found.starts[i + length] if i + length < len(found.starts) else len(normal), block.bounds[row + 1])
            own = b" ".join(normal[found.starts[i]:end].tobytes().split())
            same = [int(index.owners[s]) for s in known.starts[a:b]
                    if index.text[index.places[s]:index.places[s + length] - 1] == own]
            if same:
                yield int(i), int(i) + length, int(row), same


def scan(column: pa.Array, index: Index) -> Iterator[tuple[int, list[tuple[int, int, int, int]], set[str]]]:
    """For each text: its number of words, the passages found (words, then code points, ends exclusive), and the items."""
    for block in blocks(column):
        normal = NORMAL[block.data]
        found = words(Block(normal, block.bounds))
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for first, last, row, owners in sorted(matches(Block(normal, block.bounds), found, index)):
            own = spans.setdefault(row, [])
            if own and first <= own[-1][1]:
                own[-1] = (own[-1][0], max(last, own[-1][1]))
            else:
                own.append((first, last))
            items.setdefault(row, set()).update(index.ids[k] for k in owners)
        for row, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            out = []
            if row in spans:
                start, stop = block.bounds[row], block.bounds[row + 1]
                chars = np.concatenate([[0], np.cumsum((block.data[start:stop] & 0xC0) != 0x80)])
                spaces = np.append(np.flatnonzero(normal[start:stop] == 32), stop - start)
                for first, last in spans[row]:
                    tail = found.starts[last - 1] - start
                    end = spaces[np.searchsorted(spaces, tail)]
                    out.append((first - int(a), last - int(a), int(chars[found.starts[first] - start]), int(chars[end])))
            yield int(b - a), out, items.get(row, set())


def _pass(docs: DataFrame, items: DataFrame, keep_text: bool) -> DataFrame:
    """Add to ``found`` and ``items`` what the texts share with some of the test items."""
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(build_index((r.item_id, r.text) for r in items.collect()))
    columns = [c for c in docs.columns if c not in ("n_words", "found", "items") and (keep_text or c != "text")]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns), "n_words bigint", f"found {FOUND}", "items array<string>"])
    earlier = "found" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = list(scan(batch.column("text"), index.value))
            found = [[dict(zip(("first", "last", "begin", "end"), span)) for span in spans] for _, spans, _ in got]
            items = [sorted(own) for _, _, own in got]
            if earlier:
                found = [old + new for old, new in zip(batch.column("found").to_pylist(), found)]
                items = [sorted({*old, *new}) for old, new in zip(batch.column("items").to_pylist(), items)]
            span = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "begin", "end")]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array([n for n, _, _ in got], pa.int64()),
                 pa.array(found, span), pa.array(items, pa.list_(pa.string()))], [*columns, "n_words", "found", "items"])

    return docs.mapInArrow(run, schema)


def overlaps(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """One row per document (doc_id, text): ``n_words``, ``n_hit``, the ``items`` it shares passages with, and ``found``.

    ``found`` has the passages in order, as numbers of words and as code points
    of the text, ends exclusive.  Repeated rows are judged alike, each on its
    own row; null texts have no words; empty tables give no hits.  An item
    without an id goes by the empty text; items with equal ids count as one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / INDEX_BYTES))
    work = docs.select("doc_id", F.col("text").cast("string"))
    for part in range(parts):
        last = part == parts - 1
        chosen = items if parts == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        work = _pass(work, chosen, keep_text or not last)
        if not last:
            work = tables.keep(work, "overlaps")
    order = F.array_sort("found")
    after = lambda seen, span: F.struct(F.greatest(seen["upto"], span["last"]).alias("upto"),
                                        (seen["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(seen["upto"], span["first"]))).alias("n"))
    none = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return work.withColumn("found", order).withColumn("n_hit", F.aggregate("found", none, after, lambda seen: seen["n"]))


def without(text: Column, found: Column) -> Column:
    """``text`` without the passages of ``found``."""
    step = lambda seen, span: F.struct(
        F.greatest(seen["upto"], span["end"]).alias("upto"),
        F.array_append(seen["parts"], F.substring(text, (seen["upto"] + 1).cast("int"), F.greatest(F.lit(0), span["begin"] - seen["upto"]).cast("int"))).alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast("array<string>").alias("parts"))
    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, (seen["upto"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, start, step, rest))


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = MAX_HIT_SHARE) -> DataFrame:
    """doc_id and text of the documents that are left, without the passages of test items.

    A document that has more than ``max_hit_share`` of its words in such passages goes.
    """
    found = overlaps(docs, benchmark).filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return found.select("doc_id", without(F.col("text"), F.col("found")).alias("text"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which items."""
    found = overlaps(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
