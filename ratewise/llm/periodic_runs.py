"""Find stretches of text that repeat themselves, and keep one copy of what repeats.

A run is a longest stretch of consecutive words with smallest period p (words p
apart are identical) and a length of at least MIN_WORDS and of MIN_TIMES periods.

The search is laid out by scale.  For each octave of periods, D to 2 D - 1, a text
is cut at every D-th word.  A run of such a period reaches well beyond the first
cut inside it, so the words after that cut come again within the octave's
distance; only there a tile of about four D words around the cut is made.  Tiles are
rows of their own and are solved apart from each other, by many tasks even for
one long text: two Z-functions give, for all periods at once, how far the match of
the tile with its shifted self reaches to both sides of the cut.  What they find
meets again by text and period, where overlapping pieces are joined to whole runs.

The work grows with the length of a text times its logarithm, however often the
text repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.words import blocks, windows, words

MIN_WORDS = 24
MIN_TIMES = 3
#: Words after a cut that must come again; also the smallest distance of cuts.
PROBE = 8

SURVEY = "text_key string, doc_id bigint, text string, words_sha256 string, cut bigint, step bigint, start bigint, open boolean, tile binary"
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def cuts(probes: np.ndarray, n_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave, the distance of its cuts and the cuts after which PROBE words come again.

    ``probes`` has the hash of PROBE words from each word on.
    """
    step = PROBE
    if len(probes):
        rows = np.append(probes, np.full(-len(probes) % step, ~probes[-1], np.uint64)).reshape(-1, step)
        yield 1, np.flatnonzero((rows[:, 1:] == rows[:, :1]).any(axis=1)) * step  # periods below PROBE
    while MIN_TIMES * step <= n_words and len(probes) > step:
        rows = np.append(probes, np.full(-len(probes) % step, ~probes[-1], np.uint64)).reshape(-1, step)
        yield step, np.flatnonzero((rows[1:] == rows[:-1, :1]).any(axis=1)) * step
        step *= 2


def survey(docs: DataFrame) -> DataFrame:
    """A row for each document, and one for each tile in which a run may lie (those have a ``step``).

    Rows of documents keep the text only if they have tiles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text_key", pa.string()), ("doc_id", pa.int64()), ("text", pa.string()), ("words_sha256", pa.string()),
                            ("cut", pa.int64()), ("step", pa.int64()), ("start", pa.int64()), ("open", pa.bool_()), ("tile", pa.binary())])
        for batch in batches:
            row = 0
            for block in blocks(batch.column(1)):
                found, out = words(block), []
                probes = windows(found.hashes, PROBE)
                for k, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    doc_id = batch.column(0)[row].as_py()
                    row += 1
                    text = block.data[block.bounds[k]:block.bounds[k + 1]].tobytes()
                    digest = hashlib.sha256(b" ".join(text.split())).hexdigest()
                    key, n, ids, tiled = f"{doc_id}:{digest}", int(b - a), None, False
                    if n >= MIN_WORDS:
                        for step, places in cuts(probes[a:b - PROBE + 1], n):
                            if len(places) and ids is None:
                                ids = np.unique(found.hashes[a:b], return_inverse=True)[1].astype(np.int32)
                            reach = max(step, PROBE)
                            for cut in places.tolist():
                                start, end = max(0, cut - reach), min(n, cut + 3 * reach + PROBE)
                                out.append((key, None, None, None, cut, step, start, end < n, ids[start:end].tobytes()))
                                tiled = True
                    out.append((key, doc_id, text.decode() if tiled else None, digest, None, None, None, None, None))
                    if len(out) > 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SURVEY)


def z_function(s: list[int]) -> list[int]:
    """For each place of ``s``, how many items from there on equal those from the start on."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve(tile: np.ndarray, cut: int, step: int, open_left: bool, open_right: bool) -> list[tuple[int, int, int]]:
    """Pieces of runs around the ``cut`` of a tile: period, and the first and last place that equals the one a period on.

    A piece ends at an open side of the tile, where its run may go on, or is long
    enough to be a run itself.  Of periods that give one stretch, multiples of a
    smaller one are left out: the octave of the smaller one finds that run.
    """
    longest = min((PROBE if step == 1 else 2 * step) - 1, len(tile) - cut - 1)
    if longest < step:
        return []
    ahead = np.array(z_function(tile[cut:].tolist())[:longest + 1], np.int64)
    behind = np.zeros(longest + 1, np.int64)
    if cut:
        back = tile[:cut][::-1].tolist() + [-1] + tile[:cut + longest][::-1].tolist()
        behind[1:] = np.minimum(np.array(z_function(back), np.int64)[cut + 1:cut + 1 + longest][::-1], cut)
    periods = np.arange(longest + 1)
    periods, ahead, behind = periods[1:], ahead[1:], behind[1:]
    stretch = behind * (2 * len(tile) + 1) + ahead + periods
    _, first, same = np.unique(stretch, return_index=True, return_inverse=True)
    root = periods[first][same]
    matched = ahead + behind
    long = matched >= np.maximum((MIN_TIMES - 1) * periods, MIN_WORDS - periods)
    goes_on = (open_left & (behind == cut)) | (open_right & (cut + ahead + periods == len(tile)))
    keep = (periods >= step) & (matched > 0) & (long | goes_on) & ((root == periods) | (periods % root != 0))
    return list(zip(periods[keep].tolist(), (cut - behind[keep]).tolist(), (cut + ahead[keep]).tolist()))


def pieces(tiles: DataFrame) -> DataFrame:
    """text_key, period, from and upto: matches of the texts with themselves, cut off at the tiles' ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, cut, step, start, is_open, tile in zip(*(c.to_pylist() for c in batch.columns)):
                found = solve(np.frombuffer(tile, np.int32), cut - start, step, start > 0, is_open)
                out += [(key, period, start + a, start + b) for period, a, b in found]
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), *[pa.int64()] * 3))], ["text_key", "period", "from", "upto"])

    spread = tiles.select("text_key", "cut", "step", "start", "open", "tile").repartition("text_key", "step", "cut")
    return spread.mapInArrow(run, "text_key string, period bigint, `from` bigint, upto bigint")


def stitch(parts: DataFrame) -> DataFrame:
    """text_key and ``runs``, the text's runs by start, then period."""
    by_place = Window.partitionBy("text_key", "period").orderBy("from", "upto")
    before = F.max("upto").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    number = F.count_if(F.col("gap")).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    whole = (parts.withColumn("gap", F.coalesce(F.col("from") > before, F.lit(True))).withColumn("number", number)
             .groupBy("text_key", "period", "number").agg(F.min("from").alias("start"), F.max("upto").alias("upto"))
             .withColumn("length", F.col("upto") - F.col("start") + F.col("period"))
             .filter((F.col("length") >= MIN_WORDS) & (F.col("length") >= MIN_TIMES * F.col("period"))))
    smallest = whole.groupBy("text_key", "start", "length").agg(F.min("period").alias("period"))
    return smallest.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse(found: DataFrame) -> DataFrame:
    """doc_id, runs, the ``best`` run and ``text`` without the repeats, for documents that have runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, texts = [], []
            for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                best.append(max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"])))
                all_words = text.encode().split()
                keep = np.ones(len(all_words), bool)
                for r in runs:
                    keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                texts.append(b" ".join(all_words[k] for k in np.flatnonzero(keep)).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(best, batch.column(2).type.value_type), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "best", "text"])

    return found.select("doc_id", "text", "runs").mapInArrow(run, f"doc_id bigint, runs {RUNS}, best {RUNS[6:-1]}, text string")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``runs``, the ``best`` of them, and ``text`` with one copy of what repeats.

    A word goes if some run has it after the run's first period.  The best run has
    the most periods, then the smallest start and period.  ``words_sha256`` is
    the digest of the words left, joined by one space.  A document without runs
    keeps its text as it is: ``text`` and ``best`` are then null.  Null texts have
    no words; repeated rows each get their own result; an empty table gives none.
    """
    seen = tables.keep(survey(docs), "survey")
    runs = tables.keep(stitch(pieces(seen.filter("step IS NOT NULL"))), "runs")
    heads = seen.filter("step IS NULL").select("text_key", "doc_id", "text", "words_sha256")
    plain = F.lit(None).cast("string")
    with_runs = collapse(heads.filter("text IS NOT NULL").join(runs, "text_key"))
    without = (heads.join(runs.select("text_key"), "text_key", "left_anti")
               .select("doc_id", F.array().cast(RUNS).alias("runs"), F.lit(None).cast(RUNS[6:-1]).alias("best"), plain.alias("text"), "words_sha256"))
    return without.unionByName(with_runs.withColumn("words_sha256", F.sha2(F.col("text").cast("binary"), 256)))
