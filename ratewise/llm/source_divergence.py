"""How far the word use of each source of a language lies from that of the others.

A term is a run of letters and characters beyond ASCII, A-Z lower-cased.  One
``bytes.translate`` lowers the letters and blanks everything else, ``split`` gives
the terms, and a ``Counter`` per document their counts; counts are added up within
a task before Spark shuffles them.  A language keeps the terms that occur in at
least MIN_DOCUMENTS of its documents.  The share of a term in a source is smoothed
and scaled to whole numbers, so every result is exact:

    share = 1 + floor(SCALE * (count + SMOOTHING) / (all counts + SMOOTHING * kept terms))
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm import tables

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Terms that a task counts before it hands the counts on.
HELD_TERMS = 400_000
BLOCK_ROWS = 4096

TRANSLATE = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it), added up within each task only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            flat = [(*group, term.decode(), n, seen[term]) for group, (total, seen) in counts.items() for term, n in total.items()]
            counts.clear()
            columns = list(zip(*flat)) or [()] * 5
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = Counter(text.translate(TRANSLATE).split())
                total, seen = counts.setdefault((lang, source), (Counter(), Counter()))
                total.update(own)
                seen.update(own.keys())
            if sum(len(total) for total, _ in counts.values()) > HELD_TERMS:
                yield rows()
        yield rows()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The scaled share of a term; counts are widened, so that the product cannot overflow."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + SMOOTHING), wide(total + SMOOTHING * terms)) + 1


def distances(shares: DataFrame) -> DataFrame:
    """Per language and pair of places a, b in ``shares``: the summed absolute difference.

    ``shares`` has a row per kept term with its share in every source.  Each task
    adds up its own terms, so a few numbers for each pair are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            offsets = batch.column(1).offsets.to_numpy()
            flat = batch.column(1).values.to_numpy()
            for lang in set(langs):
                mine = np.flatnonzero(langs == lang)
                for at in range(0, len(mine), BLOCK_ROWS):
                    block = np.stack([flat[offsets[k]:offsets[k + 1]] for k in mine[at:at + BLOCK_ROWS]])
                    total = sums.setdefault(lang, np.zeros((block.shape[1],) * 2, np.int64))
                    for a in range(block.shape[1]):
                        total[a] += np.abs(block - block[:, a:a + 1]).sum(axis=0)
        for lang, total in sums.items():
            for a, row in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row)), pa.array([a] * len(row), pa.int32()), pa.array(np.arange(len(row)), pa.int32()), pa.array(row)],
                    ["lang", "a", "b", "value"])

    return shares.mapInArrow(run, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language.

    Part 'pair' ranks all other sources of the language by the summed difference
    of their shares; part 'term' has the TOP_TERMS terms that the source uses
    more than its language does.  Null lang, source and text read as empty.  A
    language without kept terms has distances of 0.  Repeated rows count as
    documents of their own; an empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_source = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = tables.keep(
        by_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .filter(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "terms")
    totals = kept.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = tables.keep(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("total", "terms", "lang_total"))), "sources")
    langs = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.max("terms").alias("terms"))

    shares = kept.join(langs, "lang").select("lang", F.transform(
        "sources", lambda s: share(F.coalesce(F.col("counts")[s["source"]], F.lit(0).cast("long")), s["total"], F.col("terms"))).alias("shares"))
    sides = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    pairs = (sides.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).filter("a != b")
             .join(distances(shares), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0).cast("long")).alias("value")))

    used = (kept.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("source", "n")).join(groups, ["lang", "source"])
            .withColumn("value", share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
            .filter("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = used.withColumn("rank", place).filter(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", place).unionByName(top)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of every source of the documents table."""
    return divergence(tables.load(spark, tables_dir, "documents"))
