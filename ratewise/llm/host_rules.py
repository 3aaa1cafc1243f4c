"""Quality rules per document, and host verdicts learned from how often each host breaks them.

Every text is measured once.  Rule failures are then counted per host (the
``source`` of a document), each host's failure rate is shrunk towards the
corpus with a beta prior fitted to all hosts, and hosts whose shrunk rate is
high are rejected as a whole.  A host with few documents stays close to the
prior, so one bad document never condemns it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.words import BYTE_CODES, Block, blocks, span_hashes, windows, words

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_SHARE = 0.30
SYMBOLS = b"[#*$%&|<>]"
#: A host is rejected when its shrunk failure rate reaches this share.
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS[1:-1]))
STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of WINDOW words which the text holds twice or more."""
    runs = windows(hashes, WINDOW)
    if len(runs) < 2:
        return 0
    _, index, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[index] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:len(runs)] += again
    edges[WINDOW:] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def duplicate_lines(block: Block, word_starts: np.ndarray) -> np.ndarray:
    """For each row, its lines that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(block.data == 10)
    codes = np.where(block.data == 10, np.uint64(0), BYTE_CODES[block.data])
    starts = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    out = np.zeros(len(block), np.int64)
    if not len(starts):
        return out
    hashes = span_hashes(codes, starts)
    filled = np.diff(np.searchsorted(word_starts, np.append(starts, len(block.data)))) > 0
    rows = np.searchsorted(block.bounds, starts[filled], "right") - 1
    order = np.lexsort((hashes[filled], rows))
    rows, hashes = rows[order], hashes[filled][order]
    same = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
    np.add.at(out, rows[1:][same], 1)
    return out


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The MEASURES of every text of a string column; null counts as the empty text."""
    parts: dict[str, list] = {name: [] for name in MEASURES}
    for block in blocks(column):
        found = words(block)
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[block.bounds])
        inside = ~np.isin(block.data, list(b" \t\n\v\f\r"))
        parts["n_words"].append(np.diff(found.bounds))
        parts["word_chars"].append(total(inside & STARTS_CHAR[block.data]))
        parts["n_symbols"].append(total(IS_SYMBOL[block.data]))
        parts["n_dup_lines"].append(duplicate_lines(block, found.starts))
        parts["n_repeat_words"].append(np.array(
            [repeated_words(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:])], np.int64))
    return {name: np.concatenate(p) if p else np.zeros(0, np.int64) for name, p in parts.items()}


def document_measures(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, the MEASURES and ``base_failed``.

    A document fails with fewer than MIN_WORDS words or with more than
    MAX_REPEATED_SHARE of its words in repeated windows; empty and null texts fail.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                ["doc_id", "source", *MEASURES])

    schema = ", ".join(["doc_id long", "source string", *(f"{m} long" for m in MEASURES)])
    typed = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    share = round(100 * MAX_REPEATED_SHARE)
    return typed.mapInArrow(run, schema).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > share * F.col("n_words")))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """One row per host: its documents, failures, shrunk failure rate and whether it is kept.

    The beta prior takes its mean and variance from the hosts' own rates
    (method of moments), with the sampling variance taken off; hosts that all
    behave alike give a strong prior.  A null source is a host of its own.
    """
    hosts = measured.groupBy("source").agg(
        F.count("*").alias("host_docs"), F.count_if("base_failed").alias("host_failures"))
    rate = F.col("host_failures") / F.col("host_docs")
    fit = hosts.agg(
        (F.sum("host_failures") / F.sum("host_docs")).alias("mean"),
        F.var_pop(rate).alias("spread"), F.avg(1 / F.col("host_docs")).alias("noise"))
    mean = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col("mean")))
    room = mean * (1 - mean)
    between = F.greatest(F.col("spread") - room * F.col("noise"), room / 1000)
    prior = fit.select(mean.alias("prior_mean"),
                       F.greatest(room / between - 1, F.lit(1.0)).alias("prior_weight")).first()
    if prior is None or prior["prior_mean"] is None:
        prior = {"prior_mean": 0.5, "prior_weight": 1.0}
    shrunk = ((F.col("host_failures") + prior["prior_mean"] * prior["prior_weight"])
              / (F.col("host_docs") + prior["prior_weight"]))
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", F.col("host_rate") < MAX_HOST_FAILURE_RATE)


def judge(docs: DataFrame) -> DataFrame:
    """Each document's measures with ``base_failed``, its host's rate and ``kept``.

    ``kept`` is false when the document breaks a rule itself or its host is
    rejected.  Repeated rows are judged alike, each on its own row; an empty
    table gives an empty result.
    """
    measured = tables.keep(document_measures(docs), "measures")
    hosts = tables.keep(host_verdicts(measured), "hosts").withColumnRenamed("source", "host")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))


def host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdicts for every document."""
    return judge(tables.load(spark, tables_dir, "documents")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_rate")
