"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Documents become pieces of at most one sequence.  Pieces are dealt evenly to
groups of a fixed size, and each group is packed on its own, longest first:
among the open sequences that a piece fits, it goes where the sum of squared
counts of open sequences per remaining gap becomes smallest, and a sequence is
opened only when none fits.  Groups hold a few thousand short rows, so a task's
memory does not depend on the corpus; each group adds about one part-filled
sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, tables

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 0
GROUP_PIECES = 4096


def pieces(coded: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of documents with packed ``token_ids``.

    A document is its ids and END_ID.  One longer than ``capacity`` is cut from
    its end, so that only its first piece may be shorter; a null counts as a
    document without ids.
    """
    ids = F.concat(F.coalesce("token_ids", F.lit(b"")), F.lit(END_ID.to_bytes(4, "little")))
    n = F.col("n_ids")
    head = n - (F.ceil(n / capacity) - 1) * capacity

    def piece(k: F.Column) -> F.Column:
        start = F.when(k == 0, F.lit(0)).otherwise(head + (k - 1) * capacity)
        length = F.when(k == 0, head).otherwise(F.lit(capacity))
        crc = F.crc32(F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")))
        return F.struct(k.cast("int").alias("piece"), start.cast("long").alias("start"),
                        length.cast("long").alias("length"), crc.alias("ids_crc32"))

    return (coded.select("doc_id", ids.alias("ids")).withColumn("n_ids", F.octet_length("ids") / 4)
            .select("doc_id", F.inline(F.transform(F.sequence(F.lit(0), F.ceil(n / capacity) - 1), piece))))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of every piece, numbering sequences from 0."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for at in np.argsort(-lengths, kind="stable"):
        size = int(lengths[at])
        gaps = np.flatnonzero(counts[size:]) + size
        if len(gaps):
            change = 2 * (counts[gaps - size] - counts[gaps]) + 2
            if gaps[0] == size:  # a full sequence is no longer open
                change[0] = 1 - 2 * counts[size]
            gap = int(gaps[change.argmin()])
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, opened = capacity, opened, opened + 1
        sequence[at], offset[at] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``; every row is placed, repeated ones too.

    ``cut`` has a ``length`` of 1 to ``capacity`` in every row.
    """
    cut = tables.keep(cut, "pieces")
    groups = max(1, -(-cut.count() // GROUP_PIECES))
    names = cut.columns

    def fill(group: pa.Table) -> pa.Table:
        sequence, offset = place(group["length"].to_numpy(), capacity)
        number = group["group"].to_numpy() * (1 << 32) + sequence
        return group.select(names).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return (cut.withColumn("group", F.monotonically_increasing_id() % groups)
            .groupBy("group").applyInArrow(fill, f"{fields}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(pieces(bpe.encode(docs, vocabulary)))


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The packing of all documents."""
    return pack_documents(tables.load(spark, tables_dir, "documents"),
                          vocabulary or tables.vocabulary_path(bpe.VOCABULARY_FILE))
