"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics.  Labelled rows give
a mean and a covariance for either class; the covariances are shrunk towards
the pooled one and its diagonal, and factorised once.  A text's score is the
logistic of the difference of the two log densities, each a squared distance
after solving with the class's Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.words import blocks, words

FEATURES = ("symbols", "capitals", "exclamations", "bars", "stops", "digits", "short_words", "repeats", "spread")
#: Share of the pooled covariance in each class's, then of the diagonal in the result.
POOLED_SHARE = 0.05
DIAGONAL_SHARE = 0.05
#: Least variance of a feature, so that a constant one stays usable.
MIN_VARIANCE = 1e-3
#: Documents whose id falls in this remainder are held out of training.
FOLDS, HELD_OUT_FOLD = 3, 1


def _among(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


CHAR_CLASSES = {
    "symbols": _among(b"#*$%&<>{}[]\\^~=_"),
    "capitals": _among(bytes(range(65, 91))),
    "exclamations": _among(b"!?"),
    "bars": _among(b"|"),
    "stops": _among(b".,;:"),
    "digits": _among(bytes(range(48, 58))),
}


def statistics(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text: logarithms of smoothed rates per word; null counts as the empty text."""
    out = []
    for block in blocks(column):
        found = words(block)
        n = np.diff(found.bounds)
        total = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        counts = [total(flags[block.data], block.bounds) for flags in CHAR_CLASSES.values()]
        lengths = np.diff(found.starts, append=len(block.data))
        counts.append(total(lengths <= 3, found.bounds))
        same = np.zeros(len(found.hashes), bool)
        same[1:] = found.hashes[1:] == found.hashes[:-1]
        counts.append(total(same, found.bounds))
        distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(found.bounds[:-1], found.bounds[1:])])
        rates = [np.log((c + 0.5) / (n + 10)) for c in counts]
        out.append(np.column_stack([*rates, np.log((distinct + 1) / (n + 1) ** 0.9)]))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the FEATURES of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[:, k]) for k in range(len(FEATURES)))], ["doc_id", *FEATURES])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


@dataclass
class Density:
    """A class's normal density: share of rows, mean, inverse Cholesky factor, log determinant."""

    share: float
    mean: np.ndarray
    inverse_factor: np.ndarray
    log_det: float


def fit(labelled: DataFrame) -> dict[int, Density]:
    """Densities of class 0 and 1 from rows with the FEATURES and ``quality``; other labels are left out.

    Only sums over the rows reach the driver.  A class without rows takes the
    pooled density, so that the scores fall back on the class shares.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = (labelled.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"), *(F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)),
        *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in pairs)).collect())
    moments = {}
    for row in sums:
        mean = np.array([row[f"s{i}"] for i in range(d)]) / row["n"]
        square = np.zeros((d, d))
        for i, j in pairs:
            square[i, j] = square[j, i] = row[f"p{i}_{j}"] / row["n"]
        moments[int(row["quality"])] = (row["n"], mean, square - np.outer(mean, mean))
    total = sum(n for n, _, _ in moments.values())
    floor = np.eye(d) * MIN_VARIANCE
    pooled = sum((n * c for n, _, c in moments.values()), np.zeros((d, d))) / total + floor if total else np.eye(d)
    centre = sum((n * m for n, m, _ in moments.values()), np.zeros(d)) / max(total, 1)
    model = {}
    for label in (0, 1):
        n, mean, cov = moments.get(label, (0, centre, pooled))
        cov = (1 - POOLED_SHARE) * (cov + floor) + POOLED_SHARE * pooled
        cov = (1 - DIAGONAL_SHARE) * cov + DIAGONAL_SHARE * np.diag(np.diag(cov))
        factor = np.linalg.cholesky(cov)
        model[label] = Density((n + 1) / (total + 2), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum()))
    return model


def score(model: dict[int, Density]) -> F.Column:
    """The score of a row with the FEATURES: 0 to 1, higher where class 1 is likelier."""
    def log_density(c: Density) -> F.Column:
        total = F.lit(float(np.log(c.share) - c.log_det / 2))
        for k, row in enumerate(c.inverse_factor):
            part = sum((F.lit(float(row[i])) * (F.col(FEATURES[i]) - float(c.mean[i])) for i in range(1, k + 1)),
                       F.lit(float(row[0])) * (F.col(FEATURES[0]) - float(c.mean[0])))
            total = total - part * part / 2
        return total

    margin = F.least(F.lit(500.0), F.greatest(F.lit(-500.0), log_density(model[0]) - log_density(model[1])))
    return 1 / (1 + F.exp(margin))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 where the score is at least 0.5) of every document.

    Labels train only on documents that are not held out.  Documents with a
    null id are scored but never train; an empty or null text has the
    statistics of no words.
    """
    measured = tables.keep(with_statistics(docs), "statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropDuplicates(["doc_id"])
    model = fit(measured.filter(~held_out()).join(known, "doc_id"))
    return (measured.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores for every document, trained on the labels table."""
    return classify(tables.load(spark, tables_dir, "documents"), tables.load(spark, tables_dir, "labels"))
