"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, and decides on
those alone: reject poor texts, reject by rules, keep one of each group of near
copies, redact personal data, and pack what is left.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe, host_rules, near_copies, packing, personal_data, quality, tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.classify(docs, tables.load(spark, sf_dir, "labels")).filter("predicted = 1")
    return docs.join(scored.select("doc_id"), "doc_id", "left_semi")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no rule and whose host is not rejected."""
    return docs.join(host_rules.judge(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    first = near_copies.near_copies(docs).filter("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs, tables.vocabulary_path(bpe.VOCABULARY_FILE))


STAGES = [("quality classifier", keep_good), ("quality rules", keep_by_rules), ("near copies", drop_near_copies),
          ("personal data", redact_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
