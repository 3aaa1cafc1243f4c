"""Landed API answers: judge, normalize, quarantine and pick the answer to load.

Judging happens per row (no shuffle); the only shuffle is the removal of
repeat deliveries of one payload_id, and it moves the compact judged rows,
not the raw bodies, except for the bodies of unusable answers, which the
quarantine keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.payload import REPEATED_NAMES, answer_facts, documents, judge_answer

JUDGED_COLUMNS = ("payload_id", "request_id", "series_id", "start_date", "end_date", "fetched_at",
                  "http_status", "reason", "n_elements", "rows", "body")


def judge_rows(payloads: DataFrame) -> DataFrame:
    """Every payload row with its reason and its kept rows.

    Answers may repeat a name within an object.  Spark fixes how it reads those
    while it analyses the plan, so the setting is switched on here, whatever the
    caller's session says, and stays on for later plans over these rows.
    """
    payloads.sparkSession.conf.set(*REPEATED_NAMES)
    # One projection per pass: the parsed body and the facts are computed once, then read by every rule.
    # The verdict is exploded from an array of one: a later filter on it would otherwise be moved before
    # the projections, and there parse the body anew for every mention of it.
    parsed = (payloads.withColumn("_d", documents(F.col("body")))
              .withColumn("_f", answer_facts(F.col("_d"), F.col("series_id")))
              .withColumn("_p", F.explode(F.array(judge_answer(F.col("http_status"), F.col("body"), F.col("_f"))))))
    return parsed.select(
        "payload_id", "request_id", "series_id", "start_date", "end_date", "fetched_at", "http_status",
        F.col("_p.reason").alias("reason"), F.col("_p.n_elements").alias("n_elements"),
        F.col("_p.rows").alias("rows"),
        F.when(F.col("_p.reason").isNotNull(), F.col("body")).alias("body"))


def judge(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload_id with its reason and its kept rows.

    Repeat deliveries are exact copies, so any copy stands for the payload;
    they are removed before the answers are parsed.
    """
    return judge_rows(payloads.dropDuplicates(["payload_id"]))


def normalized_rows(judged: DataFrame) -> DataFrame:
    """One row per kept observation of every usable payload, with its array position."""
    return (judged.filter(F.col("reason").isNull())
            .select("payload_id", "request_id", "series_id", "fetched_at", F.explode("rows").alias("r"))
            .select("payload_id", "request_id", "series_id", "fetched_at", F.col("r.pos").alias("pos"),
                    F.col("r.observation_date").alias("observation_date"), F.col("r.value").alias("value")))


def api_values(judged: DataFrame) -> DataFrame:
    """The API's value for every series and day that usable answers cover.

    An observation counts only inside its own answer's range.  The answer
    fetched last wins, then the larger payload_id, then the later element; a
    grouped max with a map-side partial step.
    """
    rows = (judged.filter(F.col("reason").isNull())
            .select("series_id", "start_date", "end_date", "fetched_at", "payload_id", F.explode("rows").alias("r"))
            .filter(F.col("r.observation_date").between(F.col("start_date"), F.col("end_date"))))
    best = F.max(F.struct("fetched_at", "payload_id", "r.pos", "r.value")).alias("b")
    return (rows.groupBy("series_id", F.col("r.observation_date").alias("observation_date")).agg(best)
            .select("series_id", "observation_date", F.col("b.value").alias("value")))


def normalize(judged: DataFrame) -> DataFrame:
    return normalized_rows(judged).select("payload_id", "series_id", "observation_date", "value")


def quarantine(judged: DataFrame) -> DataFrame:
    """Unusable payloads with the first reason they fail and their bodies."""
    return (judged.filter(F.col("reason").isNotNull())
            .select("payload_id", "request_id", "http_status", "reason", "series_id", "fetched_at", "body"))


def skipped(judged: DataFrame) -> DataFrame:
    """Per usable payload with an observations array: elements, kept and skipped."""
    return (judged.filter(F.col("reason").isNull() & F.col("n_elements").isNotNull())
            .select("payload_id", F.col("n_elements").cast("long").alias("n_elements"),
                    F.size("rows").cast("long").alias("n_kept"))
            .withColumn("n_skipped", F.col("n_elements") - F.col("n_kept")))


def latest_answers(judged: DataFrame) -> DataFrame:
    """Per request, its usable payload fetched last (ties to the larger payload_id).

    A max over a struct per request_id: a partial aggregate over compact rows.
    """
    best = F.max(F.struct("fetched_at", "payload_id", "series_id",
                          F.size("rows").cast("long").alias("n_observations"))).alias("b")
    return (judged.filter(F.col("reason").isNull()).groupBy("request_id").agg(best)
            .select("request_id", "b.payload_id", "b.series_id", "b.fetched_at", "b.n_observations"))


def request_status(judged: DataFrame) -> DataFrame:
    """Per request with payload rows: whether any of them is usable."""
    return judged.groupBy("request_id").agg(F.max(F.col("reason").isNull()).alias("answered"))
