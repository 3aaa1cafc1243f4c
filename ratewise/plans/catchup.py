"""Replay every loader run in request order, without a loop over runs.

An incremental run loads its answer's dates after the series' mark (the
latest stored date) through its as_of; a backfill loads its fixed range.
Either raises the mark for later runs.  The mark a run sees is therefore the
stored mark combined with the largest date each earlier run of that series
loaded, and that largest date depends only on the earlier mark being set at
all, not on its value:

* with a mark, an incremental run's largest loaded date is simply the largest
  answer date up to as_of (when it is not after the mark, nothing new loads
  and the running maximum is unchanged);
* without one, the run loads from the default start, so only dates from the
  default start on count.

So the marks come from window functions over each series' requests in run
order: one partition per series, as long as that series' list of runs.  The
loaded rows are then merged into the table with the last run winning per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import merge as M
from ratewise.operators import payloads as P
from ratewise.operators import requests as R


def catch_up_batch(requests: DataFrame, judged: DataFrame, raw: DataFrame,
                   default_start=config.DEFAULT_START, source: str = config.API_SOURCE) -> DataFrame:
    """Rows every run loads, one per key from the last run loading it.

    ingested_at is the run's requested_at, the time that run loaded its rows.
    """
    valid = R.validate_requests(requests, default_start).filter("is_valid")
    answers = P.latest_answers(judged).select("request_id", "payload_id")
    rows = (P.normalized_rows(judged).join(answers, ["request_id", "payload_id"], "left_semi")
            .join(valid.select("request_id", "as_of", "start_date", "end_date", "mode_resolved"), "request_id"))
    d = F.col("observation_date")
    lo = F.lit(default_start)
    backfill = F.col("mode_resolved") == "backfill"
    in_bf = d.between(F.col("start_date"), F.col("end_date"))
    reach = (rows.groupBy("request_id")
             .agg(F.max(F.when(~backfill & (d <= F.col("as_of")), d)).alias("hi"),
                  F.max(F.when(~backfill & (d >= lo) & (d <= F.col("as_of")), d)).alias("lo"),
                  F.max(F.when(backfill & in_bf, d)).alias("bf")))
    marks = R.high_water_marks(raw)
    order = ["requested_at", "run_id"]
    w_all = Window.partitionBy("series_id")
    w_prev = Window.partitionBy("series_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_idx = Window.partitionBy("series_id").orderBy(*order)
    seq = (valid.select("request_id", "run_id", "requested_at", "series_id", "mode_resolved", "as_of")
           .join(reach, "request_id", "left").join(marks, "series_id", "left")
           .withColumn("idx", F.row_number().over(w_idx))
           .withColumn("if_unmarked", F.when(F.col("mode_resolved") == "backfill", F.col("bf")).otherwise(F.col("lo")))
           .withColumn("if_marked", F.when(F.col("mode_resolved") == "backfill", F.col("bf")).otherwise(F.col("hi")))
           .withColumn("first", F.min(F.when(F.col("if_unmarked").isNotNull(), F.col("idx"))).over(w_all))
           .withColumn("has_mark", F.col("max_date").isNotNull() | F.coalesce(F.col("first") < F.col("idx"), F.lit(False)))
           .withColumn("raises", F.when(F.col("has_mark"), F.col("if_marked")).otherwise(F.col("if_unmarked")))
           .withColumn("mark", F.greatest(F.col("max_date"), F.max("raises").over(w_prev))))
    loaded = (rows.join(seq.select("request_id", "run_id", "requested_at", "mark"), "request_id")
              .filter(F.when(backfill, in_bf)
                      .otherwise((d <= F.col("as_of")) &
                                 F.when(F.col("mark").isNull(), d >= lo).otherwise(d > F.col("mark")))))
    best = F.max(F.struct("requested_at", "run_id", "pos", "value")).alias("b")
    return (loaded.groupBy("series_id", "observation_date").agg(best)
            .select("series_id", "observation_date", F.col("b.value").alias("value"),
                    F.col("b.requested_at").alias("ingested_at"), F.lit(source).alias("source")))


def catch_up(requests: DataFrame, payloads: DataFrame, raw: DataFrame,
             default_start=config.DEFAULT_START) -> DataFrame:
    """The raw table after replaying every run in request order."""
    return M.merge(raw, catch_up_batch(requests, P.judge(payloads), raw, default_start))
