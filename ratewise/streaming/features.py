"""Keep the feature mart current while raw rows arrive in any order.

History and mart lie in folders by bucket of series and observation year.  A
changed day alters the features of its own row and of the rows whose frames
reach back to it.  So each micro-batch reads, of each series it touches, the
years from one frame before the earliest changed day to one frame after the
latest, and replaces only the mart folders in which rows may change: a load of
one day leaves earlier years alone.  Rows counted per series and year tell how
many years a frame takes, however sparse the series.

Late and old dates are handled exactly: the mart after the whole stream equals a
full rebuild.  Every write replaces whole folders with what the history says, so a
retried micro-batch writes the same rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise import config, schemas
from ratewise.operators import features as feat
from ratewise.operators import staging
from ratewise.sinks import raw_table
from ratewise.sources.stream import read_stream
from ratewise.streaming import runner

PLACE = ["bucket", "obs_year"]
PLACE_FIELDS = [T.StructField(c, T.IntegerType()) for c in PLACE]
MART_SCHEMA = T.StructType(schemas.FEATURES.fields + PLACE_FIELDS)
HISTORY_SCHEMA = "series_id string, observation_date date, value double, ingested_at timestamp, bucket int, obs_year int, epoch long"
COUNTS_SCHEMA = "series_id string, n long, bucket int, obs_year int"
#: Rows before a day that its frames reach, and so also the rows after it that it alters.
REACH = max(config.MA_ROWS, config.STD_ROWS, 2) - 1


def with_place(df: DataFrame, n_buckets: int) -> DataFrame:
    return (df.withColumn("bucket", F.pmod(F.xxhash64("series_id"), F.lit(n_buckets)).cast("int"))
            .withColumn("obs_year", F.year("observation_date")))


def replace_folders(df: DataFrame, path: str, *more: str) -> None:
    """Write ``df`` by bucket and year, replacing the folders that it has rows for."""
    (df.repartition(*PLACE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PLACE, *more).parquet(path))


def altered_spans(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """For each series in ``rows``: ``first`` changed day, and the years to read (``from_year``) and to renew (``to_year``).

    ``counts`` holds the rows of each series and year before or after this change.
    """
    touched = rows.groupBy("series_id", "bucket").agg(F.min("observation_date").alias("first"), F.max("observation_date").alias("last"))
    years = touched.join(counts.select("series_id", "obs_year", "n"), "series_id")
    nearer = Window.partitionBy("series_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n").over(nearer.orderBy("away")), F.lit(0)) < REACH
    reached = lambda away: years.withColumn("away", away).filter("away > 0").withColumn("within", within).filter("within").groupBy("series_id")
    before = reached(F.year("first") - F.col("obs_year")).agg(F.min("obs_year").alias("from_year"))
    after = reached(F.col("obs_year") - F.year("last")).agg(F.max("obs_year").alias("to_year"))
    return (touched.join(before, "series_id", "left").join(after, "series_id", "left")
            .select("series_id", "bucket", "first", F.coalesce("from_year", F.year("first")).alias("from_year"),
                    F.coalesce("to_year", F.year("last")).alias("to_year")))


def in_folders(folders: dict[int, list[int]]) -> Column:
    """Whether a row lies in the folders given as years by bucket; prunes the scan."""
    return reduce(Column.__or__, [(F.col("bucket") == b) & F.col("obs_year").isin(years) for b, years in folders.items()])


def stored(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if raw_table.exists(spark, path) else spark.createDataFrame([], schema)


def renew(spark: SparkSession, state_dir: str, rows: DataFrame, epoch: int) -> None:
    """Add ``rows`` (complete raw rows with their place) to the history and renew the mart rows that they alter."""
    history, mart, counts = (f"{state_dir}/{name}" for name in ("history", "features", "counts"))
    replace_folders(rows.withColumn("epoch", F.lit(epoch).cast("long")), history, "epoch")
    spans = altered_spans(rows, stored(spark, counts, COUNTS_SCHEMA)).persist()
    try:
        by_bucket = lambda start: {r.bucket: r.years for r in spans.select("bucket", F.explode(F.sequence(start, "to_year")).alias("year"))
                                   .groupBy("bucket").agg(F.collect_set("year").alias("years")).collect()}
        known = (spark.read.schema(HISTORY_SCHEMA).parquet(history).filter(in_folders(by_bucket(F.col("from_year"))))
                 .filter(F.col("epoch") <= epoch).join(spans.drop("bucket"), "series_id")
                 .filter("obs_year BETWEEN from_year AND to_year"))
        renewed = (feat.features(staging.latest_per_key(known.select("series_id", "observation_date", "value", "ingested_at")))
                   .withColumn("obs_year", F.year("observation_date")).join(spans, "series_id").filter("observation_date >= first")
                   .select(MART_SCHEMA.fieldNames()))
        folders = in_folders(by_bucket(F.year("first")))
        kept = (stored(spark, mart, MART_SCHEMA).filter(folders).join(spans.drop("bucket"), "series_id", "left")
                .filter("first IS NULL OR observation_date < first OR obs_year > to_year").select(MART_SCHEMA.fieldNames()))
        replace_folders(kept.unionByName(renewed), mart)
        replace_folders(stored(spark, mart, MART_SCHEMA).filter(folders).groupBy("series_id", *PLACE).agg(F.count("*").alias("n")), counts)
    finally:
        spans.unpersist()


def features_stream(spark: SparkSession, source_path: str, state_dir: str, checkpoint: str,
                    n_buckets: int = 4, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``<state_dir>/features`` current; choose ``n_buckets`` so that a bucket's year fills a file or a few."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        rows = with_place(staging.staging(batch).select("series_id", "observation_date", "value", "ingested_at"), n_buckets).persist()
        try:
            if not rows.isEmpty():
                renew(spark, state_dir, rows, epoch)
        finally:
            rows.unpersist()

    stream = read_stream(spark, source_path, schemas.RAW, max_files_per_trigger)
    return runner.run(stream, on_batch, checkpoint, available_now)


def read_features(spark: SparkSession, state_dir: str) -> DataFrame:
    return stored(spark, f"{state_dir}/features", MART_SCHEMA).select(*schemas.FEATURES.fieldNames())
