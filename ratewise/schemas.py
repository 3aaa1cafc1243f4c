"""Fixed schemas of every table the package reads or writes.

Schemas are declared, never inferred, so a drifted file fails loudly instead
of silently changing types.
"""

from pyspark.sql import types as T

RAW = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

RAW_BY_YEAR = T.StructType(RAW.fields + [T.StructField("obs_year", T.IntegerType())])

SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("base_ccy", T.StringType()),
    T.StructField("quote_ccy", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("added_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("as_of", T.DateType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STAGE_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

API_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DAILY_RATES = T.StructType([
    T.StructField("observation_date", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

FEATURES = T.StructType(DAILY_RATES.fields + [
    T.StructField("daily_change", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("ma_7", T.DoubleType()),
    T.StructField("rolling_std_14", T.DoubleType()),
])

TABLES = {
    "rate_observations": RAW,
    "rate_series": SERIES,
    "load_requests": REQUESTS,
    "rate_payloads": PAYLOADS,
    "stage_batches": STAGE_BATCHES,
    "api_answers": API_ANSWERS,
}
