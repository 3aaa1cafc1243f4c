"""Jobs that put the rates to use: converting amounts, comparing series, backtests and forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise import config
from ratewise.jobs import history, models
from ratewise.operators import conversion, correlation, first_known, forecast, staging
from ratewise.session import new_run_dir
from ratewise.sinks.catalog import publish_table
from ratewise.sources.tables import read_observations, read_table, table_path

FIRST_KNOWN_TABLE = "analytics.features_as_first_known"
FORECASTS_TABLE = "analytics.volatility_forecasts"
FORECAST_ERRORS_TABLE = "analytics.volatility_forecast_errors"
#: Orders are dated this many days before the rates of their time.
ORDER_DATE_SHIFT = 9131


def booked_orders(spark: SparkSession, tables_dir: str, currency: str) -> DataFrame:
    """Orders with their date, currency and the series that converts it into ``currency``.

    Orders do not name a currency.  Each customer is given one: the currencies
    quoted in ``currency`` are numbered, and customers dealt to them by id.  The
    numbering takes one task; it covers currencies, not orders.
    """
    quoted = read_table(spark, tables_dir, "rate_series").filter(F.col("quote_ccy") == currency)
    numbered = quoted.select("series_id", F.col("base_ccy").alias("currency"),
                             (F.row_number().over(Window.orderBy("series_id")) - 1).cast("long").alias("number"))
    n = quoted.count()
    number = F.pmod(F.col("o_custkey").cast("long"), F.lit(n)) if n else F.lit(None).cast("long")
    return (spark.read.parquet(table_path(tables_dir, "orders"))
            .select("o_orderkey", F.date_add(F.col("o_orderdate").cast("date"), ORDER_DATE_SHIFT).alias("order_date"),
                    F.col("o_totalprice").cast("double").alias("o_totalprice"), number.alias("number"))
            .join(numbered, "number", "left"))


def convert_order_amounts(spark: SparkSession, tables_dir: str, currency: str = config.REPORTING_CURRENCY) -> DataFrame:
    """Every order's amount in one reporting currency, at the last rate on or before the order date."""
    quoted = read_table(spark, tables_dir, "rate_series").filter(F.col("quote_ccy") == currency).select("series_id")
    latest = staging.latest_per_key(staging.staging(read_observations(spark, tables_dir).join(quoted, "series_id", "left_semi")))
    converted = conversion.convert(booked_orders(spark, tables_dir, currency), conversion.daily_quotes(latest), "o_totalprice", "order_date")
    return converted.select("o_orderkey", "order_date", "currency", "rate_date", "rate", "amount")


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily returns of every two catalog series over their common days."""
    catalog = read_table(spark, tables_dir, "rate_series").select("series_id")
    returns = (models.pct_change(spark, tables_dir).join(catalog, "series_id", "left_semi")
               .filter(F.abs("pct_change") < F.lit(float("inf"))))  # false for NULL and NaN
    return correlation.return_correlations(returns, catalog.count())


def features_as_first_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the feature mart as it stood when each day was first loaded."""
    run = new_run_dir(spark, "first-known")
    return publish_table(first_known.features_as_first_known(history.value_history(spark, tables_dir, run)),
                         FIRST_KNOWN_TABLE, f"{run}/features_as_first_known", run)


def forecast_volatility(spark: SparkSession, tables_dir: str, cut: datetime.date | str = config.FORECAST_CUT) -> DataFrame:
    """Train on the days before ``cut`` and forecast each series' volatility 14 rows ahead from then on.

    The model is kept in the run's folder.  Its mean error, beside that of taking volatility to
    stay as it is, is published as ``analytics.volatility_forecast_errors``.
    """
    cut = datetime.date.fromisoformat(str(cut))
    run = new_run_dir(spark, "forecast")
    forecast.with_inputs(models.features(spark, tables_dir)).write.parquet(f"{run}/inputs")
    inputs = spark.read.parquet(f"{run}/inputs")
    model = forecast.train(inputs, cut)
    model.save(f"{run}/model")
    out = publish_table(forecast.forecast(inputs, model, cut), FORECASTS_TABLE, f"{run}/forecasts", run)
    publish_table(forecast.errors(out), FORECAST_ERRORS_TABLE, f"{run}/errors", run)
    return out
