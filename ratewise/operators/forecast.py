"""Forecasts of a series' rolling volatility, one frame ahead.

Volatility returns to its usual size after calm and wild spells.  A linear
regression learns how fast: it explains the change of log volatility over the
next frame by how far it now lies from its averages over longer spans.  All
inputs are ratios, so series of any size share one model.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise import config
from ratewise.operators import features as feat

#: Rows over which usual volatility is averaged.
SPANS = (28, 60, 250)


def with_inputs(mart: DataFrame, rows: int = config.STD_ROWS) -> DataFrame:
    """Mart rows whose volatility can be forecast, with the model's inputs, ``actual`` and its date.

    Rows count whose frame holds only finite values, not all equal.  ``actual``
    is the volatility ``rows`` rows later, NULL where there are fewer.
    """
    order = feat.series_window()
    frame = order.rowsBetween(-(rows - 1), 0)
    finite = F.abs("value") < F.lit(float("inf"))  # false for NaN, which is greater
    usable = F.min(finite).over(frame) & (F.min("value").over(frame) < F.max("value").over(frame)) & (F.col("rolling_std_14") > 0)
    ahead = F.lead(F.struct("observation_date", "rolling_std_14"), rows).over(order)
    current = (mart.withColumn("usable", usable).withColumn("ahead", ahead)
               .withColumn("log_current", F.when(F.col("usable"), F.ln("rolling_std_14"))))
    usual = {f"from_usual_{n}": F.avg("log_current").over(order.rowsBetween(-(n - 1), 0)) - F.col("log_current") for n in SPANS}
    return (current.withColumns(usual).filter("usable")
            .select("series_id", "observation_date", F.col("rolling_std_14").alias("current"), "log_current", *usual,
                    F.col("ahead.rolling_std_14").alias("actual"), F.col("ahead.observation_date").alias("actual_date")))


def is_measured(column: str = "actual"):
    return (F.col(column) > 0) & (F.col(column) < F.lit(float("inf")))


def train(inputs: DataFrame, cut: datetime.date) -> PipelineModel:
    """A model from rows whose own date and whose actual's date lie before ``cut``."""
    past = inputs.filter((F.col("actual_date") < F.lit(cut)) & is_measured()).withColumn("change", F.ln("actual") - F.col("log_current"))
    return Pipeline(stages=[VectorAssembler(inputCols=[f"from_usual_{n}" for n in SPANS], outputCol="inputs"),
                            LinearRegression(featuresCol="inputs", labelCol="change", predictionCol="expected_change",
                                             solver="normal", regParam=1e-6)]).fit(past)


def forecast(inputs: DataFrame, model: PipelineModel, cut: datetime.date) -> DataFrame:
    """series_id, observation_date, current, forecast and actual of the rows from ``cut`` on."""
    return (model.transform(inputs.filter(F.col("observation_date") >= F.lit(cut)))
            .select("series_id", "observation_date", "current", F.exp(F.col("log_current") + F.col("expected_change")).alias("forecast"),
                    "actual"))


def errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute log error of the forecasts, and of taking volatility to stay as it is."""
    off = lambda column: F.avg(F.abs(F.ln(F.col(column) / F.col("actual"))))
    return forecasts.filter(is_measured()).agg(F.count("*").alias("n_rows"), off("forecast").alias("forecast_error"),
                                               off("current").alias("unchanged_error"))
