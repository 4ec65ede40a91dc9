"""Forecast each location's temperature one hour ahead."""

import logging
import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    greatest,
    isnotnull,
    lag,
    lit,
    pmod,
    radians,
    sin,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.clock import HOUR, period_number
from obsflow.operators.reuse import materialize
from obsflow.operators.series import preceding_frame
from obsflow.weather import LOCATION_KEY

logger = logging.getLogger(__name__)

_FEATURES = ["sun_sin", "sun_cos", "usual_change", "last_change"]

# Huber loss is quadratic for errors up to this many degrees and linear beyond that.
_HUBER_DELTA = 0.5
_IRLS_ITERATIONS = 4


def build_forecast_features(gold: DataFrame) -> DataFrame:
    """Build features for hours where both the current and previous temperatures are plausible.

    Features use only information available beforehand: the sun's position, the location's mean
    temperature change at this hour on prior days, and its change in the previous hour.
    """
    hour = period_number("hour_start", HOUR)
    hour_of_day = pmod(hour, lit(24))
    lag_window = Window.partitionBy(*LOCATION_KEY).orderBy("hour_start")
    prior_days_window = preceding_frame(
        Window.partitionBy(*LOCATION_KEY, hour_of_day).orderBy("hour_start")
    )
    previous = when(
        lag(hour).over(lag_window) == hour - 1, lag("actual").over(lag_window)
    )
    solar_angle = hour_of_day * (math.tau / 24) + radians("longitude")
    features = (
        sin(solar_angle),
        cos(solar_angle),
        avg("change").over(prior_days_window),
        lag("change").over(lag_window),
    )
    return (
        gold.filter(is_plausible_temperature("avg_temperature"))
        .select("hour_start", *LOCATION_KEY, col("avg_temperature").alias("actual"))
        .withColumn("previous", previous)
        .withColumn("change", col("actual") - col("previous"))
        .withColumns(dict(zip(_FEATURES, features)))
        .filter(isnotnull("previous"))
        .fillna(0.0, _FEATURES)
    )


def backtest_errors(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of the ``model`` and the persistence baseline (``previous``)."""
    return forecasts.select(
        avg(F.abs(col("predicted") - col("actual"))).alias("model"),
        avg(F.abs(col("previous") - col("actual"))).alias("previous"),
    ).first()


def _fit_change_model(train_df: DataFrame) -> Column:
    """Fit a linear model of the hourly change, using Huber loss for robustness to faulty sensors."""
    samples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LinearRegression(
        labelCol="change", weightCol="weight", solver="normal", regParam=1e-3
    )
    predicted_change = lit(0.0)
    for _ in range(_IRLS_ITERATIONS):
        error = greatest(F.abs(col("change") - predicted_change), lit(_HUBER_DELTA))
        model = regression.fit(samples.withColumn("weight", _HUBER_DELTA / error))
        terms = (
            col(name) * float(coef) for name, coef in zip(_FEATURES, model.coefficients)
        )
        predicted_change = sum(terms, lit(model.intercept))
    return predicted_change


def backtest_forecast(gold: DataFrame, train_before: datetime) -> DataFrame:
    """Train the hourly change model on samples before ``train_before`` and forecast the rest.

    Falls back to the previous hour's temperature if there is no training data. Logs the mean
    absolute error of both the model and the persistence baseline.
    """
    samples = materialize(build_forecast_features(gold), "forecast-cases")
    is_training = col("hour_start") < train_before
    train_df = samples.filter(is_training)
    predicted_change = lit(0.0) if train_df.isEmpty() else _fit_change_model(train_df)
    forecasts = samples.filter(~is_training).select(
        "hour_start",
        *LOCATION_KEY,
        "actual",
        "previous",
        (col("previous") + predicted_change).alias("predicted"),
    )
    errors = backtest_errors(forecasts)
    logger.info(
        "Mean absolute error: model %s, previous hour %s", errors.model, errors.previous
    )
    return forecasts
