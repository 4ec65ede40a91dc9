"""Classifiers that predict weather conditions from individual observations.

Identical samples are aggregated into weighted rows before fitting. Physically implausible
measurements are treated as missing.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, isnotnull, lit, when

from obsflow.functions.clock import HOUR, shift
from obsflow.operators.reuse import materialize
from obsflow.weather import (
    LOCATION_KEY,
    OBSERVATION_KEY,
    PLAUSIBLE_CELSIUS,
    PLAUSIBLE_WIND_KMH,
    WET_CODES,
)

_MEASUREMENTS = {
    "temperature": ("temperature_2m", PLAUSIBLE_CELSIUS),
    "humidity": ("relative_humidity_2m", (0, 100)),
    "wind": ("wind_speed_10m", PLAUSIBLE_WIND_KMH),
}


def _measurement_features(*names: str) -> dict[str, Column]:
    """Build two features per measurement: its zero-imputed value and a missing-value indicator."""
    features = {}
    for name in names:
        column, valid_range = _MEASUREMENTS[name]
        is_valid = col(column).between(*valid_range)
        features[name] = when(is_valid, col(column)).otherwise(0.0)
        features[f"lacks_{name}"] = when(is_valid, 0.0).otherwise(1.0)
    return features


def _build_weighted_samples(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Return each distinct combination of features and ``label`` with its ``count``."""
    columns = (value.alias(name) for name, value in features.items())
    return materialize(
        df.groupBy(*columns, label.alias("label")).count(), "training-cases"
    )


def _assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _rain_features() -> dict[str, Column]:
    code = col("weather_code")
    indicators = {
        "is_wet": code >= WET_CODES[0],
        "is_beyond_drizzle": code > 60,
        "is_overcast": code == 3,
        "is_uncoded": code.isNull(),
    }
    return {
        **_measurement_features("humidity", "wind"),
        **{
            name: when(condition, 1.0).otherwise(0.0)
            for name, condition in indicators.items()
        },
    }


def _fit_rain_probability(train_df: DataFrame) -> Column:
    features = _rain_features()
    samples = _build_weighted_samples(
        train_df, features, col("wet_later").cast("double")
    )
    label_counts = dict(samples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = regression.fit(_assemble_features(samples, features))
    terms = (
        value * float(coef)
        for value, coef in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def rain_next_hour(observations: DataFrame, train_before: datetime) -> DataFrame:
    """Predict next-hour precipitation probability for observations at or after ``train_before``.

    Only observations with a known next-hour label are used. The logistic regression is trained
    on labels observed before ``train_before``, and its features use no future data.
    """
    labels = observations.filter(isnotnull("weather_code")).select(
        *LOCATION_KEY,
        shift("weather_time", -HOUR).alias("weather_time"),
        (col("weather_code") >= WET_CODES[0]).alias("wet_later"),
    )
    samples = observations.join(labels, list(OBSERVATION_KEY))
    probability = _fit_rain_probability(
        samples.filter(shift("weather_time", HOUR) < train_before)
    )
    return samples.filter(col("weather_time") >= train_before).select(
        *OBSERVATION_KEY, "wet_later", probability.alias("probability")
    )


def _with_predicted_code(history: DataFrame, observations: DataFrame) -> DataFrame:
    features = _measurement_features(*_MEASUREMENTS)
    code = col("weather_code")
    samples = _build_weighted_samples(history.filter(code.isNotNull()), features, code)
    if samples.isEmpty():
        return observations.withColumn("predicted_code", lit(None))
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(samples)
    tree = DecisionTreeClassifier(
        labelCol="class",
        weightCol="count",
        maxDepth=6,
        maxBins=64,
        minWeightFractionPerNode=0.002,
        probabilityCol="",
        rawPredictionCol="",
        seed=0,
    ).fit(_assemble_features(indexer.transform(samples), features))
    predictions = tree.transform(
        _assemble_features(observations.withColumns(features), features)
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
    )
    return decoder.transform(predictions)


def impute_weather_code(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Predict each observation's weather code from its other measurements and impute nulls.

    The decision tree is trained only on rows of ``history`` that have a weather code.
    """
    predicted = col("predicted_code").cast("int")
    return _with_predicted_code(history, observations).select(
        *OBSERVATION_KEY,
        "weather_code",
        predicted.alias("predicted_code"),
        coalesce("weather_code", predicted).alias("filled_code"),
    )
