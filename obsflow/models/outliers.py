"""Compute multivariate outlier scores for observations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hypot,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.columns import is_finite
from obsflow.operators.reuse import materialize
from obsflow.weather import LOCATION_KEY, MEASUREMENTS, OBSERVATION_KEY

# Minimum spread per feature, so a stuck sensor does not make every other value an outlier.
_MIN_SPREAD = {"wind": 0.25, "humidity": 2.0, "temperature": 1.0}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Correlations are estimated from rows within this absolute z-score, then shrunk by this factor.
_MAX_INLIER_Z_SCORE = 4
_SHRINKAGE = 0.9


def _quartiles(value: Column) -> Column:
    return percentile_approx(value, [0.25, 0.5, 0.75], 1000)


def _robust_z_score(feature_col: str, quartiles_col: str) -> Column:
    """Return the feature's z-score based on its median and IQR, or 0 if the value is missing."""
    q1, median, q3 = (col(quartiles_col)[index] for index in range(3))
    spread = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREAD[feature_col]))
    return coalesce((col(feature_col) - median) / spread, lit(0.0))


def _compute_correlations(standardised_df: DataFrame) -> DataFrame:
    """Compute pairwise correlations of inlier z-scores for each weather code."""
    is_inlier = greatest(*map(F.abs, _MIN_SPREAD)) < _MAX_INLIER_Z_SCORE

    def sum_products(x_col: str, y_col: str) -> Column:
        return F.sum(when(is_inlier, col(x_col) * col(y_col)))

    def correlation(x_col: str, y_col: str) -> Column:
        scale = sqrt(sum_products(x_col, x_col) * sum_products(y_col, y_col))
        return _SHRINKAGE * coalesce(
            try_divide(sum_products(x_col, y_col), scale), lit(0.0)
        )

    agg_exprs = (
        correlation(*pair).alias("_".join(pair))
        for pair in combinations(_MIN_SPREAD, 2)
    )
    return materialize(
        standardised_df.groupBy("code").agg(*agg_exprs), "code-correlations"
    )


def _decorrelated_scores() -> tuple[Column, Column, Column]:
    """Return the Mahalanobis components: wind, humidity given wind, and temperature given both."""
    wind = col("wind")
    wind_humidity_corr = col("wind_humidity")
    wind_temp_corr = col("wind_temperature")
    conditional_std = sqrt(1 - wind_humidity_corr**2)
    humidity = (col("humidity") - wind_humidity_corr * wind) / conditional_std
    slope = (
        col("humidity_temperature") - wind_humidity_corr * wind_temp_corr
    ) / conditional_std
    residual = col("temperature") - wind_temp_corr * wind - slope * humidity
    return wind, humidity, residual / sqrt(1 - wind_temp_corr**2 - slope**2)


def unusual_observation_scores(
    observations: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return each observation with its outlier ``score``, ``main_factor`` and ``unusual`` flag.

    The model estimates each weather code's frequency and its joint distribution of temperature,
    humidity and wind. The score combines the Mahalanobis distance from that distribution with the
    code's rarity, expressed as the z-score of an equally unlikely normal value. Temperature uses
    the larger of its per-location and per-code deviations. Centre and spread are estimated from
    quartiles, which are robust to the outliers being detected.

    A NaN or infinite measurement does not contribute to the score. Instead, it is reported as
    ``main_factor`` and sets both ``not_finite`` and ``unusual``.
    """
    observations = materialize(
        observations.select(*OBSERVATION_KEY, *MEASUREMENTS), "observations"
    )
    features = {
        # The square root makes wind speeds roughly symmetric around their median.
        "wind": when(is_finite("wind_speed_10m"), sqrt("wind_speed_10m")),
        "humidity": col("relative_humidity_2m"),
        "temperature": when(is_finite("temperature_2m"), col("temperature_2m")),
    }
    features_df = observations.withColumns({"code": struct("weather_code"), **features})
    valid_features = {
        **features,
        "temperature": when(
            is_plausible_temperature("temperature"), col("temperature")
        ),
    }
    location_stats = features_df.groupBy(*LOCATION_KEY).agg(
        _quartiles(valid_features["temperature"]).alias("local")
    )
    code_stats = features_df.groupBy("code").agg(
        *(
            _quartiles(value).alias(f"usual_{name}")
            for name, value in valid_features.items()
        ),
        count("*").alias("code_count"),
    )
    code_stats = materialize(code_stats, "code-profiles")
    enriched_df = features_df.join(code_stats, "code")
    z_scores = {name: _robust_z_score(name, f"usual_{name}") for name in features}

    wind, humidity, temperature = _decorrelated_scores()
    max_code_count = code_stats.select(F.max("code_count")).scalar()
    deviations = {
        "temperature": greatest(F.abs(temperature), F.abs("local")),
        "humidity": F.abs(humidity),
        "wind": F.abs(wind),
        "code": sqrt(2 * log(max_code_count / col("code_count"))),
    }
    score = hypot(hypot("temperature", "humidity"), hypot("wind", "code"))
    max_deviation = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in deviations
        )
    )
    non_finite_feature = when(~is_finite("temperature_2m"), "temperature")
    non_finite_feature = non_finite_feature.when(~is_finite("wind_speed_10m"), "wind")
    return (
        enriched_df.join(
            materialize(location_stats, "location-profiles"), list(LOCATION_KEY)
        )
        .join(_compute_correlations(enriched_df.withColumns(z_scores)), "code")
        .withColumns({**z_scores, "local": _robust_z_score("temperature", "local")})
        .withColumns(deviations)
        .select(
            *observations.columns,
            score.alias("score"),
            coalesce(non_finite_feature, max_deviation["name"]).alias("main_factor"),
            non_finite_feature.isNotNull().alias("not_finite"),
            (non_finite_feature.isNotNull() | (score > threshold)).alias("unusual"),
        )
    )
