"""Cluster locations by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit, stddev_pop

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.columns import is_finite
from obsflow.operators.reuse import materialize
from obsflow.weather import LOCATION_KEY

_MEANS = {
    "mean_temperature": "avg_temperature",
    "mean_humidity": "avg_humidity",
    "mean_wind": "avg_wind_speed",
}
_SEEDS = range(20)


def _standardise_features(climates: DataFrame) -> Column:
    """Return the climate means as an array of z-scores, using zero for constant features."""
    moments = climates.select(*(array(avg(name), stddev_pop(name)) for name in _MEANS))
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(_MEANS, moments.first())
        )
    )


def _fit_k_means(features_df: DataFrame, n_clusters: int) -> DataFrame:
    """Fit k-means and add ``cluster_id``, retrying with a new seed if any cluster is empty."""
    for seed in _SEEDS:
        k_means = KMeans(
            k=n_clusters, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster_id"
        )
        model = k_means.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features_df)
    raise RuntimeError(f"K-means found no {n_clusters} non-empty clusters")


def climate_clusters(gold: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return each location's mean temperature, humidity and wind speed with its k-means cluster.

    If there are at most ``n_clusters`` distinct feature vectors, each gets its own cluster.
    """
    valid_df = gold.filter(
        is_plausible_temperature("avg_temperature")
        & is_finite("avg_humidity")
        & is_finite("avg_wind_speed")
    )
    means = (avg(hourly_col).alias(name) for name, hourly_col in _MEANS.items())
    climates = materialize(valid_df.groupBy(*LOCATION_KEY).agg(*means), "climates")
    features = _standardise_features(climates)
    distinct_points = [
        row[0] for row in climates.select(features).distinct().take(n_clusters + 1)
    ]
    if len(distinct_points) > n_clusters:
        clustered = _fit_k_means(
            climates.withColumn("features", array_to_vector(features)), n_clusters
        )
    else:
        position = array_position(
            lit(sorted(distinct_points)).cast("array<array<double>>"), features
        )
        clustered = climates.withColumn("cluster_id", (position - 1).cast("int"))
    return clustered.select(*climates.columns, "cluster_id")
