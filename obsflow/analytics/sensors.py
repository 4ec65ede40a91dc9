"""Detect sensor anomalies in values that pass silver's validation rules."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    first,
    isnan,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.clock import HOUR
from obsflow.functions.columns import is_finite, let
from obsflow.operators.reuse import (
    PersistFn,
    holding,
    materialize,
    with_column_no_pushdown,
)
from obsflow.operators.series import CHUNK_SPAN, collapse_runs, with_lag_and_lead
from obsflow.operators.skew import split_hot_keys
from obsflow.weather import LOCATION_KEY, OBSERVATION_KEY

# A location with at most this many distinct temperatures is clipped as an array in a single row.
MAX_VALUES_IN_ROW = 4096

_BASELINE_COLUMNS = (
    "kept_count",
    "mean_temperature",
    "sd_temperature",
    "min_temperature",
    "max_temperature",
)


def temperature_spikes(
    observations: DataFrame,
    threshold: float = 8,
    max_gap: timedelta = HOUR,
    span: timedelta = CHUNK_SPAN,
) -> DataFrame:
    """Return out-of-range temperatures and spikes, with reason ``range`` or ``spike``.

    A spike is more than ``threshold`` above both neighbouring readings, or below both.
    """
    temperatures = observations.select(*OBSERVATION_KEY, "temperature_2m")
    is_plausible = is_plausible_temperature("temperature_2m")
    deltas = [
        F.round(col("temperature_2m") - col(name), 6) for name in ("previous", "next")
    ]
    is_spike = ((deltas[0] > threshold) & (deltas[1] > threshold)) | (
        (deltas[0] < -threshold) & (deltas[1] < -threshold)
    )
    series = with_lag_and_lead(
        temperatures.filter(is_plausible),
        "temperature_2m",
        LOCATION_KEY,
        "weather_time",
        max_gap,
        span,
    )
    spikes = series.filter(is_spike).select(
        *temperatures.columns,
        lit("spike").alias("reason"),
        col("previous").alias("previous_temperature"),
        col("next").alias("next_temperature"),
    )
    # Parquet min/max statistics exclude NaN, so a pushed-down range filter could skip those rows.
    out_of_range = temperatures.filter(isnan("temperature_2m") | ~is_plausible)
    return spikes.unionByName(
        out_of_range.withColumn("reason", lit("range")), allowMissingColumns=True
    )


def stuck_sensor_runs(
    observations: DataFrame,
    min_duration: timedelta = 2 * HOUR,
    max_gap: timedelta = HOUR,
    span: timedelta = CHUNK_SPAN,
) -> DataFrame:
    """Return runs of at least ``min_duration`` with constant temperature, humidity and wind."""
    value_cols = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
    counted = observations.withColumn("observation_count", lit(1))
    aggs = {"observation_count": F.sum}
    runs = collapse_runs(
        counted,
        LOCATION_KEY,
        "weather_time",
        value_cols,
        max_gap,
        aggs,
        span,
        min_duration,
    )
    return runs.select(
        *LOCATION_KEY, "start_time", "end_time", *value_cols, "observation_count"
    )


def _is_within_sigmas(
    value: Column, mean: Column, stddev: Column, sigmas: float
) -> Column:
    return F.abs(value - mean) <= sigmas * stddev + 1e-9


def _baseline_stats(bins: Column) -> Column:
    """Compute baseline statistics from a sorted array of ``(value, count)`` histogram bins."""

    def weighted_sum(term) -> Column:
        return aggregate(
            bins, lit(0.0), lambda acc, bin_: acc + bin_["count"] * term(bin_)
        )

    def build_stats(count: Column, mean: Column) -> Column:
        stddev = sqrt(weighted_sum(lambda bin_: F.pow(bin_["value"] - mean, 2)) / count)
        min_max = (element_at(bins, index)["value"] for index in (1, -1))
        stats = (count.cast("bigint"), mean, stddev, *min_max)
        return struct(
            *(stat.alias(name) for stat, name in zip(stats, _BASELINE_COLUMNS))
        )

    return let(
        weighted_sum(lambda bin_: 1),
        lambda count: let(
            weighted_sum(lambda bin_: bin_["value"]) / count,
            lambda mean: build_stats(count, mean),
        ),
    )


def _sigma_clip_arrays(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip each low-cardinality location as an array, without rescanning the data."""

    def build_state(bins: Column, converged: Column) -> Column:
        return struct(bins.alias("bins"), converged.alias("settled"))

    def drop_outliers(bins: Column, baseline: Column) -> Column:
        mean = baseline["mean_temperature"]
        stddev = baseline["sd_temperature"]
        return F.filter(
            bins, lambda bin_: _is_within_sigmas(bin_["value"], mean, stddev, sigmas)
        )

    def clip_once(state: Column, _bin: Column) -> Column:
        bins = state["bins"]
        inliers = let(
            _baseline_stats(bins), lambda baseline: drop_outliers(bins, baseline)
        )
        next_state = let(
            inliers,
            lambda remaining: build_state(remaining, size(remaining) == size(bins)),
        )
        return when(state["settled"], state).otherwise(next_state)

    # Every iteration but the last drops a bin, so one iteration per bin guarantees convergence.
    baseline = aggregate(
        "bins",
        build_state(col("bins"), lit(False)),
        clip_once,
        lambda state: _baseline_stats(state["bins"]),
    )
    locations = histogram.groupBy(*LOCATION_KEY).agg(
        sort_array(collect_list(struct("value", "count"))).alias("bins"),
        F.sum("count").alias("finite_count"),
    )
    return with_column_no_pushdown(locations, "baseline", baseline).select(
        *LOCATION_KEY, "finite_count", "baseline.*"
    )


def _sigma_clip_distributed(
    histogram: DataFrame, sigmas: float, persist: PersistFn
) -> DataFrame:
    """Sigma-clip locations of any cardinality, with one distributed aggregation per iteration.

    A location's retained values always form an interval, so its latest baseline is the only
    state needed between iterations.
    """
    histogram = persist(histogram)
    value, count = col("value"), col("count")
    mean = col("mean_temperature")
    stddev = col("sd_temperature")
    min_value = col("min_temperature")
    max_value = col("max_temperature")

    def compute_baselines(bins: DataFrame, finite_count: Column) -> DataFrame:
        means = bins.groupBy(*LOCATION_KEY).agg(
            (F.sum(value * count) / F.sum(count)).alias("centre")
        )
        variance = F.sum(count * F.pow(value - col("centre"), 2)) / F.sum(count)
        stats = (
            F.sum(count),
            first("centre"),
            sqrt(variance),
            F.min(value),
            F.max(value),
        )
        baselines = (
            bins.join(means, list(LOCATION_KEY))
            .groupBy(*LOCATION_KEY)
            .agg(
                finite_count.alias("finite_count"),
                *(stat.alias(name) for stat, name in zip(stats, _BASELINE_COLUMNS)),
            )
        )
        return persist(baselines)

    has_converged = _is_within_sigmas(min_value, mean, stddev, sigmas)
    has_converged &= _is_within_sigmas(max_value, mean, stddev, sigmas)
    is_inlier = value.between(min_value, max_value) & _is_within_sigmas(
        value, mean, stddev, sigmas
    )
    iterations = [compute_baselines(histogram, F.sum(count))]
    while not (unconverged := iterations[-1].filter(~has_converged)).isEmpty():
        inliers = histogram.join(unconverged, list(LOCATION_KEY)).filter(is_inlier)
        iterations.append(compute_baselines(inliers, first("finite_count")))
    return reduce(lambda acc, df: acc.union(df), iterations).filter(has_converged)


def clipped_temperature_baseline(
    observations: DataFrame,
    sigmas: float = 3,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Compute each location's temperature baseline by iterative sigma clipping.

    Values more than ``sigmas`` standard deviations from the mean are dropped and the
    statistics recomputed until no outliers remain.
    """
    if sigmas < 1:
        raise ValueError("Clipping at less than one deviation can discard every value")
    finite = observations.filter(is_finite("temperature_2m"))
    histogram = finite.groupBy(
        *LOCATION_KEY, col("temperature_2m").alias("value")
    ).count()
    low_cardinality, high_cardinality = split_hot_keys(
        histogram, LOCATION_KEY, max_values_in_row
    )
    baselines = _sigma_clip_arrays(low_cardinality, sigmas)
    if high_cardinality is not None:
        with holding(high_cardinality.sparkSession, "clipping") as persist:
            clipped = materialize(
                _sigma_clip_distributed(high_cardinality, sigmas, persist), "baselines"
            )
        baselines = baselines.unionByName(clipped)
    discarded_count = col("finite_count") - col("kept_count")
    return baselines.select(
        *LOCATION_KEY,
        "kept_count",
        discarded_count.alias("discarded_count"),
        *_BASELINE_COLUMNS[1:],
    )
