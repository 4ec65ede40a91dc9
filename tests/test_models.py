"""Model tests: holdout accuracy, target leakage and degenerate input."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from obsflow.functions.clock import HOUR
from obsflow.models import clusters, conditions, fits, forecast, outliers
from obsflow.queries import models
from obsflow.queries.datasets import load
from tests.building import (
    INFINITY,
    NAN,
    after_noon,
    gold,
    make_gold_row,
    reading,
    readings,
    collect_rows,
    collect_values,
)
from tests.comparing import assert_same_rows

CLIMATE_COLUMNS = ["mean_temperature", "mean_humidity", "mean_wind"]


def test_forecast_beats_persistence_baseline(spark, medium_dataset, log):
    forecasts = models.forecast_next_hour_temperature(spark, medium_dataset).toPandas()
    model_mae = abs(forecasts.predicted - forecasts.actual).mean()
    baseline_mae = abs(forecasts.previous - forecasts.actual).mean()
    assert model_mae <= 0.9 * baseline_mae
    assert f"model {str(model_mae)[:6]}" in log.text


def test_forecast_has_no_leakage_from_target_or_future_hours(spark, awkward_dataset):
    history_df, cutoff = (
        load(spark, awkward_dataset, "gold_stored"),
        models.FORECAST_SPLIT + 12 * HOUR,
    )
    shifted = col("avg_temperature") - (col("hour_start") >= cutoff).cast("int") * 3
    history_df = history_df.where("avg_temperature BETWEEN 0 AND 50")
    original_df, perturbed_df = (
        forecast.backtest_forecast(df, models.FORECAST_SPLIT).where(
            col("hour_start") <= cutoff
        )
        for df in (history_df, history_df.withColumn("avg_temperature", shifted))
    )
    assert_same_rows(original_df.drop("actual"), perturbed_df)
    assert all(map(math.isfinite, collect_values(original_df, "predicted")))


def test_forecast_falls_back_to_previous_hour_without_training_data(spark):
    temperatures = {0: 10.0, 1: 12.0, 2: NAN, 3: 15.0, 4: 16.0, 6: 17.0}
    rows = (
        make_gold_row(hour_start=after_noon(hours=h), avg_temperature=t)
        for h, t in temperatures.items()
    )
    forecasts_df = forecast.backtest_forecast(
        gold(spark, *rows), train_before=after_noon(hours=0)
    )
    assert collect_values(forecasts_df, "predicted") == [10.0, 15.0]


def test_rain_probability_beats_base_rate(spark, medium_dataset):
    predictions = models.rain_next_hour(spark, medium_dataset).toPandas()
    # The best constant for the held-out rows is at least as good as any learned in training.
    baseline_brier_score = predictions.wet_later.astype(float).var(ddof=0)
    assert (
        (predictions.probability - predictions.wet_later) ** 2
    ).mean() <= 0.8 * baseline_brier_score


def test_rain_probability_is_valid_for_edge_case_values(spark, awkward_dataset):
    probabilities = collect_values(
        models.rain_next_hour(spark, awkward_dataset), "probability"
    )
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_rain_probability_is_low_when_training_data_has_no_rain(spark):
    readings_df = readings(
        spark, *(reading(h, weather_time=after_noon(hours=h)) for h in range(12))
    )
    probabilities = collect_values(
        conditions.rain_next_hour(readings_df, after_noon(hours=9)), "probability"
    )
    assert probabilities == [0.1, 0.1]


def test_code_imputation_beats_majority_class_baseline(spark, medium_dataset):
    history_df = load(spark, medium_dataset, "silver_stored").dropna(
        subset="weather_code"
    )
    ((majority_code, _),) = Counter(
        collect_values(history_df, "weather_code")
    ).most_common(1)
    scored = models.impute_weather_code(spark, medium_dataset).toPandas()
    labelled = scored.dropna(subset="weather_code")
    accuracy = (labelled.predicted_code == labelled.weather_code).mean()
    assert accuracy >= (labelled.weather_code == majority_code).mean() + 0.05
    assert (
        scored.filled_code == scored.weather_code.fillna(scored.predicted_code)
    ).all()


@pytest.mark.parametrize("codes, predicted", [([None], None), ([61], 61)])
def test_codes_are_predicted_only_from_history(spark, codes, predicted):
    history_df = readings(spark, *(reading(0, weather_code=code) for code in codes))
    non_finite_df = readings(
        spark, reading(1, weather_code=3, temperature_2m=NAN, wind_speed_10m=INFINITY)
    )
    (row,) = collect_rows(conditions.impute_weather_code(history_df, non_finite_df))
    assert (row["predicted_code"], row["filled_code"]) == (predicted, 3)


def test_locations_are_assigned_to_nearest_climate_centroid(spark, medium_dataset):
    locations = models.climate_clusters(spark, medium_dataset).toPandas()
    points = (
        locations[CLIMATE_COLUMNS] - locations[CLIMATE_COLUMNS].mean()
    ) / locations[CLIMATE_COLUMNS].std(ddof=0)
    centroids = points.groupby(locations.cluster_id).mean()
    assert list(centroids.index) == list(range(5))
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == locations.cluster_id).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points.to_numpy() ** 2).sum()


def test_fewer_than_k_distinct_climates_get_one_cluster_each(spark):
    temperatures = [5.0, 5.0, 25.0, -999.0, NAN, None]
    rows = (
        make_gold_row(latitude=float(index), avg_temperature=t)
        for index, t in enumerate(temperatures)
    )
    clustered_df = clusters.climate_clusters(gold(spark, *rows))
    assert collect_values(clustered_df, "cluster_id", "latitude") == [0, 0, 1]


def test_diurnal_cycle_fit_matches_numpy_least_squares(spark):
    rng = Random(1)
    minutes = rng.sample(range(3 * 1440), 80)
    temperatures = [rng.gauss(15, 5) for _ in minutes]
    rows = [
        reading(0, weather_time=after_noon(minutes=minute), temperature_2m=temperature)
        for minute, temperature in zip(minutes, temperatures)
    ]
    rows += [reading(0, temperature_2m=NAN), reading(0, latitude=1.0)]
    (fit,) = collect_rows(fits.diurnal_cycle_fit(readings(spark, *rows)))

    angles = (np.array(minutes) + 11 * 60) * math.tau / 1440
    design_matrix = np.column_stack(
        [np.ones(len(minutes)), np.cos(angles), np.sin(angles)]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, temperatures)
    actual = [
        fit[name] for name in ("base_temperature", "cos_term", "sin_term", "rmse")
    ]
    assert actual == pytest.approx([*coefficients, math.sqrt(rss / len(minutes))])


def test_injected_faults_are_flagged_as_outliers(spark):
    rng = Random(2)
    normal = [
        reading(
            0,
            latitude=float(index % 2),
            weather_time=after_noon(hours=index),
            temperature_2m=rng.gauss(30 * (index % 2), 2),
            relative_humidity_2m=rng.randint(
                *((88, 98) if index % 5 == 0 else (30, 60))
            ),
            wind_speed_10m=rng.uniform(5, 20),
            weather_code=61 if index % 5 == 0 else 1,
        )
        for index in range(400)
    ]
    faults = [
        ("temperature", {"temperature_2m": 30.0}),
        ("temperature", {"temperature_2m": NAN}),
        ("humidity", {"relative_humidity_2m": 40, "weather_code": 61}),
        ("wind", {"wind_speed_10m": 150.0}),
    ]
    injected = [
        {**normal[2], "weather_time": after_noon(days=-10 + index), **values}
        for index, (_, values) in enumerate(faults)
    ]
    scores_df = outliers.unusual_observation_scores(readings(spark, *normal, *injected))
    assert scores_df.count() == len(normal) + len(injected)
    main_factors = collect_values(
        scores_df.where("unusual"), "main_factor", "weather_time"
    )
    assert main_factors == [factor for factor, _ in faults]


def test_multivariate_outliers_are_flagged_and_faults_are_ranked(spark):
    rng = Random(3)

    def make_reading(index, code, temperature, humidity):
        values = {
            "temperature_2m": temperature,
            "relative_humidity_2m": round(humidity),
        }
        return reading(
            0, weather_time=after_noon(hours=index), weather_code=code, **values
        )

    # Snow readings are cold; in clear-sky readings, humidity falls as temperature rises.
    snow = [
        make_reading(n, 71, rng.gauss(-4, 1.5), rng.gauss(85, 3)) for n in range(400)
    ]
    clear = [
        make_reading(400 + n, 0, n / 40, rng.gauss(90 - n / 25, 2)) for n in range(1600)
    ]
    faults = [
        (71, 31.0, 85),
        (0, 38.0, 90),
        (0, 500.0, 50),
        (0, -9999.0, 50),
        (0, NAN, 50),
    ]
    injected = [
        make_reading(-10 + index, *values) for index, values in enumerate(faults)
    ]
    scores_df = outliers.unusual_observation_scores(
        readings(spark, *snow, *clear, *injected)
    )
    flagged = collect_rows(scores_df.where("unusual"), "weather_time")
    assert [row["not_finite"] for row in flagged] == [False] * 4 + [True]
    assert flagged[2]["score"] < flagged[3]["score"] and math.isfinite(
        flagged[4]["score"]
    )


def test_code_imputation_separates_classes_at_high_temperatures(spark):
    rows = [
        reading(0, temperature_2m=15 + n / 10, weather_code=3 * (n < 100))
        for n in range(200)
    ]
    scored_df = conditions.impute_weather_code(
        readings(spark, *rows), readings(spark, rows[5], rows[-5])
    )
    assert collect_values(scored_df, "predicted_code", "weather_code") == [0, 3]
