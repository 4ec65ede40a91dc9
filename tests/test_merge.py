"""Latest-record deduplication, hourly metrics, and version-based and change-based merges."""

from obsflow.functions.compare import has_changed
from obsflow.operators.merge import latest_per_key, with_actions
from obsflow.operators.rollup import hourly_metrics
from obsflow.plans.silver import upsert_observations
from obsflow.weather import METRICS, OBSERVATION_KEY, VERSION_COLUMNS, WEATHER
from tests.building import (
    NAN,
    NOON,
    after_noon,
    gold,
    make_gold_row,
    reading,
    readings,
    collect_rows,
    collect_values,
)
from tests.comparing import assert_same_rows


def get_latest_readings(spark, *rows):
    return latest_per_key(readings(spark, *rows), OBSERVATION_KEY, VERSION_COLUMNS)


def test_deduplication_keeps_highest_offset_per_location(spark):
    rows = [reading(0), reading(1, temperature_2m=30.0), reading(2, latitude=40.0)]
    assert_same_rows(get_latest_readings(spark, *rows), rows[1:])


def test_versions_are_ordered_by_time_then_offset_then_partition(spark):
    later = reading(1, kafka_timestamp=after_noon(microseconds=1), weather_code=None)
    assert_same_rows(get_latest_readings(spark, reading(9), later, later), [later])
    assert_same_rows(
        get_latest_readings(spark, reading(1, kafka_partition=5), reading(2)),
        [reading(2)],
    )
    tied = [reading(1, kafka_partition=partition) for partition in (0, 2, 1)]
    assert_same_rows(get_latest_readings(spark, *tied), tied[1:2])


def test_coordinate_keys_match_exactly_except_for_signed_zero(spark):
    rows = [
        reading(0, latitude=-0.0),
        reading(1, latitude=0.0),
        reading(2, latitude=1e-300),
    ]
    assert collect_values(get_latest_readings(spark, *rows), "kafka_offset") == [1, 2]


def test_hourly_metrics(spark):
    rows = [
        reading(
            0,
            weather_time=after_noon(minutes=15),
            temperature_2m=10.0,
            relative_humidity_2m=40,
        ),
        reading(
            1,
            weather_time=after_noon(minutes=45),
            temperature_2m=30.0,
            relative_humidity_2m=80,
        ),
        reading(2, weather_time=after_noon(hours=1)),
    ]
    rows[0]["wind_speed_10m"], rows[1]["wind_speed_10m"] = 2.0, 6.0
    first_hour = make_gold_row(
        min_temperature=10.0,
        max_temperature=30.0,
        max_wind_speed=6.0,
        observation_count=2,
    )
    expected = [first_hour, make_gold_row(hour_start=after_noon(hours=1))]
    assert_same_rows(hourly_metrics(readings(spark, *rows), WEATHER), expected)


def test_nan_propagates_to_max_and_avg(spark):
    nan_row = reading(1, weather_time=after_noon(minutes=1), temperature_2m=NAN)
    readings_df = readings(spark, reading(0), nan_row)
    expected = make_gold_row(
        avg_temperature=NAN, max_temperature=NAN, observation_count=2
    )
    assert_same_rows(hourly_metrics(readings_df, WEATHER), [expected])


def test_version_based_merge_reports_action_per_row(spark, lake):
    existing = [reading(5, latitude=float(latitude)) for latitude in (1, 2, 3, 4)]
    incoming = [
        reading(6, latitude=0.0),
        reading(6, latitude=1.0),
        reading(7, latitude=1.0, weather_code=None),
        reading(5, latitude=2.0, temperature_2m=99.0),
        reading(4, latitude=3.0),
    ]
    batch_df = readings(spark, *incoming)
    lake.silver.write(readings(spark, *existing))
    report = upsert_observations(batch_df, lake.silver, report=True)
    merged_df = with_actions(lake.silver.read(), report.actions, OBSERVATION_KEY)
    actions = ["inserted", "updated", "replayed", "stale", "untouched"]
    expected = [incoming[0], incoming[2], *existing[1:]]
    assert_same_rows(
        merged_df, [{**row, "action": action} for row, action in zip(expected, actions)]
    )

    upsert_observations(batch_df, lake.silver)
    assert_same_rows(lake.silver.read(), expected)


def test_change_based_merge_updates_timestamp_only_when_metrics_change(spark, lake):
    changes = [
        (None, None),
        (NAN, NAN),
        (1.0, 1.0 + 1e-12),
        (None, 1.0),
        (NAN, 1.0),
        (1.0, 1.1),
    ]
    existing, incoming = (
        [
            make_gold_row(
                latitude=float(index),
                avg_humidity=values[version],
                updated_at=after_noon(hours=version),
            )
            for index, values in enumerate(changes)
        ]
        for version in (0, 1)
    )

    def merge_and_flag_updates(tolerance):
        lake.gold.write(gold(spark, *existing))
        lake.gold.merge(gold(spark, *incoming), has_changed(METRICS, tolerance))
        return [
            row["updated_at"] != NOON
            for row in collect_rows(lake.gold.read(), "latitude")
        ]

    assert merge_and_flag_updates(tolerance=1e-9) == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert merge_and_flag_updates(tolerance=0) == [False, False, True, True, True, True]
