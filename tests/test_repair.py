"""Reporting of hourly aggregates repaired by late-arriving data. All rows are synthetic."""

import pytest

from obsflow.plans.gold import apply_late_data
from obsflow.queries.gold import repair_late_hours
from tests.awkward import write_dataset
from tests.building import NAN, after_noon, reading, readings, collect_values
from tests.comparing import assert_same_rows

STORED_READINGS = [
    reading(1, latitude=1.0),
    reading(2, latitude=2.0),
    reading(2, latitude=2.0),
    reading(3, latitude=3.0),
    reading(4, latitude=None),
    reading(5, latitude=NAN),
    reading(6, latitude=-0.0),
]
LATE_READINGS = [
    reading(11, latitude=1.0, temperature_2m=5.0),
    reading(11, latitude=1.0, temperature_2m=5.0),
    reading(12, latitude=2.0, weather_time=after_noon(minutes=15)),
    reading(13, latitude=3.0),
    reading(14, latitude=None),
    reading(15, latitude=NAN, temperature_2m=NAN),
    reading(16, latitude=0.0, temperature_2m=None),
    reading(17, latitude=4.0, weather_time=after_noon(days=-9), timezone=None),
]

REPORT_COLUMNS = ("latitude", "action", "previous_count", "observation_count")
EXPECTED_REPAIRS = [
    (1.0, "updated", 1, 1),
    (2.0, "updated", 2, 3),
    (None, "inserted", None, 2),
    (NAN, "updated", 1, 1),
    (0.0, "updated", 1, 1),
    (4.0, "inserted", None, 1),
]


@pytest.fixture
def repair(spark, tmp_path):
    def run_repair(stored, late):
        dataset = write_dataset(tmp_path, {"silver_stored": stored, "readings": late})
        return repair_late_hours(spark, dataset)

    return run_repair


@pytest.mark.parametrize(
    "stored, late, repairs",
    [
        (STORED_READINGS, LATE_READINGS, EXPECTED_REPAIRS),
        (STORED_READINGS, [], []),
        ([], LATE_READINGS[-1:], EXPECTED_REPAIRS[-1:]),
    ],
    ids=["odd rows", "nothing late", "nothing stored"],
)
def test_changed_hours_are_reported_with_previous_counts(repair, stored, late, repairs):
    expected = [dict(zip(REPORT_COLUMNS, row)) for row in repairs]
    assert_same_rows(repair(stored, late).select(*REPORT_COLUMNS), expected)


def test_previous_counts_are_not_recomputed_from_silver(repair):
    assert not any(
        "silver_stored" in path
        for path in repair(STORED_READINGS, LATE_READINGS).inputFiles()
    )


def test_late_rows_are_counted_once(spark, lake, monkeypatch):
    original_partitions_of = lake.silver.partitions_of
    calls = []

    def spy_partitions_of(df):
        calls.append(df)
        return original_partitions_of(df)

    monkeypatch.setattr(lake.silver, "partitions_of", spy_partitions_of)
    apply_late_data(readings(spark, reading(1)), lake.silver, lake.gold)
    assert collect_values(lake.gold.read(), "observation_count") == [1]
    assert len(calls) == 1
