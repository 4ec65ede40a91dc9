"""Physical plan checks for regressions that only matter at scale and that other tests miss."""

import re

import pytest

from obsflow.queries.catalog import all_queries

QUERIES = all_queries()

# Maximum shuffle count for each report that runs as a single plan from scan to result.
EXPECTED_SHUFFLES = {
    "validate_payload_shape": 0,
    "clean_observations": 0,
    "latest_per_key": 1,
    "stamp_updated_at": 1,
    "hourly_metrics_own_zone": 1,
    "daily_rollup": 1,
    "hour_of_day_anomalies": 1,
    "temperature_spikes": 1,
    "hourly_weather": 2,
    "duplicate_keys": 2,
    "conditions_as_known": 2,
    "observation_gaps": 2,
    "daily_extreme_locations": 2,
    "stuck_sensor_runs": 3,
    "smoothed_temperature": 4,
}


@pytest.fixture
def plan_of(spark, awkward_dataset, capsys):
    """Yield a function that returns a query's executed plan, with auto-broadcast joins disabled."""

    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](spark, awkward_dataset)
        result_df.toArrow()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_executed_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_reports_run_in_jvm_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall("- Exchange ", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Pandas|SinglePartition|Broadcast", plan)


@pytest.mark.parametrize(
    "name",
    ["neighbour_temperature_check", "neighbour_correlation", "site_nearest_location"],
)
def test_distance_joins_are_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_of(name))


@pytest.mark.parametrize(
    "name", ["neighbour_temperature_check", "site_hourly_interpolation"]
)
def test_neighbour_pairs_are_not_shuffled(plan_of, name):
    plan = plan_of(name)
    assert "FlatMapCoGroupsInArrow" in plan.split("Exchange ")[0]
    assert len(re.findall("Exchange .*_centre_part", plan)) == 2


def test_filters_do_not_duplicate_payload_parsing(plan_of):
    plan = plan_of("hourly_weather")
    assert plan.count("from_json(") == 2
    assert (
        len(re.findall(r"WHEN .*complaint.* THEN from_json\(", plan)) == 1
    ), "if it is doubtful"


def test_old_versions_are_dropped_before_shuffle(plan_of):
    before_shuffle = plan_of("latest_per_key").split("Exchange ")[1]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("hour_of_day_anomalies")
    assert "GreaterThanOrEqual(avg_temperature,-90.0)" in plan
    assert "humidity" not in plan
    assert "raw_json" not in plan_of("offset_gaps")
