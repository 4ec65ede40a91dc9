"""Recovery and redrive of rejected messages. The malformed payloads are synthetic."""

from obsflow.operators.payloads import clean_observations
from obsflow.plans.silver import (
    recover_observations,
    redrive_rejected,
    upsert_observations,
)
from tests.building import (
    NAN,
    list_data_files,
    make_payload,
    make_bronze_df,
    collect_values,
)
from tests.comparing import assert_same_rows

ESCAPED_TEN = "".join(rf"\u{ord(digit):04x}" for digit in "10")

# Maps each malformed payload to its corrected equivalent.
EXPECTED_REPAIRS = {
    make_payload(latitude="36.8", longitude="1.01E+1", elevation="10"): make_payload(),
    make_payload(temperature_2m="-0.5", wind_speed_10m="4"): make_payload(
        temperature_2m=-0.5
    ),
    make_payload(relative_humidity_2m=60.0, weather_code="1"): make_payload(),
    make_payload(relative_humidity_2m="6e1", weather_code="1.0"): make_payload(),
    make_payload(elevation="10", weather_code=1.5): make_payload(weather_code=None),
    make_payload(elevation="10", weather_code=1e12): make_payload(weather_code=None),
    make_payload(elevation="10", temperature_2m=NAN): make_payload(temperature_2m=NAN),
    make_payload(elevation="10", timezone="1.0"): make_payload(timezone="1.0"),
    make_payload(elevation="ten").replace("ten", ESCAPED_TEN): make_payload(),
    make_payload(elevation="ten").replace(
        '"ten"', '7, "elevation": "10"'
    ): make_payload(),
}

UNREPAIRABLE_PAYLOADS = [
    *(
        make_payload(elevation=text)
        for text in (" 1", "1\n", "+1", "01", "1.", ".5", "1d", "NaN", "")
    ),
    *(
        make_payload(relative_humidity_2m=value)
        for value in (60.5, "60.5", "101", NAN, None, True)
    ),
    make_payload(latitude=[36.8]),
    make_payload(latitude=..., Latitude="36.8"),
    make_payload(latitude="36.8", time="noon"),
    make_payload(latitude="36.8")[:-1],
    make_payload(elevation="ten").replace('"ten"', '"10", "elevation": null'),
    None,
]


def test_recovery_coerces_numbers_to_expected_types(spark):
    bronze_df = make_bronze_df(spark, EXPECTED_REPAIRS)
    expected_df = clean_observations(make_bronze_df(spark, EXPECTED_REPAIRS.values()))
    assert expected_df.count() == len(EXPECTED_REPAIRS)
    assert_same_rows(recover_observations(bronze_df.union(bronze_df)), expected_df)


def test_recovery_skips_unrepairable_and_valid_messages(spark):
    bronze_df = make_bronze_df(
        spark, [*UNREPAIRABLE_PAYLOADS, make_payload(), make_payload(weather_code="3")]
    )
    assert collect_values(recover_observations(bronze_df), "kafka_offset") == []


def test_redrive_preserves_newer_records_and_is_idempotent(spark, lake):
    latitudes = ["1", 1, 2, "2", "3", "3"]
    bronze_df = make_bronze_df(
        spark, [make_payload(latitude=latitude) for latitude in latitudes]
    )
    upsert_observations(clean_observations(bronze_df), lake.silver)

    actions = collect_values(
        redrive_rejected(bronze_df, lake.silver), "action", "kafka_offset"
    )
    assert actions == ["superseded", "updated", "superseded", "inserted"]
    assert collect_values(lake.silver.read(), "kafka_offset", "latitude") == [1, 3, 5]

    files_before = list_data_files(lake.silver.path)
    actions = collect_values(
        redrive_rejected(bronze_df, lake.silver), "action", "kafka_offset"
    )
    assert actions == ["superseded", "replayed", "superseded", "replayed"]
    assert list_data_files(lake.silver.path) == files_before
