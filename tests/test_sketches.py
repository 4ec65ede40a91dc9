"""Compare sketch estimates with exact values on inputs that exceed the sketches' capacity."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random
from zoneinfo import ZoneInfo

import pytest

from obsflow.analytics import sketches
from obsflow.weather import LOCATION_KEY, OBSERVATION_KEY, TIMEZONE
from tests.building import INFINITY, NAN, after_noon, reading, readings, collect_rows


@pytest.fixture(scope="module")
def rows():
    """Skewed delays and wind speeds over two broker days; one location has a third of the rows."""
    rng = Random(3)
    return [
        reading(
            offset,
            latitude=(
                rng.randrange(9000) / 100 if offset % 3 else rng.choice([0.0, -0.0])
            ),
            kafka_timestamp=(
                sent_at := after_noon(hours=rng.choice([12, 13]), seconds=offset % 60)
            ),
            weather_time=sent_at
            - timedelta(seconds=round(rng.paretovariate(2) * 300) - 400),
            temperature_2m=rng.choice(
                [NAN, INFINITY, -999.0, *[rng.gauss(15, 5)] * 30]
            ),
            relative_humidity_2m=rng.randint(0, 100),
            wind_speed_10m=rng.expovariate(0.1),
        )
        for offset in range(40_000)
    ]


def assert_within_rank_error(row: dict, values: list[float], error: float) -> None:
    values, count = sorted(values), len(values)
    for column in filter(lambda name: name[0] == "p" and name[1:].isdigit(), row):
        quantile = int(column[1:]) / 100
        ranks = math.floor((quantile - error) * count), math.ceil(
            (quantile + error) * count
        )
        lower, upper = (values[min(max(rank, 1), count) - 1] for rank in ranks)
        assert lower <= row[column] <= upper


def test_metric_quantiles_exclude_only_non_finite_values(spark, rows):
    exact = defaultdict(list)
    for row in rows:
        day = row["weather_time"].astimezone(ZoneInfo(TIMEZONE)).date()
        for metric in ("temperature_2m", "relative_humidity_2m", "wind_speed_10m"):
            if math.isfinite(row[metric]):
                exact[day, metric].append(row[metric])
    estimates = collect_rows(sketches.metric_quantiles(readings(spark, *rows)))
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row["local_date"], row["metric"]]
        assert row["value_count"] == len(values)
        assert_within_rank_error(row, values, error=0.01)


def test_arrival_delay_deduplicates_messages(spark, rows):
    exact = defaultdict(list)
    for row in rows:
        delay = row["kafka_timestamp"] - row["weather_time"]
        exact[row["kafka_timestamp"].replace(second=0)].append(delay.total_seconds())
    estimates = collect_rows(
        sketches.arrival_delay(readings(spark, *rows, *rows[:1] * 9000))
    )
    assert len(estimates) == len(exact)
    for row in estimates:
        delays = exact[row["broker_hour"]]
        assert (row["message_count"], row["max_delay"]) == (len(delays), max(delays))
        assert_within_rank_error(row, delays, error=0.002)


def test_distinct_counts_merge_stored_daily_sketches(spark, tmp_path, rows):
    rows_by_period = defaultdict(list, all=rows)
    for row in rows:
        rows_by_period[str(row["kafka_timestamp"].date())].append(row)
    summary_table = sketches.daily_summary_table(spark, str(tmp_path))
    for period in ("2026-09-22", "2026-09-23", "2026-09-23"):
        summary_table.write(
            sketches.daily_summaries(readings(spark, *rows_by_period[period]))
        )

    estimates = collect_rows(sketches.distinct_counts(summary_table.read()))
    assert len(estimates) == 3
    for row in estimates:
        period_rows = rows_by_period[row["period"]]
        assert row["row_count"] == len(period_rows)
        for column, key in (
            ("location_estimate", LOCATION_KEY),
            ("observation_estimate", OBSERVATION_KEY),
        ):
            exact = len({tuple(map(record.get, key)) for record in period_rows})
            assert row[column] == pytest.approx(exact, rel=0.05)


def test_heavy_hitters_include_only_the_dominant_location(spark, rows):
    (heavy_hitter,) = collect_rows(
        sketches.heavy_hitter_locations(readings(spark, *rows))
    )
    expected_count = sum(row["latitude"] == 0 for row in rows)
    assert tuple(heavy_hitter.values()) == (0, 10.1, expected_count, len(rows))
