"""Synthetic edge-case dataset. All data, including the corrupted text, is generated for the tests.

Covers skewed keys that account for a third of a table, version ties, duplicates, NaN, signed zeros,
timestamps not aligned to 15 minutes, DST transitions, and polar, antimeridian and invalid coordinates.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from obsflow.queries.datasets import TABLES
from tests.building import (
    INFINITY,
    NAN,
    make_arrow_table,
    make_gold_row,
    make_message,
    make_payload,
    make_bronze_row,
    reading,
    make_response,
    utc,
)

LOCATIONS = [
    *((36.8 + step * 0.007, 10.1) for step in range(4)),
    (36.95, 10.2),
    *((-42.0, longitude) for longitude in (179.9, 179.997, -179.998, -179.9)),
    *((89.996, longitude) for longitude in (-170.0, -60.0, 20.0, 135.0)),
    (0.0, -0.0),
    (-0.0, 0.0),
    (-0.05, -0.05),
    (95.0, 10.1),
    (NAN, 10.1),
]
TIMEZONES = [
    "Africa/Tunis",
    "Asia/Kathmandu",
    "America/New_York",
    "GMT",
    "",
    " GMT",
    "europe/paris",
]
TEMPERATURES = [12.0, 12.0, 12.0, 12.5, 13.25, 14.0, 31.0, 60.0, -999.0, NAN, INFINITY]
WINDS = [0.0, -0.0, 4.0, 4.0, 4.0, 49.9, 50.0, 75.5, NAN, INFINITY]
WEATHER_CODES = [0, 3, 3, 3, 4, 45, 51, 99, 100, None]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    f"[{make_payload()}]",
    "<html>Bad gateway</html>",
    make_payload()[:-1],
    make_payload()[:90],
    make_payload() + " trailing",
    make_payload().replace('"', "'"),
    make_payload().replace("latitude", "Latitude"),
    make_payload(current=None),
    make_payload(current={}),
    make_payload(current=[1]),
    make_payload(current=make_payload()),
]
EDGE_CASE_FIELDS = {
    "latitude": [None, "36.8", ..., True, 37],
    "timezone": [None, ..., "Asia/Tokyo", "Mars/Olympus", "Tunis 突尼斯"],
    "elevation": [None, NAN, -3, [1]],
    "time": [
        None,
        ...,
        5,
        "",
        "soon",
        "2026-02-30T10:00",
        "2026-11-03T24:00",
        "03/11/2026 10:00",
    ],
    "temperature_2m": [None, ..., NAN, "12.5", {"value": 1}],
    "relative_humidity_2m": [-1, 0, 100, 101, 60.0, "60", None, 2**31],
    "wind_speed_10m": [-0.1, 0, NAN, ...],
    "weather_code": [None, ..., 3.0, "3"],
    "extra": [{"current": {"time": "2020-01-01T00:00"}}, "é" * 5000, 1e-3, None],
}
_QUARTER_HOUR = timedelta(minutes=15)


def _generate_response_body(rng: Random, time: datetime) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(INVALID_PAYLOADS)
    latitude, longitude = rng.choice(LOCATIONS[:1] * 8 + LOCATIONS[:-1])
    time_format = rng.choice(
        ["%Y-%m-%dT%H:%M"] * 5 + ["%F %T", "%FT%TZ", "%FT%T+05:45"]
    )
    fields = {
        "latitude": latitude,
        "longitude": longitude,
        "timezone": rng.choice(TIMEZONES),
        "time": (time - (time - utc("2026-01-01")) % _QUARTER_HOUR).strftime(
            time_format
        ),
        "temperature_2m": rng.choice(TEMPERATURES[:-1]),
    }
    if rng.random() < 0.3:
        name = rng.choice(list(EDGE_CASE_FIELDS))
        fields[name] = rng.choice(EDGE_CASE_FIELDS[name])
    return make_payload(**fields)


def _generate_observation(
    rng: Random, offset: int, location: tuple, time: datetime
) -> dict:
    is_stuck_sensor = location == LOCATIONS[1] and time.day % 2 == 0
    measurements = {
        "temperature_2m": rng.choice(TEMPERATURES),
        "relative_humidity_2m": rng.choice([0, 60, 100]),
        "wind_speed_10m": rng.choice(WINDS),
    }
    delay = timedelta(minutes=rng.choice([-5, 0, 0, 15, 15, 90, 400, 3000]))
    return reading(
        2**33 + offset // 3,
        kafka_partition=offset % 3,
        kafka_timestamp=time + delay,
        latitude=location[0],
        longitude=location[1],
        weather_time=time,
        timezone=rng.choice(TIMEZONES),
        elevation=rng.choice([-20.0, 10.0, 650.0, NAN]),
        weather_code=rng.choice(WEATHER_CODES),
        **({} if is_stuck_sensor else measurements),
    )


def _generate_timestamp(rng: Random, start: str, hours: int) -> datetime:
    jitter_us = rng.choice([0] * 9 + [1, 420_000_000])
    return (
        utc(start)
        + rng.randrange(4 * hours) * _QUARTER_HOUR
        + timedelta(microseconds=jitter_us)
    )


def _silver(rng: Random) -> list[dict]:
    locations = [location for location in LOCATIONS if str(location) != "(-0.0, 0.0)"]
    keys = {
        (location_index, _generate_timestamp(rng, start, hours)): None
        for start, hours, count in (
            ("2026-10-26T10:00", 6, 150),
            ("2026-10-30T08:00", 48, 2500),
        )
        for location_index in rng.choices(
            [0, 1] * 4 + list(range(len(locations))), k=count
        )
    }
    return [
        _generate_observation(rng, 2 * i, locations[location_index], time)
        for i, (location_index, time) in enumerate(keys)
    ]


def _readings(rng: Random, silver: list[dict]) -> list[dict]:
    rows = rng.sample(silver, 100)
    for i in range(1800):
        is_hot_key = i % 3 == 0
        location = LOCATIONS[0] if is_hot_key else rng.choice(LOCATIONS)
        time = (
            utc("2026-10-31T12:00")
            if is_hot_key
            else _generate_timestamp(rng, "2026-10-31T00:00", 40)
        )
        rows.append(_generate_observation(rng, 2 * i + 1, location, time))
    rows.append(_generate_observation(rng, 9001, LOCATIONS[2], utc("2026-09-01T23:50")))
    return rows + rng.choices(rows, k=100) + rows[:1] * 200


def _gold(rng: Random) -> list[dict]:
    return [
        make_gold_row(
            hour_start=utc("2026-10-23T12:00") + timedelta(hours=hour),
            latitude=latitude,
            longitude=longitude,
            avg_temperature=(
                7.5 if latitude == 36.95 else rng.choice([*TEMPERATURES, None])
            ),
            min_temperature=rng.choice([*TEMPERATURES, None]),
            max_temperature=rng.choice([*TEMPERATURES, None]),
            avg_humidity=rng.choice([20.0, 60.0, NAN, None]),
            max_wind_speed=rng.choice([*WINDS, None]),
            observation_count=rng.randint(1, 4),
        )
        for latitude, longitude in LOCATIONS
        if str((latitude, longitude)) != "(-0.0, 0.0)"
        for hour in range(76)
        if rng.random() < 0.95
    ]


def _generate_serving_row(rng: Random, row: dict) -> dict:
    overrides = rng.choice(
        [{}, {}, {"avg_humidity": None}, {"updated_at": utc("2026-10-01")}]
    )
    local_hour = (row["hour_start"] + timedelta(hours=1)).replace(tzinfo=None)
    return {**row, **overrides, "local_hour": local_hour, "hour_text": str(local_hour)}


def _generate_staged_exports(rng: Random, gold: list[dict]) -> list[dict]:
    faults = {
        2: [
            {"hour_text": text}
            for text in (None, "2026-02-30 10:00:00", " 2026-10-24 10:00:00")
        ],
        4: [
            {name: None}
            for name in ("latitude", "longitude", "observation_count", "updated_at")
        ],
        5: [{}, {"avg_temperature": 1.0}],
    }
    rows = []
    for export_id in (6, 1, 5, 3, 4, 2):
        export = [
            _generate_serving_row(rng, row) for row in rng.sample(gold[:300], 120)
        ]
        export += [{**export[0], **fault} for fault in faults.get(export_id, [])]
        rows += [{**row, "export_id": export_id} for row in export]
    return rows


def _responses(rng: Random) -> list[dict]:
    rows = []
    for response_id in range(600):
        scheduled_at = utc("2026-11-03T14:00") + timedelta(
            minutes=5 * rng.randrange(130)
        )
        rows.append(
            make_response(
                response_id,
                _generate_response_body(
                    rng, scheduled_at - timedelta(hours=rng.choice([0, 0, 0, 2]))
                ),
                poll_id=rng.choice([0, response_id // 3, -(response_id // 2)]),
                site_id=rng.choice([1, 1, 2, 3, 999]),
                scheduled_at=scheduled_at,
                attempt=rng.randint(1, 3),
                received_at=scheduled_at + timedelta(seconds=rng.choice([0, 1, 40])),
                http_status=rng.choice([200] * 9 + [399, 400, 503, None]),
            )
        )
    return rows


def _generate_events(rng: Random) -> list[dict]:
    props = [
        None,
        "",
        "[]",
        '{"k": 101}',
        '{"k": 5.0}',
        '{"k": "5"}',
        '{"K": 5}',
        '{"k": 5',
    ]
    return [
        {
            "event_id": rng.randrange(150),
            "ts": rng.choice(
                [
                    None,
                    *[_generate_timestamp(rng, "2026-03-29", 4).replace(tzinfo=None)]
                    * 9,
                ]
            ),
            "user_id": rng.choice([None, 1, 1, 1, 2]),
            "event_type": rng.choice([None, "click", "click", "Click ", ""]),
            "value": rng.choice([None, NAN, INFINITY, -0.0, 1.5, 1.5, 2.0, 8.0]),
            "props": rng.choice([*props, *['{"k": 0}', '{"k": 7}', '{"k": 100}'] * 6]),
        }
        for _ in range(600)
    ]


def generate_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table."""
    rng = Random(7)
    responses = _responses(rng)
    silver = _silver(rng)
    gold = _gold(rng)
    clock_skews = [timedelta(seconds=seconds) for seconds in (-301, -300, 0, 300, 301)]
    messages = [
        (
            2**32 + i // 2,
            i % 2,
            row["response_body"],
            row["received_at"] + rng.choice(clock_skews),
        )
        for i, row in enumerate(responses)
    ]
    bronze = [
        make_bronze_row(offset, text, kafka_partition=partition, kafka_timestamp=time)
        for offset, partition, text, time in messages[:400]
        if rng.random() < 0.9
    ]
    bronze += [
        make_bronze_row(-1, None, kafka_partition=7, kafka_timestamp=utc("2026-11-01"))
    ]
    return {
        "poll_sites": [
            {
                "site_id": site_id,
                "site_name": rng.choice([None, "Sfax", " sfax ", "Gabès"]),
                "latitude": latitude + rng.choice([0, 0.003, -0.2]),
                "longitude": longitude,
                "timezone": rng.choice(TIMEZONES),
                "poll_minutes": 5,
            }
            for site_id, (latitude, longitude) in enumerate(
                [*LOCATIONS, *LOCATIONS, (10.0, 10.0)]
            )
        ],
        "api_responses": responses,
        "topic_messages": [
            make_message(
                offset,
                text,
                kafka_partition=partition,
                message_timestamp=time,
                message_key=rng.choice([None, b"", "clé".encode()]),
            )
            for offset, partition, text, time in messages[200:]
        ]
        + [
            make_message(
                0,
                make_payload(),
                kafka_partition=9,
                message_timestamp=utc("2026-11-03T15:00"),
            )
        ],
        "bronze_log": bronze + bronze[50:80] + bronze[:1] * 150,
        "readings": _readings(rng, silver),
        "silver_stored": silver,
        "gold_stored": gold,
        "serving_stored": [
            _generate_serving_row(rng, row) for row in rng.sample(gold, 600)
        ]
        + [_generate_serving_row(rng, make_gold_row())],
        "staged_exports": _generate_staged_exports(rng, gold),
        "events": _generate_events(rng),
    }


def write_dataset(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLES.items():
        table = make_arrow_table(schema, rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)
