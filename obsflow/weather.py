"""Weather feed definition: keys, validation rules, metrics and thresholds."""

from obsflow.feed import Feed, Rule

TOPIC = "weather"
TIMEZONE = "Africa/Tunis"

LOCATION_KEY = ("latitude", "longitude")
OBSERVATION_KEY = (*LOCATION_KEY, "weather_time")
KAFKA_POSITION_COLUMNS = ("kafka_partition", "kafka_offset")
VERSION_COLUMNS = ("kafka_timestamp", "kafka_offset", "kafka_partition")
MEASUREMENTS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "weather_code",
)

WEATHER = Feed(
    rules=(
        Rule("latitude", "latitude"),
        Rule("longitude", "longitude"),
        Rule("timezone", "timezone"),
        Rule("elevation", "elevation"),
        Rule("time", "weather_time"),
        Rule("temperature", "temperature_2m"),
        Rule("humidity", "relative_humidity_2m", low=0, high=100),
        Rule("wind", "wind_speed_10m", low=0),
    ),
    key=OBSERVATION_KEY,
    version=VERSION_COLUMNS,
    time="weather_time",
    group=LOCATION_KEY,
    metrics={
        "avg_temperature": "avg(temperature_2m)",
        "min_temperature": "min(temperature_2m)",
        "max_temperature": "max(temperature_2m)",
        "avg_humidity": "avg(relative_humidity_2m)",
        "avg_wind_speed": "avg(wind_speed_10m)",
        "max_wind_speed": "max(wind_speed_10m)",
        "observation_count": "count(1)",
    },
    zone=TIMEZONE,
)

METRICS = tuple(WEATHER.metrics)

# Plausible air temperature range, in degrees Celsius. Not enforced in the silver layer.
PLAUSIBLE_CELSIUS = (-90, 60)
PLAUSIBLE_WIND_KMH = (0, 410)

# Minimum wind speed, in km/h, for an observation to count as windy.
STRONG_WIND_KMH = 50

# Inclusive ranges of WMO weather codes.
DRY_CODES = (0, 3)
FOG_CODES = (45, 48)
WET_CODES = (51, 99)
