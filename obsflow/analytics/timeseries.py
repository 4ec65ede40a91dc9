"""Per-location time series analytics. All functions expect one row per observation."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    isnan,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    floor_time,
    micros,
    period_number,
)
from obsflow.functions.columns import floor_div
from obsflow.operators.series import (
    CHUNK,
    CHUNK_SPAN,
    collapse_runs,
    cumulative_frame,
    with_chunk,
)
from obsflow.weather import LOCATION_KEY, OBSERVATION_KEY

# Aggregates that can be computed for parts of a window and then merged.
_PARTIAL_AGGREGATES = {
    "sum_temperature": (F.sum, "temperature_2m"),
    "min_temperature": (F.min, "temperature_2m"),
    "max_temperature": (F.max, "temperature_2m"),
    "sum_humidity": (F.sum, "relative_humidity_2m"),
    "sum_wind_speed": (F.sum, "wind_speed_10m"),
    "max_wind_speed": (F.max, "wind_speed_10m"),
    "observation_count": (F.sum, "1"),
}

# After this many half-lives a double-precision weight underflows to exactly zero.
_HALF_LIVES_TO_ZERO = 1075


def _merge_partials(name: str, prefixes: tuple[str, ...]) -> Column:
    partials = [col(f"{prefix}_{name}") for prefix in prefixes]
    agg_fn, _ = _PARTIAL_AGGREGATES[name]
    if agg_fn is F.sum:
        return sum(coalesce(partial, lit(0)) for partial in partials)
    return least(*partials) if agg_fn is F.min else greatest(*partials)


def _aggregate_full_blocks(observations: DataFrame, num_blocks: int) -> DataFrame:
    """For each block, aggregate the blocks fully covered by every window that ends in it."""
    later_blocks = F.slice(
        sequence(col(CHUNK), col(CHUNK) + num_blocks - 1), 2, num_blocks
    )
    return (
        observations.groupBy(*LOCATION_KEY, CHUNK)
        .agg(
            *(
                agg_fn(F.expr(expr)).alias(name)
                for name, (agg_fn, expr) in _PARTIAL_AGGREGATES.items()
            )
        )
        .withColumn(CHUNK, explode(later_blocks))
        .groupBy(*LOCATION_KEY, CHUNK)
        .agg(
            *(
                agg_fn(name).alias(f"middle_{name}")
                for name, (agg_fn, _) in _PARTIAL_AGGREGATES.items()
            )
        )
    )


def rolling_metrics(
    observations: DataFrame, window: timedelta = DAY, span: timedelta = CHUNK_SPAN
) -> DataFrame:
    """For each observation, compute its location's metrics over the trailing ``window``.

    ``temperature_before`` is the temperature exactly one window earlier, if there is one.

    A sliding frame is recomputed for every row, which is quadratic for a dense series. Instead,
    time is split into blocks, so a window covers the tail of one block, zero or more full blocks
    and the head of the current block. Each row is exploded into a window entry and an exit event,
    so heads and tails are running aggregates in opposite directions and need no subtraction.
    """
    block_micros = math.gcd(micros(window), micros(span))
    time_micros = unix_micros("weather_time")
    is_entry = col("enters")
    events = (
        observations.withColumn("enters", explode(array(lit(True), lit(False))))
        .withColumn("at", time_micros + when(is_entry, 0).otherwise(micros(window)))
        .withColumn(CHUNK, floor_div("at", block_micros))
    )
    block_window = Window.partitionBy(*LOCATION_KEY, CHUNK)
    asc_window = block_window.orderBy("at", "enters")
    desc_window = block_window.orderBy(desc("at"), desc("enters"))
    running_aggs = {
        f"{prefix}_{name}": agg_fn(when(condition, F.expr(expr))).over(
            cumulative_frame(window_spec)
        )
        for prefix, condition, window_spec in (
            ("head", is_entry, asc_window),
            ("tail", ~is_entry, desc_window),
        )
        for name, (agg_fn, expr) in _PARTIAL_AGGREGATES.items()
    }
    running_aggs["temperature_before"] = when(
        lag("at").over(asc_window) == col("at"), lag("temperature_2m").over(asc_window)
    )
    full_block_aggs = _aggregate_full_blocks(
        observations.withColumn(CHUNK, floor_div(time_micros, block_micros)),
        micros(window) // block_micros,
    )
    totals = (
        events.withColumns(running_aggs)
        .filter(is_entry)
        .join(full_block_aggs, [*LOCATION_KEY, CHUNK], "left")
        .withColumns(
            {
                name: _merge_partials(name, ("tail", "middle", "head"))
                for name in _PARTIAL_AGGREGATES
            }
        )
    )
    count = col("observation_count")
    return totals.select(
        *OBSERVATION_KEY,
        (col("sum_temperature") / count).alias("avg_temperature"),
        "min_temperature",
        "max_temperature",
        (col("sum_humidity") / count).alias("avg_humidity"),
        (col("sum_wind_speed") / count).alias("avg_wind_speed"),
        "max_wind_speed",
        count,
        "temperature_before",
    )


def resample_temperature(
    observations: DataFrame,
    step: timedelta = QUARTER_HOUR,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Resample plausible temperatures onto a regular UTC grid.

    Gaps of at most ``max_gap`` are linearly interpolated. Only the first and last observation
    in each grid interval can be interpolation endpoints, so the series is reduced to those
    before sorting.
    """
    time_micros = unix_micros("weather_time")
    slot = unix_micros(floor_time("weather_time", step))
    slots = (
        observations.filter(is_plausible_temperature("temperature_2m"))
        .groupBy(*LOCATION_KEY, slot.alias("slot"))
        .agg(
            F.min(time_micros).alias("end"),
            min_by("temperature_2m", time_micros).alias("end_value"),
            F.max(time_micros).alias("last"),
            max_by("temperature_2m", time_micros).alias("last_value"),
        )
    )
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("slot")
    segments = slots.withColumns(
        {
            "start": lag("last").over(location_window),
            "start_value": lag("last_value").over(location_window),
            "first_slot": lag("slot").over(location_window) + micros(step),
        }
    )
    start = col("start")
    end = col("end")
    grid_time = col("at")
    grid_times = when(
        end - start <= micros(max_gap),
        sequence("first_slot", "slot", lit(micros(step))),
    ).when(end == col("slot"), array("slot"))
    delta = col("end_value") - col("start_value")
    interpolated = col("start_value") + delta * ((grid_time - start) / (end - start))
    return segments.withColumn("at", explode(grid_times)).select(
        *LOCATION_KEY,
        timestamp_micros(grid_time).alias("slot_time"),
        when(grid_time == end, col("end_value"))
        .otherwise(interpolated)
        .alias("temperature_2m"),
        (grid_time != end).alias("interpolated"),
    )


def weather_code_episodes(
    observations: DataFrame, max_gap: timedelta = HOUR, span: timedelta = CHUNK_SPAN
) -> DataFrame:
    """Return each location's consecutive runs of the same weather code, skipping null codes."""
    with_code = observations.filter(isnotnull("weather_code")).withColumns(
        {
            "observation_count": lit(1),
            "max_wind_speed": when(~isnan("wind_speed_10m"), col("wind_speed_10m")),
        }
    )
    aggs = {"observation_count": F.sum, "max_wind_speed": F.max}
    runs = collapse_runs(
        with_code, LOCATION_KEY, "weather_time", ["weather_code"], max_gap, aggs, span
    )
    return runs.select(*LOCATION_KEY, "start_time", "end_time", "weather_code", *aggs)


def smoothed_temperature(
    observations: DataFrame, half_life: timedelta = HOUR, span: timedelta = CHUNK_SPAN
) -> DataFrame:
    """Compute an exponential moving average (EMA) of irregularly sampled plausible temperatures.

    The recurrence is linear, so each value is the decayed EMA at its chunk's first row plus
    the contribution of the chunk's later rows. The contribution is a running sum; the initial
    EMA is derived from one summary row per chunk.
    """
    # Weights within a chunk double every half-life, so cap the span to avoid overflow.
    span = min(span, 64 * half_life)
    time_micros = col("at")
    first_micros = col("first_at")
    value = col("temperature_2m")

    def decay(start: Column, end: Column) -> Column:
        return F.pow(lit(0.5), (end - start) / micros(half_life))

    chunk_window = Window.partitionBy(*LOCATION_KEY, CHUNK).orderBy("at")
    weighted_value = (
        value
        * (1 - decay(col("previous_at"), time_micros))
        / decay(first_micros, time_micros)
    )
    contribution = coalesce(
        F.sum(weighted_value).over(cumulative_frame(chunk_window)), lit(0.0)
    ) * decay(first_micros, time_micros)
    chunked = (
        with_chunk(observations, period_number("weather_time", span))
        .filter(is_plausible_temperature("temperature_2m"))
        .select(*LOCATION_KEY, CHUNK, unix_micros("weather_time").alias("at"), value)
        .withColumns(
            {
                "previous_at": lag(time_micros).over(chunk_window),
                "is_last": lead(time_micros).over(chunk_window).isNull(),
                "first_at": first(time_micros).over(cumulative_frame(chunk_window)),
                "first_value": first(value).over(cumulative_frame(chunk_window)),
            }
        )
        .withColumn("added", contribution)
    )

    location_window = Window.partitionBy(*LOCATION_KEY).orderBy(CHUNK)
    gap_decay = decay(lag(time_micros).over(location_window), first_micros)
    gain = gap_decay * lag("added").over(location_window) + (1 - gap_decay) * col(
        "first_value"
    )
    lookback_window = location_window.rangeBetween(
        -math.ceil(_HALF_LIVES_TO_ZERO * half_life / span), 0
    )
    initial_ema = aggregate(
        "gains",
        lit(0.0),
        lambda acc, chunk: acc + chunk["gain"] * decay(chunk["first_at"], first_micros),
    )
    initial_emas = (
        chunked.filter("is_last")
        .withColumn("gain", coalesce(gain, "first_value"))
        .withColumn(
            "gains", collect_list(struct("first_at", "gain")).over(lookback_window)
        )
        .select(*LOCATION_KEY, CHUNK, initial_ema.alias("opening"))
    )
    return chunked.join(initial_emas, [*LOCATION_KEY, CHUNK]).select(
        *LOCATION_KEY,
        timestamp_micros(time_micros).alias("weather_time"),
        value,
        (col("opening") * decay(first_micros, time_micros) + col("added")).alias(
            "smoothed"
        ),
    )
