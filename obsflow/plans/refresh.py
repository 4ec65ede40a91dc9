"""Orchestration of jobs that span multiple layers."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from obsflow.operators.checks import layer_row_counts
from obsflow.operators.reuse import materialize
from obsflow.plans.bronze import start_bronze
from obsflow.plans.export import export_changes
from obsflow.plans.gold import update_gold
from obsflow.plans.ingest import InvalidPayloadError, start_ingest
from obsflow.plans.layers import Lake
from obsflow.plans.silver import start_silver
from obsflow.streaming.runner import NO_TRIGGER_DELAY, AVAILABLE_NOW, StreamJob

logger = logging.getLogger(__name__)


def refresh_layers(
    lake: Lake,
    run_time: datetime | None = None,
    validation_mode: str = "each",
    on_stage_done: Callable[[str], object] = lambda stage: logger.info(
        "Refreshed: %s", stage
    ),
) -> int:
    """Process new responses through the topic, bronze, silver and gold into the serving table.

    A failing stage raises, so downstream stages do not run. Each stage resumes from its own
    checkpoint, which makes the refresh incremental and safe to rerun. Returns the number of
    serving rows affected. ``validation_mode`` is passed to :func:`start_ingest` as ``gate``, and
    ``on_stage_done`` is called with the name of each completed stage.
    """
    checkpoint = lake.checkpoint
    with lake.responses.backlog(checkpoint_dir := checkpoint("ingest")) as responses:
        start_ingest(
            responses,
            lake.topic,
            lake.failures,
            checkpoint_dir,
            AVAILABLE_NOW,
            gate=validation_mode,
        ).wait()
    on_stage_done("ingest")
    with lake.topic.backlog(checkpoint_dir := checkpoint("bronze")) as topic:
        start_bronze(topic, lake.bronze, checkpoint_dir, AVAILABLE_NOW).wait()
    on_stage_done("bronze")
    with lake.bronze.backlog(checkpoint_dir := checkpoint("silver")) as bronze:
        start_silver(
            bronze, lake.silver, checkpoint_dir, AVAILABLE_NOW, lake.feed
        ).wait()
    on_stage_done("silver")
    update_gold(lake.silver, lake.gold, checkpoint("gold"), run_time, lake.feed)
    on_stage_done("gold")
    affected_count = export_changes(
        lake.gold, lake.serving, checkpoint("export"), lake.feed.zone
    )
    on_stage_done("serving")
    return affected_count


def refresh_with_report(
    lake: Lake, run_time: datetime | None = None, validation_mode: str = "each"
) -> DataFrame:
    """Refresh the layers and return each ``stage`` with its ``state`` and stored ``row_count``.

    Every stage is ``done`` unless payload validation aborts the refresh, in which case ingest is
    ``failed`` and the rest are ``skipped``. Any other exception propagates.
    """
    completed = []
    try:
        refresh_layers(lake, run_time, validation_mode, completed.append)
    except InvalidPayloadError as error:
        logger.error("%s", error)
    targets = {
        "ingest": lake.topic,
        "bronze": lake.bronze,
        "silver": lake.silver,
        "gold": lake.gold,
        "serving": lake.serving,
    }
    counts = layer_row_counts({stage: table.read() for stage, table in targets.items()})
    stage = col("layer")
    state = (
        when(stage.isin(completed), "done")
        .when(stage == "ingest", "failed")
        .otherwise("skipped")
    )
    report = counts.select(stage.alias("stage"), state.alias("state"), "row_count")
    return materialize(report, "refresh-report")


@contextmanager
def topic_to_silver(
    lake: Lake, interval: timedelta = NO_TRIGGER_DELAY
) -> Iterator[tuple[StreamJob, StreamJob]]:
    """Run the bronze and silver streams concurrently until the context exits."""
    checkpoint = lake.checkpoint
    # Start the reader first so the two streams do not race to create a missing bronze log.
    with (
        start_silver(
            lake.bronze,
            lake.silver,
            checkpoint("silver"),
            feed=lake.feed,
            interval=interval,
        ) as silver_job,
        start_bronze(
            lake.topic, lake.bronze, checkpoint("bronze"), interval=interval
        ) as bronze_job,
    ):
        yield bronze_job, silver_job
