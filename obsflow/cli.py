"""Run weather lake jobs, or run a query against a lake or a dataset of captured tables."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import batched
from zoneinfo import available_timezones

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsflow import schemas
from obsflow.operators.reuse import materialize
from obsflow.plans import bronze, export, fetch, gold, ingest, silver
from obsflow.plans.audit import audit_layers
from obsflow.plans.layers import PERIODS, Lake, resolve_lake_settings
from obsflow.plans.refresh import refresh_layers, topic_to_silver
from obsflow.plans.runs import run_polls
from obsflow.plans.views import VIEWS, start_view
from obsflow.queries.catalog import all_queries, settings_of
from obsflow.queries.datasets import run_with_conflict_retry
from obsflow.session import build_session
from obsflow.sources.files import read_parquet
from obsflow.sources.jdbc import Database, JdbcServingTable
from obsflow.sources.topics import KafkaTopic
from obsflow.streaming.runner import CONTINUOUS, RUN_MODES, StreamJob, validate_run_mode
from obsflow.weather import TIMEZONE

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

_SHOWN_ROWS = 100


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    servers = getattr(args, "kafka_servers", None)
    database = getattr(args, "database", None)
    max_messages = getattr(args, "max_batch_messages", None)
    feed, layout = resolve_lake_settings(
        spark,
        args.lake,
        zone=args.zone,
        period=args.partition_by,
        table_format=args.table_format,
    )
    lake = Lake(
        spark,
        args.lake,
        feed,
        layout,
        topic=(
            KafkaTopic(spark, servers, max_batch_messages=max_messages)
            if servers
            else None
        ),
        serving=JdbcServingTable(spark, database) if database else None,
        max_batch_files=args.max_batch_files,
    )
    if args.command != "audit":
        lake.record_settings()
    return lake


def _await_streams(*jobs: StreamJob) -> None:
    """Block until any stream terminates, or exit on SIGINT or SIGTERM.

    The handler only records the signal, which is checked between waits, so no Spark call is
    interrupted and every stream can finish its current micro-batch.
    """
    received_signals = []
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda signum, _frame: received_signals.append(signum))
    while not any(job.wait(seconds=1) for job in jobs):
        if received_signals:
            logger.info("Stopping on %s", signal.Signals(received_signals[0]).name)
            raise SystemExit(128 + received_signals[0])


def _output_report(report: DataFrame, output: str | None) -> None:
    """Write the report as Parquet to a new ``output`` directory, or print all rows in pages."""
    if output:
        report.write.parquet(output)
        return
    stringified = report.select(*(col(name).cast("string") for name in report.columns))
    for page in batched(stringified.toLocalIterator(), _SHOWN_ROWS):
        print(
            pd.DataFrame(page, columns=report.columns).fillna("").to_string(index=False)
        )


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Poll the weather service for every site, store the responses, and fail on an outage."""
    sites = read_parquet(spark, schemas.SITES, args.sites)
    service = fetch.WeatherService(args.url, tasks=args.tasks)
    attempts = fetch.fetch_observations(
        sites, service, _build_lake(spark, args).responses, args.run_time
    )
    fetch.check_fetch(attempts, args.failing_share)


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Poll every site and publish directly; store alerts and a run log, and fail on an outage."""
    lake = _build_lake(spark, args)
    sites = read_parquet(spark, schemas.SITES, args.sites)
    responder = fetch.live_responder(
        sites, fetch.WeatherService(args.url, tasks=args.tasks)
    )
    polls = fetch.build_scheduled_polls(sites, args.run_time)
    run_name = fetch.run_name(args.run_time)
    run_polls(
        polls, responder, lake.topic, lake.alerts, lake.runs, lake.attempts, run_name
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Publish the accepted responses to the topic."""
    lake = _build_lake(spark, args)
    checkpoint = lake.checkpoint("ingest")
    with ingest.start_ingest(
        lake.responses,
        lake.topic,
        lake.failures,
        checkpoint,
        args.mode,
        args.interval,
        args.gate,
    ) as job:
        _await_streams(job)


def _bronze(spark: SparkSession, args: Arguments) -> None:
    """Append the topic's messages to bronze."""
    lake = _build_lake(spark, args)
    checkpoint = lake.checkpoint("bronze")
    with bronze.start_bronze(
        lake.topic, lake.bronze, checkpoint, args.mode, args.interval
    ) as job:
        _await_streams(job)


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Upsert valid bronze messages into silver."""
    lake = _build_lake(spark, args)
    checkpoint = args.checkpoint or lake.checkpoint("silver")
    with silver.start_silver(
        lake.bronze,
        lake.silver,
        checkpoint,
        args.mode,
        lake.feed,
        args.strict,
        args.interval,
        changes=lake.silver_changes if args.change_feed else None,
    ) as job:
        _await_streams(job)


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run the bronze and silver streams concurrently until stopped."""
    with topic_to_silver(_build_lake(spark, args), args.interval) as jobs:
        _await_streams(*jobs)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Compute hourly metrics over all of silver and merge them into gold."""
    lake = _build_lake(spark, args)
    gold.merge_hours_concurrently(lake.silver, lake.gold, args.run_time, lake.feed)
    gold.log_earliest_rows(lake.gold, lake.feed)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Copy all of gold to the serving table."""
    lake = _build_lake(spark, args)
    lake.gold.read_beside_writer(
        lambda df: export.export_gold(df, lake.serving, lake.feed.zone)
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, bronze, silver, gold and export once, incrementally."""
    refresh_layers(_build_lake(spark, args), args.run_time, args.gate)


def _view(spark: SparkSession, args: Arguments) -> None:
    """Maintain a streaming view of the lake, and show it when the stream terminates."""
    settings = (
        {"sites": read_parquet(spark, schemas.SITES, args.sites)} if args.sites else {}
    )
    view, job = start_view(
        _build_lake(spark, args), args.name, args.mode, args.interval, **settings
    )
    with job:
        _await_streams(job)
    view.read().show(_SHOWN_ROWS, truncate=False)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Show row counts, plus silver's schema, earliest rows and duplicate keys."""
    lake = _build_lake(spark, args)

    def run_audit(observations: DataFrame) -> DataFrame:
        return materialize(audit_layers(lake.bronze.read(), observations), "audit")

    report = lake.silver.read_beside_writer(run_audit)
    _output_report(
        report.orderBy(report.section == "duplicate", "section", "line_number"),
        args.report,
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Backfill topic messages that are missing from bronze."""
    lake = _build_lake(spark, args)
    bronze.catch_up(lake.topic.read(), lake.bronze).groupBy("fills_hole").count().show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact bronze into deduplicated daily partitions."""
    _output_report(
        bronze.compact(_build_lake(spark, args).bronze.read(), args.output, args.since),
        args.report,
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine new bronze messages that silver rejects, with the rules they violate."""
    lake = _build_lake(spark, args)
    silver.quarantine_new_rejects(
        lake.bronze, lake.quarantine, lake.checkpoint("quarantine"), lake.feed
    )


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Reprocess messages rejected only for their number formatting and merge them into silver."""
    lake = _build_lake(spark, args)
    _output_report(
        silver.redrive_rejected(lake.bronze.read(), lake.silver, lake.feed), args.report
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Merge late observations into silver and recompute the affected gold hours."""
    lake = _build_lake(spark, args)
    late_observations = read_parquet(spark, schemas.SILVER, args.readings)
    gold.apply_late_data(
        late_observations, lake.silver, lake.gold, args.run_time, lake.feed
    )


def _rebuild_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild gold from bronze."""
    lake = _build_lake(spark, args)
    gold.rebuild_gold(lake.bronze.read(), lake.gold, args.run_time, lake.feed)


def _load_exports(spark: SparkSession, args: Arguments) -> None:
    """Load a backlog of staged exports into the serving table, each one atomically."""
    backlog = read_parquet(spark, schemas.STAGED_EXPORTS, args.backlog)
    export.apply_staged_exports(backlog, _build_lake(spark, args).serving)


def _republish(spark: SparkSession, args: Arguments) -> None:
    """Publish all of silver to the topic."""
    lake = _build_lake(spark, args)
    ingest.republish_observations(lake.silver.read(), lake.topic, lake.feed.zone)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a lake or a dataset, and show or store its result."""
    result = run_with_conflict_retry(
        partial(all_queries()[args.name], **args.settings), spark, args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_SHOWN_ROWS)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"Expected true or false, not {text!r}")
    return text.lower() == "true"


def _parse_query_settings(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into query arguments, casting each to the type of its default."""
    defaults = settings_of(all_queries()[name])
    settings = {}
    for assignment in assignments:
        setting, _, raw_value = assignment.partition("=")
        if setting not in defaults:
            raise ValueError(
                f"{name} takes {', '.join(defaults) or 'no settings'}, not {setting}"
            )
        value_type = type(defaults[setting])
        settings[setting] = {datetime: _parse_timestamp, bool: _parse_bool}.get(
            value_type, value_type
        )(raw_value)
    return settings


def _format_query_list() -> str:
    lines = []
    for name, query in all_queries().items():
        settings = (
            f" [{setting}={default}]" for setting, default in settings_of(query).items()
        )
        lines += [name + "".join(settings), f"    {inspect.getdoc(query)}"]
    return "\n".join(lines)


def _option_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*names, **kwargs)
    return parser


def _mode_option(env_var: str) -> argparse.ArgumentParser:
    choices = " or ".join(RUN_MODES)
    default = os.environ.get(env_var, CONTINUOUS)
    return _option_parser(
        "--mode", default=default, help=f"{choices} (default: ${env_var} or the first)"
    )


def _lake_options() -> argparse.ArgumentParser:
    parser = _option_parser(
        "--lake", required=True, help="the folder that holds all layers"
    )
    new_lake_group = parser.add_argument_group(
        "settings of a new lake, which it then keeps"
    )
    new_lake_group.add_argument(
        "--zone", help=f"the feed's time zone (default: {TIMEZONE})"
    )
    new_lake_group.add_argument(
        "--partition-by", choices=PERIODS, help="of tables (default: day)"
    )
    new_lake_group.add_argument(
        "--table-format", help="of tables, such as delta (default: parquet)"
    )
    parser.add_argument(
        "--max-batch-files", type=int, help="raw log files per micro-batch"
    )
    return parser


def _kafka_options() -> argparse.ArgumentParser:
    parser = _option_parser(
        "--kafka-servers",
        default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS"),
        help="use this broker and not a folder (default: $KAFKA_BOOTSTRAP_SERVERS)",
    )
    parser.add_argument(
        "--max-batch-messages", type=int, help="broker messages per micro-batch"
    )
    return parser


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="obsflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> None:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents), **kwargs
        )
        subparser.set_defaults(run=handler)

    lake, kafka = _lake_options(), _kafka_options()
    database = _option_parser(
        "--database",
        action="store_true",
        help="serve from the database in $WEATHER_DB_*",
    )
    run_time = _option_parser(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time (default: now)",
    )
    interval = _option_parser(
        "--interval",
        type=_parse_seconds,
        default="10",
        help="least seconds per batch (default: 10)",
    )
    silver_options = _option_parser(
        "--checkpoint",
        default=os.environ.get("SILVER_CHECKPOINT_PATH"),
        help="a fresh folder replays the raw log (default: $SILVER_CHECKPOINT_PATH)",
    )
    silver_options.add_argument(
        "--strict", action="store_true", help="fail on an unreadable time"
    )
    silver_options.add_argument(
        "--change-feed", action="store_true", help="log what each batch changes"
    )
    service = _option_parser(
        "--url", required=True, help="the forecast endpoint of the service"
    )
    service.add_argument(
        "--sites", required=True, help="Parquet table of the sites to poll"
    )
    service.add_argument(
        "--tasks", type=int, help="parallel tasks (default: one for each core)"
    )
    failure_threshold = _option_parser(
        "--failing-share",
        type=float,
        default=1.0,
        help="fail if so many sites do (default: 1)",
    )
    gate = _option_parser(
        "--gate",
        choices=ingest.GATES,
        default="each",
        help="what one bad response holds back",
    )
    report = _option_parser(
        "--report", help="a new folder for the report as Parquet (default: print it)"
    )
    compact_options = _option_parser("--output", required=True, help="the new log")
    compact_options.add_argument(
        "--since", type=date.fromisoformat, help="the first UTC date to rewrite"
    )
    view = _option_parser("name", choices=VIEWS)
    view.add_argument("--sites", help="Parquet table of the sites, for site-api-health")
    readings = _option_parser(
        "--readings", required=True, help="Parquet table of flat observations"
    )
    backlog = _option_parser(
        "--backlog", required=True, help="Parquet table of staged exports"
    )
    query = _option_parser("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder of the lake or dataset"
    )
    query.add_argument("--output", help="a new folder for the result as Parquet")
    query.add_argument(
        "--set",
        dest="settings",
        action="append",
        metavar="NAME=VALUE",
        help="a query's setting",
    )

    add_command("fetch", _fetch, lake, service, failure_threshold, run_time)
    add_command("poll", _poll, lake, kafka, service, run_time)
    add_command(
        "ingest", _ingest, lake, kafka, gate, interval, _mode_option("INGEST_RUN_MODE")
    )
    add_command(
        "bronze", _bronze, lake, kafka, interval, _mode_option("BRONZE_RUN_MODE")
    )
    add_command(
        "silver",
        _silver,
        lake,
        silver_options,
        interval,
        _mode_option("SILVER_RUN_MODE"),
    )
    add_command("gold", _gold, lake, run_time)
    add_command("export", _export, lake, database)
    add_command("refresh", _refresh, lake, kafka, gate, database, run_time)
    add_command("follow", _follow, lake, kafka, interval)
    add_command(
        "view", _view, view, lake, kafka, interval, _mode_option("VIEW_RUN_MODE")
    )
    add_command("audit", _audit, lake, report)
    add_command("catch-up", _catch_up, lake, kafka)
    add_command("compact", _compact, lake, compact_options, report)
    add_command("quarantine", _quarantine, lake)
    add_command("redrive", _redrive, lake, report)
    add_command("repair", _repair, lake, run_time, readings)
    add_command("rebuild-gold", _rebuild_gold, lake, run_time)
    add_command("load-exports", _load_exports, lake, database, backlog)
    add_command("republish", _republish, lake, kafka)
    raw_formatter = argparse.RawDescriptionHelpFormatter
    add_command(
        "query",
        _query,
        query,
        epilog=_format_query_list(),
        formatter_class=raw_formatter,
    )
    return parser


def _check_settings(args: Arguments) -> None:
    validate_run_mode(getattr(args, "mode", CONTINUOUS))
    if getattr(args, "database", False):
        args.database = Database.from_environment()
    if getattr(args, "zone", None) and args.zone not in available_timezones():
        raise ValueError(f"Unknown time zone: {args.zone}")
    if args.command == "query":
        args.settings = _parse_query_settings(args.name, args.settings or [])
    if args.command == "view" and bool(args.sites) != (args.name == "site-api-health"):
        raise ValueError("site-api-health needs --sites, and no other view takes it")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        _check_settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("obsflow").setLevel(logging.INFO)
    args.run(build_session(args.command), args)
