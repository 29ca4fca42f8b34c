"""Commands that run streaming jobs on the live feeds."""

from argparse import ArgumentParser, Namespace
from collections.abc import Iterator
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hailstat.cli.options import (
    Commands,
    UsageError,
    add_command,
    add_publish_option,
    name_and_value,
    serving_database,
)
from hailstat.jobs.costs import collect_deliveries
from hailstat.operators.alerts import AlertRules
from hailstat.serving import store
from hailstat.sources.feeds import Feeds
from hailstat.sources.jdbc import Database
from hailstat.streaming import alerting, costs, health, hygiene, ingest, live_views
from hailstat.streaming.catch_up import start_catch_up
from hailstat.streaming.clocks import wall_clock
from hailstat.streaming.runner import stopping
from hailstat.warehouse import Warehouse

# Job name -> (start function, *input feeds, names of the settings it accepts).
STREAM_JOBS = {
    "speed-layer": (ingest.start_speed_layer, Feeds.telemetry, ["every"]),
    "archiver": (ingest.start_archiver, Feeds.telemetry, ["every"]),
    "alert-watcher": (
        alerting.start_alert_watcher,
        Feeds.telemetry,
        ["every", "rules", "clock"],
    ),
    "watchdog": (alerting.start_watchdog, Feeds.telemetry, ["rules"]),
    "idle-alerts": (
        alerting.start_event_time_idle_alerts,
        Feeds.telemetry,
        ["every", "threshold"],
    ),
    "deduplication": (hygiene.start_deduplication, Feeds.telemetry, ["every"]),
    "stragglers": (hygiene.start_straggler_routing, Feeds.telemetry, ["every"]),
    "minute-metrics": (live_views.start_minute_metrics, Feeds.telemetry, ["every"]),
    "vehicle-state": (live_views.start_vehicle_state, Feeds.telemetry, ["every"]),
    "trip-totals": (live_views.start_trip_totals, Feeds.telemetry, ["every"]),
    "margins": (live_views.start_live_margins, Feeds.telemetry, ["every"]),
    "heartbeat": (health.start_heartbeat, Feeds.telemetry, ["every", "limit"]),
    "cost-feed": (costs.start_cost_feed, Feeds.costs, ["every"]),
    "reconciler": (
        costs.start_reconciliation_on_arrival,
        Feeds.deliveries,
        ["every", "database", "files_overwrite"],
    ),
    "catch-up": (start_catch_up, Feeds.telemetry, Feeds.costs, ["every", "database"]),
}


def add_commands(subparsers: Commands) -> None:
    """Register the `stream` and `day-cycle` subcommands."""
    parser = add_command(subparsers, "stream", stream)
    parser.add_argument(
        "jobs", nargs="+", choices=STREAM_JOBS, metavar="JOB", help="%(choices)s"
    )
    _add_feed_options(parser)
    add_publish_option(parser)
    parser.add_argument(
        "--every",
        help='keep running with this trigger, such as "10 seconds"; default: catch up and end',
    )
    parser.add_argument(
        "--idle-seconds",
        type=float,
        default=AlertRules.idle_seconds,
        help="alert when a vehicle is idle for longer (default: %(default)s)",
    )
    parser.add_argument(
        "--silence-seconds",
        type=float,
        default=AlertRules.silence_seconds,
        help="alert when nothing arrives for longer (default: %(default)s)",
    )
    parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="let alert-watcher store no-data alerts while an outage lasts; needs --every",
    )
    parser.add_argument(
        "--files-overwrite",
        action="store_true",
        help="let reconciler withdraw a cost file's records when it is written anew",
    )

    parser = add_command(subparsers, "day-cycle", day_cycle)
    _add_feed_options(parser)
    add_publish_option(parser)


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run streaming jobs concurrently and record their health. If one fails, all are stopped."""
    if {"speed-layer", "archiver"} <= set(arguments.jobs):
        raise UsageError(
            "speed-layer does the archiver's work too; name only one of them"
        )
    if arguments.wall_clock and arguments.every is None:
        raise UsageError("--wall-clock is for streams that keep running; add --every")
    warehouse = Warehouse(spark, arguments.warehouse)
    database = serving_database(spark) if arguments.publish else None
    publish = (
        partial(store.publish_live_tables, warehouse, database) if database else None
    )
    with stopping(_start_queries(warehouse, database, arguments)) as queries:
        health.supervise(queries, warehouse, after_progress=publish)


def day_cycle(spark: SparkSession, arguments: Namespace) -> None:
    """Process the backlog of both topics, then reconcile the latest day with cost data."""
    warehouse = Warehouse(spark, arguments.warehouse)
    feeds = _create_feeds(spark, arguments)
    database = serving_database(spark) if arguments.publish else None
    day = costs.run_day_cycle(feeds.telemetry(), feeds.costs(), warehouse)
    if database is not None and day is not None:
        store.publish_report(warehouse, database, day)


def _start_queries(
    warehouse: Warehouse, database: Database | None, arguments: Namespace
) -> Iterator[StreamingQuery]:
    if "reconciler" in arguments.jobs and arguments.drop_folder is not None:
        collect_deliveries(warehouse, arguments.drop_folder)
        if arguments.every is not None:
            yield costs.start_drop_collector(
                arguments.drop_folder, warehouse, arguments.every
            )

    settings = {
        "every": arguments.every,
        "rules": AlertRules(arguments.idle_seconds, arguments.silence_seconds),
        "threshold": arguments.idle_seconds,
        "limit": arguments.silence_seconds,
        "database": database,
        "clock": wall_clock(warehouse.spark) if arguments.wall_clock else None,
        "files_overwrite": arguments.files_overwrite,
    }
    for job in arguments.jobs:
        start_query, *feeds, setting_names = STREAM_JOBS[job]
        sources = [feed(_create_feeds(warehouse.spark, arguments)) for feed in feeds]
        yield start_query(
            *sources, warehouse, **{name: settings[name] for name in setting_names}
        )


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="read the topics from these brokers"
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
        help="an option of Spark's Kafka source; may be repeated",
    )
    parser.add_argument("--drop-folder", help="pick up cost files below this folder")
    parser.add_argument(
        "--dataset", help="take the feeds not named otherwise from this dataset"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a dataset in batches of this many files",
    )


def _create_feeds(spark: SparkSession, arguments: Namespace) -> Feeds:
    return Feeds(
        spark,
        data_dir=arguments.dataset,
        kafka_servers=arguments.kafka,
        collected_in=None if arguments.drop_folder is None else arguments.warehouse,
        kafka_options=dict(arguments.kafka_option),
        files_per_batch=arguments.files_per_batch,
    )
