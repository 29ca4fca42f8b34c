"""Commands that run a batch job once."""

from argparse import Namespace

from pyspark.sql import SparkSession

from hailstat.cli.options import (
    Commands,
    add_command,
    add_publish_option,
    serving_database,
)
from hailstat.jobs import archive, costs, derived, reconciliation
from hailstat.operators.cost_files import latest_file_day
from hailstat.operators.reports import NoReportError
from hailstat.serving import store
from hailstat.sources.dataset import read_table
from hailstat.sources.files import read_drop_folder, read_log_files
from hailstat.sources.topics import TELEMETRY_TOPIC, read_topic
from hailstat.tables import COST_RECORDS, SERVICE_ZONES
from hailstat.warehouse import BULK_LOAD, Warehouse


def add_commands(subparsers: Commands) -> None:
    """Register the ingestion, reconciliation, maintenance and publishing subcommands."""
    parser = add_command(subparsers, "import", import_history)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--dataset", help="take the archive, costs and zones from this dataset"
    )
    source.add_argument(
        "--from-database",
        action="store_true",
        help="take the archive from the serving database",
    )

    source = add_command(subparsers, "merge", merge).add_mutually_exclusive_group(
        required=True
    )
    source.add_argument(
        "--dataset", help="replay the messages recorded in this dataset"
    )
    source.add_argument(
        "--kafka", metavar="SERVERS", help="replay what these brokers still hold"
    )

    parser = add_command(subparsers, "reconcile", reconcile)
    parser.add_argument(
        "--cost-files", required=True, help="a cost file, a folder or a glob"
    )
    parser.add_argument(
        "--day", type=int, help="default: the day of the newest cost file"
    )
    add_publish_option(parser)

    add_publish_option(add_command(subparsers, "restate", restate))

    parser = add_command(subparsers, "close-day", close_day)
    parser.add_argument("--day", type=int, required=True)

    parser = add_command(subparsers, "validate-costs", validate_costs)
    parser.add_argument(
        "--cost-files", required=True, help="a cost file, a folder or a glob"
    )

    parser = add_command(subparsers, "load-logs", load_logs)
    parser.add_argument("--logs", required=True, help="a text file, a folder or a glob")
    parser.add_argument(
        "--batch",
        type=int,
        default=BULK_LOAD,
        help="a load replaces the one with the same number",
    )

    add_command(subparsers, "publish", publish)


def import_history(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the warehouse with historical telemetry and costs."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.from_database:
        archive.import_archive(warehouse, store.read_telemetry(serving_database(spark)))
    else:
        archive.import_archive(
            warehouse, read_table(spark, arguments.dataset, "raw_telemetry")
        )
        costs.import_costs(
            warehouse, read_table(spark, arguments.dataset, "daily_costs")
        )
        SERVICE_ZONES.import_rows(
            warehouse, read_table(spark, arguments.dataset, "service_zones")
        )


def merge(spark: SparkSession, arguments: Namespace) -> None:
    """Repair the archive by replaying the telemetry topic and inserting only missing events."""
    if arguments.kafka is None:
        messages = read_table(spark, arguments.dataset, "telemetry_messages")
    else:
        messages = read_topic(spark, arguments.kafka, TELEMETRY_TOPIC)
    archive.merge_messages(Warehouse(spark, arguments.warehouse), messages)


def reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Reconcile one day's archived fares with its cost files, overwriting that day's report."""
    warehouse = Warehouse(spark, arguments.warehouse)
    database = serving_database(spark) if arguments.publish else None
    files = read_drop_folder(spark, arguments.cost_files)
    day = latest_file_day(files) if arguments.day is None else arguments.day
    if day is None:
        raise NoReportError(f"there is no usable cost file in {arguments.cost_files}")
    reconciliation.reconcile_files(
        warehouse, archive.read_day(warehouse, day), files, day
    )
    if database is not None:
        store.publish_report(warehouse, database, day)


def restate(spark: SparkSession, arguments: Namespace) -> None:
    """Apply corrections from the cost topic to previously reported days."""
    warehouse = Warehouse(spark, arguments.warehouse)
    database = serving_database(spark) if arguments.publish else None
    corrected = reconciliation.restate(warehouse, COST_RECORDS.read(warehouse))
    if database is not None:
        store.publish_days_of(warehouse, database, corrected)


def close_day(spark: SparkSession, arguments: Namespace) -> None:
    """Compact small streaming files, then write a completed day's deduplicated data and summary."""
    warehouse = Warehouse(spark, arguments.warehouse)
    archive.compact_small_files(warehouse, arguments.day)
    telemetry = archive.read_day(warehouse, arguments.day)
    archive.compact(warehouse, telemetry)
    derived.summarize_days(warehouse, telemetry)


def validate_costs(spark: SparkSession, arguments: Namespace) -> None:
    """Validate cost files against the data contract and store all violations."""
    files = read_drop_folder(spark, arguments.cost_files)
    costs.validate_files(Warehouse(spark, arguments.warehouse), files)


def load_logs(spark: SparkSession, arguments: Namespace) -> None:
    """Load the services' console output into the typed log table."""
    lines = read_log_files(spark, arguments.logs)
    derived.load_logs(Warehouse(spark, arguments.warehouse), lines, arguments.batch)


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Sync live metrics, alerts and reports to the serving database."""
    warehouse = Warehouse(spark, arguments.warehouse)
    database = serving_database(spark)
    store.publish_live_tables(warehouse, database)
    store.publish_report(warehouse, database)
