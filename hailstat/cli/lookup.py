"""Query commands. They print JSON Lines, or write Parquet for large results."""

import argparse
import inspect
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from hailstat.cli.options import Commands, UsageError, add_command, name_and_value
from hailstat.operators.reports import PAGE_ROWS
from hailstat.plans import catalog
from hailstat.serving import reads, store
from hailstat.warehouse import Warehouse


def add_commands(subparsers: Commands) -> None:
    """Register the `show`, `sql` and `query` subcommands."""
    parser = add_command(subparsers, "show", show)
    parser.add_argument("view", choices=["utilization", "alerts", "report", "overview"])
    parser.add_argument("--zone", help="for utilization; default: all zones")
    parser.add_argument("--day", type=int, help="for the report; default: the latest")
    _add_output_options(parser)

    parser = add_command(subparsers, "sql", sql)
    parser.add_argument(
        "statement", help="such as: SELECT count(*) FROM pipeline_alerts"
    )
    _add_output_options(parser)

    queries = catalog()
    parser = add_command(subparsers, "query", query, needs_warehouse=False)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--dataset", help="the folder of the input tables; default: the warehouse"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
        help="a parameter of the query, such as day=5; may be repeated",
    )
    _add_output_options(parser)


def show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read live utilization, alerts, a day's report or the fleet overview from the warehouse."""
    warehouse = Warehouse(spark, arguments.warehouse)
    page_size = PAGE_ROWS if arguments.limit is None else arguments.limit
    match arguments.view:
        case "utilization":
            df = reads.utilization(warehouse, arguments.zone, page_size).orderBy(
                "row_no"
            )
        case "alerts":
            df = reads.alerts(warehouse, page_size).orderBy("row_no")
        case "report":
            df = reads.report(warehouse, arguments.day).orderBy("row_no")
        case _:
            df = reads.overview(warehouse).orderBy("vehicle_id")
    _output_results(df, arguments)


def sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse, using the same table names as the serving database."""
    store.create_views(Warehouse(spark, arguments.warehouse))
    _output_results(spark.sql(arguments.statement), arguments)


def query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a predefined query. Any output tables are written to the warehouse, if one is given."""
    query_fn = catalog()[arguments.name]
    data_dir = arguments.dataset or arguments.warehouse
    if data_dir is None:
        raise UsageError("name a dataset or a warehouse to read")
    signature = inspect.signature(query_fn)
    parameters = {name: _parse_value(value) for name, value in arguments.set}
    if arguments.warehouse is not None and "warehouse" in signature.parameters:
        parameters["warehouse"] = Warehouse(spark, arguments.warehouse)
    try:
        signature.bind(spark, data_dir, **parameters)
    except TypeError as error:
        raise UsageError(f"{arguments.name} {error}") from error
    _output_results(query_fn(spark, data_dir, **parameters), arguments)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--limit",
        type=int,
        help=f"rows to print; default: all, but the newest {PAGE_ROWS} of utilization and alerts",
    )
    parser.add_argument(
        "--output", help="write the whole answer to this new Parquet folder"
    )


def _output_results(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output is not None:
        rows.write.parquet(arguments.output)
        return
    json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
    lines = rows.select(json_col)
    limit = arguments.limit
    for (line,) in lines.toLocalIterator() if limit is None else lines.take(limit):
        print(line)


def _parse_value(text: str) -> object:
    """Parse a JSON value, such as a number, boolean or `null`; fall back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text
