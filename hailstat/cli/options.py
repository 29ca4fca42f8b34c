"""Options and helpers shared by the CLI commands."""

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from hailstat.sources.jdbc import SETTINGS_PREFIX, Database

Command = Callable[[SparkSession, argparse.Namespace], None]
Commands = argparse._SubParsersAction


class UsageError(Exception):
    """Raised when the arguments parse successfully but form an invalid combination."""


def add_command(
    subparsers: Commands, name: str, handler: Command, needs_warehouse: bool = True
) -> argparse.ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--warehouse",
        required=needs_warehouse,
        help="the folder of the tables and checkpoints",
    )
    return parser


def add_publish_option(parser: argparse.ArgumentParser) -> None:
    """Add the `--publish` flag, which copies a command's output to the serving database."""
    parser.add_argument(
        "--publish",
        action="store_true",
        help="also write the results to the serving database",
    )


def serving_database(spark: SparkSession) -> Database:
    """Return the serving database configured on the Spark session."""
    database = Database.from_settings(spark)
    if database is None:
        raise UsageError(
            f"name the serving database in the setting {SETTINGS_PREFIX}url"
        )
    return database


def name_and_value(text: str) -> tuple[str, str]:
    """Split an argument of the form NAME=VALUE."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
