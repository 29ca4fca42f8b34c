"""Command-line interface. Run `hailstat <command> --help` for usage."""

import argparse
import sys
from collections.abc import Sequence

from hailstat import runlog
from hailstat.cli import batch, live, lookup
from hailstat.cli.options import UsageError, name_and_value
from hailstat.operators.reports import NoReportError
from hailstat.session import build_session
from hailstat.sources.feeds import MissingFeedError
from hailstat.streaming.runner import StreamConflictError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a day has no report, and 2 for usage errors."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    runlog.configure_logging(sys.stderr)
    spark = build_session(
        f"hailstat-{arguments.command}", settings=dict(arguments.conf)
    )
    try:
        arguments.run(spark, arguments)
    except (UsageError, MissingFeedError, StreamConflictError) as error:
        parser.error(str(error))
    except NoReportError as error:
        print(f"hailstat: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="hailstat",
        description="Utilization, alerts and profitability of a ride-hailing fleet.",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=name_and_value,
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (live, batch, lookup):
        module.add_commands(subparsers)
    return parser
