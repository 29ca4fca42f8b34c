"""Ready-made queries: functions of a session and a dataset folder that return a DataFrame.

Each wires the dataset's tables to operators or jobs. One that runs a job returns what the job
wrote. It writes to the `warehouse` it is given, or else to a new one in the shared checkpoint
folder.

Beside each module lies a `_sql` module that states the same results in DuckDB's SQL, in a constant
named after the query. The tests hold every query against it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hailstat.plans import alerts, costs, health, profitability, trips, utilization

MODULES = (utilization, trips, costs, profitability, alerts, health)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """All queries by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
