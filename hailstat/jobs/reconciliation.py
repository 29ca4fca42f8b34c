"""Jobs that write the profitability table. Whole days are overwritten, so reruns are idempotent."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hailstat import runlog
from hailstat.functions.events import has_vehicle_day
from hailstat.operators import cost_files, profitability
from hailstat.operators.costs import current_message_costs
from hailstat.operators.days import filter_by_day, filter_by_matching_days
from hailstat.operators.reports import NoReportError
from hailstat.schemas import VEHICLE_DAY_KEY
from hailstat.session import cached, checkpointed
from hailstat.tables import OUTPUT_CHECKS, PROFITABILITY, UNBOOKED_COSTS
from hailstat.warehouse import Warehouse

STAGE = "reconciliation"


def reconcile_loaded(
    warehouse: Warehouse,
    telemetry: DataFrame,
    loaded_costs: DataFrame,
    day: int | None = None,
) -> None:
    """Reconcile one or all days with `loaded_costs`, quarantining records with no vehicle-day."""
    unbooked_costs = loaded_costs.filter(~has_vehicle_day())
    UNBOOKED_COSTS.replace_findings(
        warehouse, unbooked_costs, loaded_costs.select("record_id")
    )
    results = profitability.reconcile_loaded_costs(telemetry, loaded_costs, day)
    days = PROFITABILITY.days(warehouse) if day is None else [day]
    PROFITABILITY.replace_days(warehouse, results, days)


def reconcile_files(
    warehouse: Warehouse,
    telemetry: DataFrame,
    deliveries: DataFrame,
    day: int | None = None,
) -> int | None:
    """Reconcile one day with its cost files, defaulting to the latest day that has one.

    Returns the reconciled day, or None if there is no cost file to infer it from.
    """
    if day is None:
        day = cost_files.latest_file_day(deliveries)
    if day is None:
        runlog.record(STAGE, "no cost file yet", logging.WARNING)
        return None
    records = cost_files.extract_cost_records(cost_files.parse_deliveries(deliveries))
    reconcile_day(
        warehouse,
        telemetry,
        cost_files.current_file_costs(filter_by_day(records, day)),
        day,
    )
    return day


def reconcile_day(
    warehouse: Warehouse,
    telemetry: DataFrame,
    costs: DataFrame,
    day: int,
    required: bool = False,
) -> None:
    """Write one day's results and log the counts read back from the table.

    If no rows were written, raise `NoReportError` when `required`, otherwise log a warning.
    """
    results = profitability.reconcile(
        filter_by_day(telemetry, day), filter_by_day(costs, day)
    )
    PROFITABILITY.replace_days(warehouse, results, [day])
    totals = profitability.compute_daily_totals(
        filter_by_day(PROFITABILITY.read(warehouse), day)
    ).first()
    if totals is not None:
        runlog.record(STAGE, "day reconciled", **totals.asDict())
    elif required:
        raise NoReportError(f"reconciling day {day} gave no rows")
    else:
        runlog.record(STAGE, "no rows landed", logging.WARNING, sim_day=day)


def restate(warehouse: Warehouse, loaded_costs: DataFrame) -> DataFrame:
    """Apply `loaded_costs` from the topic to the published days and return the corrected rows.

    Only days in which an amount changes are rewritten, so a second run writes nothing.
    """
    published = PROFITABILITY.read(warehouse)
    with cached(current_message_costs(loaded_costs)) as late_costs:
        corrected = checkpointed(
            profitability.apply_cost_corrections(published, late_costs)
        )
    unchanged = filter_by_matching_days(published, corrected).join(
        corrected, list(VEHICLE_DAY_KEY), "left_anti"
    )
    PROFITABILITY.replace_days(
        warehouse, unchanged.unionByName(corrected.drop("old_net"))
    )
    return corrected


def check_output(warehouse: Warehouse, actual: DataFrame, expected: DataFrame) -> None:
    """Check `actual` against the `expected` vehicle-days, write findings and warn on empty days."""
    findings = profitability.check_report_completeness(actual, expected)
    empty_day_metrics = Observation()
    empty_day = when(~col("landed"), col("sim_day"))
    observed = findings.observe(
        empty_day_metrics,
        count(empty_day).alias("days"),
        F.min(empty_day).alias("first_day"),
        F.max(empty_day).alias("last_day"),
    )
    OUTPUT_CHECKS.replace_days(warehouse, observed, rebalance=False)
    if empty_day_metrics.get["days"]:
        runlog.record(STAGE, "no rows landed", logging.WARNING, **empty_day_metrics.get)
