"""Reconcile fares with costs per vehicle and day, and validate the result.

Both sides are reduced to one row per vehicle-day before the join. High-volume vehicles are
aggregated map-side, and duplicate cost records can't fan out the join and inflate fares.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    some,
    struct,
    when,
)

from hailstat.functions.events import has_vehicle_day
from hailstat.functions.money import cents, exact_sum, from_cents
from hailstat.functions.numbers import coalesce_zero
from hailstat.operators.costs import current_costs
from hailstat.operators.days import filter_by_day, filter_by_matching_days
from hailstat.schemas import VEHICLE_DAY_KEY

BILLED_COST_COLUMNS = ("fuel_cost", "maintenance_cost")


def reconcile(telemetry: DataFrame, costs: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute net profit per vehicle-day with reports or current `costs`; a missing side counts as 0.

    `extra_cols` names additional columns of `costs` to include in the result.
    """
    grouped_reports = telemetry.filter(has_vehicle_day()).groupBy(*VEHICLE_DAY_KEY)
    fares = grouped_reports.agg(exact_sum("fare").alias("total_fare"))
    return _compute_net_profit(_join_costs(fares, costs, *extra_cols), *extra_cols)


def reconcile_loaded_costs(
    telemetry: DataFrame, loaded_costs: DataFrame, day: int | None = None
) -> DataFrame:
    """Reconcile one or all days using the most recently received cost record per vehicle-day."""
    if day is not None:
        telemetry = filter_by_day(telemetry, day)
        loaded_costs = filter_by_day(loaded_costs, day)
    return reconcile(telemetry, current_costs(loaded_costs, *BILLED_COST_COLUMNS))


def compute_daily_totals(profitability: DataFrame) -> DataFrame:
    """Compute fleet-wide totals for each reconciled day."""
    return profitability.groupBy("sim_day").agg(
        *_vehicle_count_aggregates(),
        *(
            exact_sum(name).alias(name)
            for name in ("total_fare", "total_cost", "net_profit")
        ),
    )


def filter_losses(profitability: DataFrame) -> DataFrame:
    """Return the unprofitable vehicle-days."""
    return profitability.filter("unprofitable").select(
        *VEHICLE_DAY_KEY, "total_fare", "total_cost", "net_profit"
    )


def compute_profit_by_zone(telemetry: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute daily profit per zone, attributing each vehicle-day to its most frequent zone."""
    per_zone = (
        telemetry.filter(has_vehicle_day())
        .groupBy(*VEHICLE_DAY_KEY, "zone")
        .agg(count("*").alias("reports"), exact_sum("fare").alias("fare"))
    )
    zone_sort_key = struct(isnull("zone"), -col("reports"), "zone")
    fares = per_zone.groupBy(*VEHICLE_DAY_KEY).agg(
        min_by("zone", zone_sort_key).alias("zone"),
        exact_sum("fare").alias("total_fare"),
    )
    return (
        _compute_net_profit(_join_costs(fares, costs), "zone")
        .groupBy("sim_day", "zone")
        .agg(*_vehicle_count_aggregates(), exact_sum("net_profit").alias("net_profit"))
    )


def apply_cost_corrections(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """Recompute profit from published fares and corrected costs; `old_net` holds the prior value.

    `corrections` has one row per vehicle-day. Corrections for unpublished days are deferred to
    that day's reconciliation, and those that change no amount are omitted.
    """
    published = filter_by_matching_days(published, corrections)
    old_results = published.select(
        *VEHICLE_DAY_KEY,
        "total_fare",
        col("net_profit").alias("old_net"),
        struct(*BILLED_COST_COLUMNS).alias("old_costs"),
    )
    new_costs = filter_by_matching_days(corrections, published).select(
        *VEHICLE_DAY_KEY, *BILLED_COST_COLUMNS
    )
    recomputed = _compute_net_profit(
        new_costs.join(old_results, list(VEHICLE_DAY_KEY), "left"),
        "old_net",
        "old_costs",
    )
    return recomputed.filter(
        ~struct(*BILLED_COST_COLUMNS).eqNullSafe(col("old_costs"))
    ).drop("old_costs")


def find_changed_results(corrected: DataFrame) -> DataFrame:
    """Return net profit changes from `apply_cost_corrections`, flagging changes to `unprofitable`."""
    was_loss = coalesce_zero("old_net") < 0
    return corrected.filter(~col("net_profit").eqNullSafe(col("old_net"))).select(
        *VEHICLE_DAY_KEY,
        "old_net",
        col("net_profit").alias("new_net"),
        (was_loss != col("unprofitable")).alias("flag_changed"),
    )


def coverage(telemetry: DataFrame, loaded_costs: DataFrame) -> DataFrame:
    """Count both inputs per vehicle-day to show where the report defaults a missing side to zero."""
    telemetry_keys = telemetry.select(*VEHICLE_DAY_KEY, lit(True).alias("is_report"))
    cost_keys = loaded_costs.select(*VEHICLE_DAY_KEY, lit(False).alias("is_report"))
    coverage_status = (
        when(col("cost_records") == 0, "no_costs")
        .when(col("events") == 0, "no_telemetry")
        .otherwise("both")
    )
    return (
        telemetry_keys.unionByName(cost_keys)
        .filter(has_vehicle_day())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            count_if("is_report").alias("events"),
            count_if(~col("is_report")).alias("cost_records"),
        )
        .withColumn("coverage", coverage_status)
    )


def check_day_readiness(telemetry: DataFrame, loaded_costs: DataFrame) -> DataFrame:
    """Flag days that are ready to finalize: a later day has started and both inputs have data."""
    by_day = coverage(telemetry, loaded_costs).groupBy("sim_day")
    latest_day = telemetry.filter(has_vehicle_day()).agg(F.max("sim_day")).scalar()
    has_inputs = (col("events") > 0) & (col("costed_vehicles") > 0)
    return (
        by_day.agg(
            F.sum("events").alias("events"),
            count_if(col("events") > 0).alias("reporting_vehicles"),
            count_if(col("cost_records") > 0).alias("costed_vehicles"),
            count_if(col("cost_records") == 0).alias("uncosted_vehicles"),
        )
        .withColumn("closed", coalesce(col("sim_day") < latest_day, lit(False)))
        .withColumn("ready", col("closed") & has_inputs)
    )


def check_report_completeness(
    profitability: DataFrame, expected: DataFrame
) -> DataFrame:
    """Check whether each day's report is non-empty and covers every vehicle-day in `expected`.

    `expected` may contain duplicates. A row with a null vehicle ID only marks its day as expected.
    """
    reported_keys = profitability.select(*VEHICLE_DAY_KEY, lit(True).alias("in_report"))
    expected_keys = expected.select(*VEHICLE_DAY_KEY, lit(False).alias("in_report"))
    per_vehicle = (
        reported_keys.unionByName(expected_keys)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            count_if("in_report").alias("rows"),
            some(~col("in_report") & isnotnull("vehicle_id")).alias("due"),
        )
    )
    return (
        per_vehicle.groupBy("sim_day")
        .agg(
            F.sum("rows").alias("report_rows"),
            count_if("due").alias("expected_vehicles"),
            count_if(col("due") & (col("rows") == 0)).alias("missing_vehicles"),
        )
        .withColumn("landed", col("report_rows") > 0)
        .withColumn("complete", col("landed") & (col("missing_vehicles") == 0))
    )


def _join_costs(fares: DataFrame, costs: DataFrame, *extra_cols: str) -> DataFrame:
    return fares.join(
        costs.select(*VEHICLE_DAY_KEY, *BILLED_COST_COLUMNS, *extra_cols),
        list(VEHICLE_DAY_KEY),
        "full",
    )


def _compute_net_profit(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Subtract fuel and maintenance costs from the total fare. Break-even is not `unprofitable`."""
    amounts = {name: cents(name) for name in ("total_fare", *BILLED_COST_COLUMNS)}
    total_cost = col("fuel_cost") + col("maintenance_cost")
    net_profit = col("total_fare") - total_cost
    return df.withColumns(amounts).select(
        "vehicle_id",
        *(from_cents(name).alias(name) for name in amounts),
        from_cents(total_cost).alias("total_cost"),
        from_cents(net_profit).alias("net_profit"),
        (net_profit < 0).alias("unprofitable"),
        "sim_day",
        *extra_cols,
    )


def _vehicle_count_aggregates() -> list[Column]:
    return [
        count("*").alias("vehicles"),
        count_if("unprofitable").alias("unprofitable_vehicles"),
    ]
