"""Day-over-day profitability trends per vehicle.

These window functions run on daily tables, where even a high-volume vehicle has one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    last,
    row_number,
    struct,
)

from hailstat.functions.money import cents, exact_sum, from_cents
from hailstat.functions.numbers import coalesce_zero
from hailstat.operators.costs import cost_cents
from hailstat.operators.skew import fits_broadcast
from hailstat.schemas import VEHICLE_DAY_KEY


def find_loss_streaks(
    profitability: DataFrame, last_day: Column | int | None
) -> DataFrame:
    """Find streaks of unprofitable days; those ending on the fleet's `last_day` are `ongoing`."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("sim_day")
    # Gaps and islands: the day minus the row number is constant across consecutive days.
    streak_id = col("sim_day").cast("bigint") - row_number().over(vehicle_window)
    return (
        profitability.filter("unprofitable")
        .withColumn("run", streak_id)
        .groupBy("vehicle_id", "run")
        .agg(
            F.min("sim_day").alias("first_day"),
            F.max("sim_day").alias("last_day"),
            count("*").cast("int").alias("loss_days"),
            exact_sum("net_profit").alias("net_profit"),
        )
        .withColumn("ongoing", col("last_day") == last_day)
        .drop("run")
    )


def compute_profit_trend(profitability: DataFrame, period_days: int = 3) -> DataFrame:
    """Compare each vehicle's rolling profit with the prior period; `turning` flags a shift to loss."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("day")

    def sum_net_profit(start: int, end: int) -> Column:
        return from_cents(
            F.sum("net_cents").over(vehicle_window.rangeBetween(start, end))
        )

    daily_profit = profitability.withColumns(
        {"day": col("sim_day").cast("bigint"), "net_cents": cents("net_profit")}
    )
    period_totals = daily_profit.select(
        *VEHICLE_DAY_KEY,
        "net_profit",
        sum_net_profit(1 - period_days, 0).alias("recent_net"),
        sum_net_profit(1 - 2 * period_days, -period_days).alias("earlier_net"),
        sum_net_profit(Window.unboundedPreceding, 0).alias("running_net"),
    )
    became_unprofitable = (col("recent_net") < 0) & (col("earlier_net") >= 0)
    return period_totals.withColumn("turning", became_unprofitable.eqNullSafe(True))


def get_previous_costs(vehicle_days: DataFrame, costs: DataFrame) -> DataFrame:
    """For each vehicle-day, return the latest prior day in the current `costs` and its total cost.

    This is an as-of join, implemented as one window over the union of both inputs. If the requested
    vehicle ids are small enough to broadcast, `costs` is filtered to them before the shuffle.
    """
    vehicle_ids = vehicle_days.select("vehicle_id")
    if fits_broadcast(vehicle_ids):
        costs = costs.join(broadcast(vehicle_ids), "vehicle_id", "left_semi")
    cost_record = struct(
        col("sim_day").alias("day"), cost_cents().alias("cents")
    ).alias("bill")
    combined = vehicle_days.unionByName(
        costs.select(*VEHICLE_DAY_KEY, cost_record), allowMissingColumns=True
    )
    # Requested rows have a null `bill` and sort first, which excludes costs from the same day.
    as_of_window = (
        Window.partitionBy("vehicle_id")
        .orderBy("sim_day", "bill")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = combined.withColumn(
        "last", last("bill", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(isnull("bill")).select(
        *VEHICLE_DAY_KEY,
        col("last.day").alias("cost_day"),
        from_cents(coalesce_zero("last.cents")).alias("expected_cost"),
    )


def with_margins(fares: DataFrame, expected_costs: DataFrame) -> DataFrame:
    """Add each vehicle-day's margin: `live_fare` minus the cost from `get_previous_costs`."""
    margin_cents = cents("live_fare") - cents("expected_cost")
    return fares.join(expected_costs, list(VEHICLE_DAY_KEY)).withColumns(
        {"margin": from_cents(margin_cents), "below_cost": margin_cents < 0}
    )
