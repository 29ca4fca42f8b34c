"""Measure how data quality issues in the archive affect the profitability report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from hailstat.functions.clock import business_day
from hailstat.functions.events import has_vehicle_day
from hailstat.functions.money import cents, from_cents
from hailstat.operators.archive import without_repeats
from hailstat.operators.costs import cost_cents
from hailstat.schemas import VEHICLE_DAY_KEY

_AMOUNT_COLUMNS = ("published_net", "repeated_fare", "moved_fare")


def audit_results(
    archive: DataFrame, costs: DataFrame, origin: float, day_seconds: float
) -> DataFrame:
    """Return each vehicle-day's net profit as published and after correcting archive errors.

    Events are deduplicated. If an event's `sim_day` is null or earlier than the day derived from
    its timestamp, as after a producer restart, it is reassigned to the derived day. `costs` must
    have one record per vehicle and day.

    Events and costs are unioned as entries in cents and summed, which avoids a join. Deduplication
    groups by all event fields, so a high-volume vehicle doesn't cause skew.
    """
    if day_seconds <= 0:
        raise ValueError("day_seconds must be positive")
    sim_day, clock_day, fare, copies = map(
        col, ("sim_day", "clock_day", "fare", "copies")
    )
    events = without_repeats(archive).withColumns(
        {
            "fare": cents("fare"),
            "clock_day": business_day("timestamp", origin, day_seconds),
        }
    )
    is_misdated = clock_day.isNotNull() & (sim_day.isNull() | (sim_day < clock_day))
    original_entry = _audit_entry(
        sim_day,
        published_net=fare * copies,
        repeated_fare=fare * (copies - 1),
        moved_fare=when(is_misdated, -fare).otherwise(0.0),
    )
    reassigned_entry = _audit_entry(when(is_misdated, clock_day), moved_fare=fare)
    fare_entries = events.select(
        "vehicle_id", inline(array(original_entry, reassigned_entry))
    )
    cost_entry = _audit_entry(sim_day, published_net=-cost_cents())
    totals = (
        fare_entries.union(costs.select("vehicle_id", inline(array(cost_entry))))
        .filter(has_vehicle_day())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS))
    )
    published_net, duplicate_fare, reassigned_fare = map(col, _AMOUNT_COLUMNS)
    audited_net = published_net - duplicate_fare + reassigned_fare
    return totals.select(
        *VEHICLE_DAY_KEY,
        *(from_cents(name).alias(name) for name in _AMOUNT_COLUMNS),
        from_cents(audited_net).alias("audited_net"),
        ((published_net < 0) != (audited_net < 0)).alias("flag_changed"),
    )


def _audit_entry(day: Column, **amounts: Column) -> Column:
    amount_cols = (amounts.get(name, lit(0.0)).alias(name) for name in _AMOUNT_COLUMNS)
    return struct(day.alias("sim_day"), *amount_cols)
