"""Compute distances from GPS positions and detect implausible jumps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, when

from hailstat.functions.events import has_valid_timestamp, has_vehicle_day, is_on_trip
from hailstat.functions.geo import great_circle_km, has_valid_position, is_too_fast
from hailstat.functions.numbers import is_quantity, sum_where
from hailstat.operators.ordered import with_ordered_window
from hailstat.schemas import EVENT_ORDER, VEHICLE_DAY_KEY

# A reported distance matches the tracked distance if it is within either tolerance.
DISTANCE_TOLERANCE_KM = 1.0
DISTANCE_TOLERANCE_RATIO = 0.2


def with_position_deltas(
    positions: DataFrame, key_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Add `hop_km`, `hop_seconds` and a `jump` flag relative to each key's previous position.

    All three are null for a key's first position. `extra_cols` are added to the `previous` struct.
    """
    windowed = with_ordered_window(
        positions,
        key_cols,
        EVENT_ORDER,
        previous=["timestamp", "lat", "lon", *extra_cols],
    )
    return windowed.withColumns(
        {
            "hop_km": great_circle_km("previous.lat", "previous.lon", "lat", "lon"),
            "hop_seconds": col("timestamp") - col("previous.timestamp"),
        }
    ).withColumn("jump", is_too_fast("hop_km", "hop_seconds"))


def compute_daily_distance(telemetry: DataFrame) -> DataFrame:
    """Compute total and paid kilometres per vehicle-day. Jumps are counted but add no distance."""
    positions = telemetry.filter(
        has_valid_timestamp() & has_valid_position() & has_vehicle_day()
    ).select(*VEHICLE_DAY_KEY, *EVENT_ORDER, "lat", "lon", is_on_trip().alias("paid"))
    is_valid_hop = ~col("jump")
    return (
        with_position_deltas(positions, VEHICLE_DAY_KEY, "paid")
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            count("*").alias("fixes"),
            count_if("jump").alias("rejected_hops"),
            sum_where(is_valid_hop, "hop_km").alias("distance_km"),
            sum_where(is_valid_hop & col("previous.paid"), "hop_km").alias("paid_km"),
        )
    )


def find_gps_jumps(telemetry: DataFrame) -> DataFrame:
    """Find implausible position changes, which indicate a faulty tracker or a shared vehicle ID."""
    positions = telemetry.filter(has_valid_timestamp() & has_valid_position())
    return (
        with_position_deltas(
            positions.select("vehicle_id", *EVENT_ORDER, "lat", "lon"),
            ["vehicle_id"],
            "id",
        )
        .filter("jump")
        .select(
            "id",
            col("previous.id").alias("previous_id"),
            "vehicle_id",
            col("hop_km").alias("distance_km"),
            col("hop_seconds").alias("elapsed_seconds"),
        )
    )


def check_reported_distance(distances: DataFrame, costs: DataFrame) -> DataFrame:
    """Compare each current cost record's distance with the output of `compute_daily_distance`."""
    reported_km = when(is_quantity("distance_covered"), col("distance_covered"))
    excess_km = col("reported_km") - col("tracked_km")
    tolerance = greatest(
        lit(DISTANCE_TOLERANCE_KM), col("tracked_km") * DISTANCE_TOLERANCE_RATIO
    )
    verdict = (
        when(isnull("reported_km"), "unknown")
        .when(excess_km > tolerance, "over")
        .when(-excess_km > tolerance, "under")
        .otherwise("agrees")
    )
    return (
        distances.join(costs, list(VEHICLE_DAY_KEY))
        .select(
            *VEHICLE_DAY_KEY,
            col("distance_km").alias("tracked_km"),
            reported_km.alias("reported_km")
        )
        .withColumn("verdict", verdict)
    )
