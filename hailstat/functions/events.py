"""Column expressions for telemetry events. Statuses match exactly, and null matches no status."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from hailstat.functions.numbers import is_finite
from hailstat.schemas import IDLE, ON_TRIP


def has_valid_timestamp() -> Column:
    """True if the event's timestamp is a finite number."""
    return is_finite("timestamp")


def has_vehicle_day() -> Column:
    """True if the row has a non-null vehicle id and business day."""
    return col("vehicle_id").isNotNull() & col("sim_day").isNotNull()


def is_idle() -> Column:
    """True if the vehicle's status is idle."""
    return col("status").eqNullSafe(IDLE)


def is_on_trip() -> Column:
    """True if the vehicle is carrying a passenger."""
    return col("status").eqNullSafe(ON_TRIP)


def is_on_known_trip() -> Column:
    """True if the vehicle is on a trip and `trip_id` is not null."""
    return is_on_trip() & col("trip_id").isNotNull()


def current_trip_id() -> Column:
    """Return the active trip's id, ignoring stale ids reported after drop-off."""
    return when(is_on_trip(), col("trip_id"))
