"""Jobs that write tables derived from the archive or from the service logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from hailstat.operators.logs import decode_lines
from hailstat.operators.sketches import summarize
from hailstat.operators.trips import build_completed_trips
from hailstat.tables import SERVICE_LOG, TRIPS, ZONE_DAY_SUMMARIES
from hailstat.warehouse import BULK_LOAD, Warehouse


def build_trips(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Write completed trips, partitioned by start day."""
    TRIPS.replace_days(warehouse, build_completed_trips(telemetry))


def summarize_days(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Write per-zone summaries for each day in `telemetry`; pass a new day to add only that day."""
    dated_events = telemetry.filter(isnotnull("sim_day"))
    ZONE_DAY_SUMMARIES.replace_days(
        warehouse, summarize(dated_events, "zone", "sim_day")
    )


def load_logs(
    warehouse: Warehouse, lines: DataFrame, batch_id: int = BULK_LOAD
) -> None:
    """Write console log lines as typed rows. Use a distinct `batch_id` for each additional load."""
    SERVICE_LOG.write_batch(warehouse, decode_lines(lines), batch_id)
