"""Trip, distance and geospatial queries."""

from pyspark.sql import DataFrame, SparkSession

from hailstat.jobs.derived import build_trips
from hailstat.operators import flows, hotspots, movement, nearest, trips, zones
from hailstat.operators.costs import current_costs
from hailstat.sources.dataset import read_table, stream_table
from hailstat.streaming import live_views
from hailstat.tables import LIVE_TRIPS, TRIPS
from hailstat.warehouse import Warehouse


def completed_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the table of completed trips, with their times, zones, fare and distance."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_trips(warehouse, _read_archive(spark, data_dir))
    return TRIPS.read(warehouse)


def trip_totals_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the telemetry stream into running totals per trip and flag completed trips."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "telemetry_messages")
    live_views.start_trip_totals(messages, warehouse).awaitTermination()
    return LIVE_TRIPS.read(warehouse)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct trips from status alone, for feeds with unreliable trip IDs."""
    return trips.build_trip_segments(_read_archive(spark, data_dir))


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and started trips per zone and hour."""
    return trips.count_hourly_trips(_read_archive(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour, for fleet capacity planning."""
    return trips.compute_hourly_peak_concurrency(_read_archive(spark, data_dir))


def vehicle_day_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and on-trip kilometres tracked per vehicle and day."""
    return movement.compute_daily_distance(_read_archive(spark, data_dir))


def distance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the distance billed by providers against the tracked distance."""
    reported = current_costs(
        read_table(spark, data_dir, "daily_costs"), "distance_covered"
    )
    return movement.check_reported_distance(
        vehicle_day_distance(spark, data_dir), reported
    )


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive GPS positions that imply an impossible speed."""
    return movement.find_gps_jumps(_read_archive(spark, data_dir))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by pickup and drop-off grid cell."""
    return flows.aggregate_cell_flows(_read_archive(spark, data_dir))


def cell_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vehicle distribution after 20 trips with pickup demand, to plan repositioning."""
    return flows.estimate_steady_state(trip_flows(spark, data_dir))


def nearest_idle_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other idle vehicle within 2 km of each pickup."""
    return nearest.find_nearest_idle_vehicles(_read_archive(spark, data_dir))


def idle_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent city blocks where vehicles idle more than elsewhere."""
    return hotspots.find_idle_hotspots(_read_archive(spark, data_dir))


def zone_recentering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute zone centres from on-trip positions."""
    service_zones = read_table(spark, data_dir, "service_zones")
    return zones.recentre_zones(_read_archive(spark, data_dir), service_zones)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_telemetry")
