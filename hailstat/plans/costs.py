"""Queries on the cost feeds: cost files, the cost topic and the records loaded from that topic."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hailstat import runlog
from hailstat.jobs import costs as cost_jobs
from hailstat.models.fuel import FuelModel, fuel_bills
from hailstat.operators import cost_files, costs
from hailstat.operators.profitability import BILLED_COST_COLUMNS
from hailstat.schemas import COST_VALUE_COLUMNS, VEHICLE_DAY_KEY
from hailstat.session import checkpointed
from hailstat.sources.dataset import read_for_parsing, read_table, stream_table
from hailstat.streaming.costs import start_cost_feed
from hailstat.tables import CURRENT_COSTS
from hailstat.warehouse import Warehouse


def cost_feed_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return typed records from all usable cost files, and quarantine the other deliveries."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deliveries = read_for_parsing(spark, data_dir, "cost_drops")
    return cost_jobs.ingest_files(warehouse, deliveries).drop("arrived_at")


def cost_drop_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all deliveries, flagging those that are usable, redelivered or for the latest day."""
    return cost_files.build_manifest(_read_cost_deliveries(spark, data_dir))


def cost_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that deviate from the expected schema per depot, and when the drift began."""
    return cost_files.schema_drift(_read_cost_deliveries(spark, data_dir))


def cost_feed_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all cost files, and return the stored violations."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return cost_jobs.validate_files(
        warehouse, read_for_parsing(spark, data_dir, "cost_drops")
    )


def cost_feed_latest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh and return the current cost table, deduplicating resends and applying corrections."""
    warehouse = warehouse or Warehouse.scratch(spark)
    cost_jobs.refresh_current_costs(warehouse, _read_loaded_costs(spark, data_dir))
    return CURRENT_COSTS.read(warehouse).drop("origin")


def cost_feed_stream(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the cost topic into the current cost table, and return each row with its `origin`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "cost_messages")
    cost_jobs.import_costs(warehouse, _read_loaded_costs(spark, data_dir))
    start_cost_feed(messages, warehouse).awaitTermination()
    return CURRENT_COSTS.read(warehouse).select(
        *VEHICLE_DAY_KEY, *COST_VALUE_COLUMNS, "origin"
    )


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail: each version of a vehicle-day's costs with its validity period."""
    return costs.cost_versions(_read_loaded_costs(spark, data_dir))


def cost_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cost files against the topic, and return the mismatched vehicle-days."""
    file_costs = cost_files.current_file_costs(
        cost_files.extract_cost_records(_read_cost_deliveries(spark, data_dir))
    )
    topic_costs = costs.current_costs(
        _read_loaded_costs(spark, data_dir), *BILLED_COST_COLUMNS
    )
    return costs.find_source_mismatches(file_costs, topic_costs)


def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance and operating cost between consecutive services."""
    return costs.between_services(
        costs.current_costs(_read_loaded_costs(spark, data_dir), *COST_VALUE_COLUMNS)
    )


def fuel_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuel bill with the cost predicted from distance, and log the fitted linear model."""
    current_costs = costs.current_costs(
        _read_loaded_costs(spark, data_dir), "distance_covered", "fuel_cost"
    )
    bills = checkpointed(fuel_bills(current_costs))
    model = FuelModel.fit(bills)
    runlog.record("fuel", "model fitted", **asdict(model))
    return model.judge(bills)


def _read_loaded_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_costs")


def _read_cost_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_files.parse_deliveries(read_for_parsing(spark, data_dir, "cost_drops"))
