"""Jobs that ingest cost records and maintain the current cost table."""

from pyspark.sql import DataFrame

from hailstat.operators import cost_files
from hailstat.operators.costs import current_records
from hailstat.operators.days import collect_distinct_days
from hailstat.operators.skew import lookup_join
from hailstat.schemas import VEHICLE_DAY_KEY
from hailstat.sources.dataset import read_table, table_path
from hailstat.sources.files import path_exists, read_drop_folder
from hailstat.tables import (
    COST_RECORDS,
    COST_VIOLATIONS,
    CURRENT_COSTS,
    UNUSABLE_DELIVERIES,
)
from hailstat.warehouse import Warehouse


def import_costs(warehouse: Warehouse, records: DataFrame) -> None:
    """Backfill historical cost records; later records arrive through the cost topic."""
    COST_RECORDS.import_rows(warehouse, records)
    refresh_current_costs(warehouse, COST_RECORDS.read(warehouse))


def refresh_current_costs(warehouse: Warehouse, records: DataFrame) -> None:
    """Rebuild current costs for the days in `records`, which must hold all records for those days.

    The rebuild never reads the target table, so the next run recovers from a partial write.
    """
    CURRENT_COSTS.replace_days(warehouse, current_records(records))


def upsert_current_costs(
    warehouse: Warehouse, records: DataFrame, batch_id: int
) -> None:
    """Upsert the vehicle-days of a batch of newly stored `records`; no other row is rewritten."""
    stored = COST_RECORDS.batches(warehouse, collect_distinct_days(records)).select(
        *COST_RECORDS.columns
    )
    affected = lookup_join(
        stored,
        records.select(*VEHICLE_DAY_KEY).distinct(),
        VEHICLE_DAY_KEY,
        "record_id",
    )
    CURRENT_COSTS.upsert(warehouse, current_records(affected), batch_id)


def collect_deliveries(warehouse: Warehouse, drop_folder: str) -> None:
    """Append new and modified files from a drop folder to the warehouse's `cost_drops` table.

    Spark's built-in file source reads each path only once, so it would miss corrections that reuse
    a file name, and the remainder of any file that was read while partially written.
    """
    spark = warehouse.spark
    path = table_path(warehouse.root, "cost_drops")
    existing = (
        read_table(spark, warehouse.root, "cost_drops")
        if path_exists(spark, path)
        else None
    )
    new_deliveries = read_drop_folder(spark, drop_folder, existing)
    if existing is None or not new_deliveries.isEmpty():
        new_deliveries.write.parquet(path, mode="append")


def ingest_files(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Quarantine misnamed and unreadable deliveries, and return the records from the rest."""
    parsed = cost_files.parse_deliveries(deliveries)
    drop_ids = deliveries.select("drop_id")
    UNUSABLE_DELIVERIES.replace_findings(
        warehouse, cost_files.invalid_deliveries(parsed), drop_ids
    )
    return cost_files.file_records(parsed)


def validate_files(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Store and return data contract violations for `deliveries`, preserving those of others."""
    parsed = cost_files.parse_deliveries(deliveries)
    drop_ids = deliveries.select("drop_id")
    COST_VIOLATIONS.replace_findings(
        warehouse, cost_files.find_violations(parsed), drop_ids
    )
    return COST_VIOLATIONS.read(warehouse).join(drop_ids, "drop_id", "left_semi")
