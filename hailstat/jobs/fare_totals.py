"""Fare totals per vehicle and day, updated incrementally without rescanning the archive."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from hailstat.functions.events import has_vehicle_day
from hailstat.functions.money import exact_sum
from hailstat.operators.days import is_in_days
from hailstat.schemas import VEHICLE_DAY_KEY
from hailstat.session import create_literal_df
from hailstat.sources.files import compute_table_version
from hailstat.tables import FARE_TOTALS
from hailstat.warehouse import Warehouse

# Matches a micro-batch or compacted directory and captures the highest batch id it contains.
_STREAM_BATCH_PATTERN = re.compile(r"/sim_day=[^/]+/(?:batch_id|through)=(\d+)/")


def update_fare_totals(
    warehouse: Warehouse, archive: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Merge in new rows from `archive` and return the total `fare` per vehicle for each of `days`.

    For a day that is already aggregated, only new micro-batches are read, identified by the
    `batch_id` column. If any of the day's other files changed, the whole day is recomputed.
    """
    files = archive.inputFiles()
    current_versions = {day: _get_day_version(files, day) for day in days}
    stored_totals = FARE_TOTALS.read(warehouse).filter(is_in_days(days))
    stored_version_rows = (
        stored_totals.filter(isnull("vehicle_id"))
        .select("sim_day", "counted")
        .collect()
    )
    stored_versions = {day: tuple(version) for day, version in stored_version_rows}

    stale_days = [
        day for day in days if stored_versions.get(day) != current_versions[day]
    ]
    if stale_days:
        incremental_days = [
            day
            for day in stale_days
            if day in stored_versions
            and stored_versions[day][0] == current_versions[day][0]
        ]
        new_batch_filters = (
            is_in_days([day]) & (col("batch_id") > stored_versions[day][1])
            for day in incremental_days
        )
        is_unprocessed = reduce(
            or_,
            new_batch_filters,
            is_in_days([day for day in stale_days if day not in incremental_days]),
        )
        combined = archive.filter(is_unprocessed).unionByName(
            stored_totals.filter(is_in_days(incremental_days)), True
        )
        grouped = combined.filter(has_vehicle_day()).groupBy(*VEHICLE_DAY_KEY)
        version_columns = {
            name: FARE_TOTALS.columns[name] for name in ("sim_day", "counted")
        }
        version_rows = [
            (day, dict(zip(("loads", "through"), current_versions[day])))
            for day in stale_days
        ]
        versioned_totals = grouped.agg(exact_sum("fare").alias("fare")).unionByName(
            create_literal_df(warehouse.spark, version_columns, version_rows),
            allowMissingColumns=True,
        )
        FARE_TOTALS.replace_days(warehouse, versioned_totals)
    return (
        FARE_TOTALS.read(warehouse)
        .filter(is_in_days(days) & has_vehicle_day())
        .drop("counted")
    )


def _get_day_version(files: Sequence[str], day: int) -> tuple[str, int]:
    """Return the version of a day's batch-loaded files and its latest micro-batch id."""
    day_files = [
        file for file in files if f"/sim_day={day}/" in file or "/sim_day=" not in file
    ]
    batch_matches = {file: _STREAM_BATCH_PATTERN.search(file) for file in day_files}
    load_version = compute_table_version(
        [file for file, match in batch_matches.items() if match is None]
    )
    return load_version, max(
        (int(match[1]) for match in batch_matches.values() if match), default=-1
    )
