"""Streaming jobs that ingest costs from a topic or files and update the profitability report."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailstat.jobs.costs import collect_deliveries, upsert_current_costs
from hailstat.jobs.fare_totals import update_fare_totals
from hailstat.jobs.reconciliation import check_output, reconcile_day
from hailstat.operators import cost_files, decode
from hailstat.operators.costs import to_loaded_records
from hailstat.operators.days import is_in_days
from hailstat.operators.profitability import reconcile
from hailstat.schemas import VEHICLE_DAY_KEY
from hailstat.serving.store import publish_days_of
from hailstat.session import cached
from hailstat.sources.jdbc import Database
from hailstat.streaming.ingest import start_archiver
from hailstat.streaming.runner import start_stream, stopping, create_tick_stream
from hailstat.tables import (
    ARCHIVE,
    COST_QUARANTINE,
    COST_RECORDS,
    CURRENT_COSTS,
    FILE_COST_RECORDS,
    FILE_VERSIONS,
    PROFITABILITY,
    TRACED_PROFITABILITY,
    UNUSABLE_DELIVERIES,
)
from hailstat.warehouse import Warehouse


def start_cost_feed(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store the cost topic's records, quarantine invalid messages and upsert the current costs.

    Each batch reads only the days it affects and writes only the vehicle-days that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            store_cost_messages(warehouse, batch_df, batch_id)

    return start_stream(
        "cost_feed", decode.validate_costs(messages), warehouse, process_batch, every
    )


def store_cost_messages(
    warehouse: Warehouse, screened: DataFrame, batch_id: int
) -> None:
    """Store one batch of cost records, quarantine invalid messages and upsert the current costs.

    `screened` is the output of `decode.validate_costs` and should be cached.
    """
    with COST_QUARANTINE.writing(
        warehouse, decode.invalid_messages(screened), batch_id
    ):
        records_df = to_loaded_records(decode.accepted_messages(screened))
        COST_RECORDS.write_batch(warehouse, records_df, batch_id)
        upsert_current_costs(warehouse, records_df, batch_id)


def start_drop_collector(
    drop_folder: str, warehouse: Warehouse, every: str
) -> StreamingQuery:
    """Poll for new and changed files by running `collect_deliveries` on every trigger."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        collect_deliveries(warehouse, drop_folder)

    return start_stream(
        "drop_collector",
        create_tick_stream(warehouse.spark),
        warehouse,
        process_batch,
        every,
    )


def start_reconciliation_on_arrival(
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    read_archive: Callable[[Warehouse, Sequence[int]], DataFrame] = ARCHIVE.batches,
    database: Database | None = None,
    files_overwrite: bool = False,
) -> StreamingQuery:
    """Reconcile the affected days whenever cost files arrive, using all files received so far.

    The checkpoint tracks processed files, so no scheduler or sensor is needed. Fares come from
    stored totals, which each batch updates incrementally with newly archived telemetry. If
    `database` is provided, the reconciled days are also published to it.

    A file redelivered under the same name updates only the vehicles it lists. With
    `files_overwrite`, it supersedes all records from its earlier versions. An invalid version, such
    as a partially written file, is quarantined and supersedes nothing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = cost_files.invalid_deliveries(batch_df)
        new_records_df = cost_files.extract_cost_records(batch_df)
        with cached(batch_df), UNUSABLE_DELIVERIES.writing(
            warehouse, invalid_df, batch_id
        ):
            affected_days_df = cost_files.file_days(batch_df).distinct()
            with (
                FILE_COST_RECORDS.writing(warehouse, new_records_df, batch_id),
                FILE_VERSIONS.writing(
                    warehouse, cost_files.file_versions(batch_df), batch_id
                ),
            ):
                days = [day for (day,) in affected_days_df.collect()]
                fares_df = update_fare_totals(
                    warehouse, read_archive(warehouse, days), days
                )
            records_df = FILE_COST_RECORDS.batches(warehouse, days).drop("batch_id")
            if files_overwrite:
                versions_df = FILE_VERSIONS.batches(warehouse, days)
                records_df = cost_files.drop_superseded_records(records_df, versions_df)
            profitability_df = reconcile(
                fares_df, cost_files.current_file_costs(records_df), "drop_id"
            )
            TRACED_PROFITABILITY.replace_days(warehouse, profitability_df, days)

            expected_df = records_df.select(*VEHICLE_DAY_KEY).unionByName(
                affected_days_df, allowMissingColumns=True
            )
            check_output(
                warehouse,
                PROFITABILITY.read(warehouse).filter(is_in_days(days)),
                expected_df,
            )
            if database is not None:
                publish_days_of(warehouse, database, affected_days_df)

    parsed_df = cost_files.parse_deliveries(deliveries)
    return start_stream("reconciliation", parsed_df, warehouse, process_batch, every)


def run_day_cycle(
    telemetry_messages: DataFrame, cost_messages: DataFrame, warehouse: Warehouse
) -> int | None:
    """Process both topics' backlogs concurrently, then reconcile the latest day that has costs.

    Returns that day, or None if there are no costs. Raises if no rows are written for it.
    """
    jobs = [(start_archiver, telemetry_messages), (start_cost_feed, cost_messages)]
    with stopping(
        start_query(messages, warehouse) for start_query, messages in jobs
    ) as queries:
        for query in queries:
            query.awaitTermination()

    latest_day = max(COST_RECORDS.partitions(warehouse), default=None)
    if latest_day is not None:
        costs_df = CURRENT_COSTS.read(warehouse)
        reconcile_day(
            warehouse,
            ARCHIVE.read_day(warehouse, latest_day),
            costs_df,
            latest_day,
            required=True,
        )
    return latest_day
