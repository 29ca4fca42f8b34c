"""Streaming job that keeps the profitability table up to date as fares and corrections arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hailstat import runlog
from hailstat.jobs.fare_totals import update_fare_totals
from hailstat.operators import decode
from hailstat.operators.archive import not_yet_archived, with_archive_id
from hailstat.operators.days import is_in_days
from hailstat.operators.profitability import reconcile
from hailstat.serving.store import publish_days_of
from hailstat.session import alongside, cached, create_literal_df
from hailstat.sources.jdbc import Database
from hailstat.streaming.costs import store_cost_messages
from hailstat.streaming.runner import check_stream_conflicts, start_stream
from hailstat.tables import (
    ARCHIVE,
    COST_RECORDS,
    CURRENT_COSTS,
    PROFITABILITY,
    TELEMETRY_QUARANTINE,
)
from hailstat.warehouse import Warehouse

NAME = "catch_up"


def start_catch_up(
    telemetry_messages: DataFrame,
    cost_messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    database: Database | None = None,
) -> StreamingQuery:
    """Ingest the telemetry and cost topics and reconcile the days affected by each batch.

    Stored days without a report are backfilled first. Events are deduplicated against the archive,
    and messages without a vehicle or a day are quarantined. If `database` is provided, the
    reconciled days are also published to it.

    Both topics share one stream so that the report has a single writer. This job replaces the
    archiver and the cost feed, and can't share a warehouse with them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days = [
                day
                for (day,) in decode.accepted_messages(batch_df)
                .select("sim_day")
                .distinct()
                .collect()
            ]
            cost_batch_df = batch_df.filter("is_cost")
            with alongside(
                batch_df.sparkSession,
                store_cost_messages,
                warehouse,
                cost_batch_df,
                batch_id,
            ):
                _archive_new_events(
                    warehouse, batch_df.filter("NOT is_cost"), days, batch_id
                )
        _reconcile_days(warehouse, days, database)

    check_stream_conflicts(NAME, warehouse)
    stored_days = {*ARCHIVE.partitions(warehouse), *COST_RECORDS.partitions(warehouse)}
    _reconcile_days(
        warehouse, sorted(stored_days - set(PROFITABILITY.days(warehouse))), database
    )

    telemetry_df = decode.validate_telemetry(telemetry_messages, needs_day=True)
    costs_df = decode.validate_costs(cost_messages).withColumn("is_cost", lit(True))
    combined_df = costs_df.unionByName(
        telemetry_df.withColumn("is_cost", lit(False)), True
    )
    return start_stream(NAME, combined_df, warehouse, process_batch, every)


def _archive_new_events(
    warehouse: Warehouse, validated_df: DataFrame, days: Sequence[int], batch_id: int
) -> None:
    with TELEMETRY_QUARANTINE.writing(
        warehouse, decode.invalid_messages(validated_df), batch_id
    ):
        # Ignore rows from a failed attempt at this batch, since they are about to be overwritten.
        archived_df = ARCHIVE.batches(warehouse, days).filter(
            col("batch_id") < batch_id
        )
        new_df = not_yet_archived(decode.accepted_messages(validated_df), archived_df)
        ARCHIVE.write_batch(
            warehouse, with_archive_id(new_df).hint("rebalance", "sim_day"), batch_id
        )


def _reconcile_days(
    warehouse: Warehouse, days: Sequence[int], database: Database | None
) -> None:
    """Overwrite the reports for `days`, reading only archive data that isn't aggregated yet."""
    if not days:
        return
    fares_df = update_fare_totals(warehouse, ARCHIVE.batches(warehouse, days), days)
    costs_df = CURRENT_COSTS.read(warehouse).filter(is_in_days(days))
    PROFITABILITY.replace_days(warehouse, reconcile(fares_df, costs_df), days)
    runlog.record(
        NAME, "days reconciled", days=len(days), first_day=min(days), last_day=max(days)
    )
    if database is not None:
        affected_days_df = create_literal_df(
            warehouse.spark, {"sim_day": "int"}, [(day,) for day in days]
        )
        publish_days_of(warehouse, database, affected_days_df)
