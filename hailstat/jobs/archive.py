"""Jobs that load and compact the telemetry archive."""

from pyspark.sql import DataFrame

from hailstat.operators import decode
from hailstat.operators.archive import (
    not_yet_archived,
    with_archive_id,
    without_repeats,
)
from hailstat.schemas import ARCHIVED_EVENT_SCHEMA, EVENT_SCHEMA, MESSAGE_KEY_SCHEMA
from hailstat.session import cached
from hailstat.tables import (
    ARCHIVE,
    COMPACTED_ARCHIVE,
    LIVE_TABLES,
    TELEMETRY_QUARANTINE,
)
from hailstat.warehouse import Warehouse

# Minimum number of new batches before a partition is worth compacting or recompacting.
MIN_UNCOMPACTED_BATCHES = 20


def import_archive(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Import an archive, partitioned by day. Re-importing a day overwrites its previous import."""
    ARCHIVE.import_rows(warehouse, telemetry, spread_by="id")


def read_day(warehouse: Warehouse, day: int) -> DataFrame:
    """Read one business day from the archive, scanning only that day's partition."""
    return ARCHIVE.read_day(warehouse, day).select(*ARCHIVED_EVENT_SCHEMA)


def merge_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Deduplicate and append the events that are missing from the archive.

    The write is append-only, so days without new events are unchanged, and a rerun or a retry after
    a partial failure adds only the events that are still missing.
    """
    with cached(decode.events(messages, *EVENT_SCHEMA)) as events:
        new_events = not_yet_archived(events, ARCHIVE.read(warehouse))
        ARCHIVE.append(warehouse, with_archive_id(new_events))


def compact(warehouse: Warehouse, telemetry: DataFrame) -> None:
    """Write the given days deduplicated. The source is unchanged, so a failed run loses no data."""
    COMPACTED_ARCHIVE.replace_days(
        warehouse, without_repeats(telemetry), rebalance=False
    )


def compact_small_files(
    warehouse: Warehouse, day: int, min_batches: int = MIN_UNCOMPACTED_BATCHES
) -> None:
    """Compact one archive day and every live table partition with enough uncompacted batches."""
    ARCHIVE.compact(warehouse, day, min_batches)
    for table in LIVE_TABLES:
        for partition in table.partitions(warehouse):
            table.compact(warehouse, partition, min_batches)


def quarantine(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Quarantine invalid messages, and return the decoded messages that weren't rejected."""
    validated = decode.validate_telemetry(messages)
    keys = messages.select(*MESSAGE_KEY_SCHEMA)
    TELEMETRY_QUARANTINE.replace_findings(
        warehouse, decode.invalid_messages(validated), keys
    )
    return decode.accepted_messages(validated)
