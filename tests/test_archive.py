"""Test archive maintenance: merging, compaction and quarantine."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from hailstat.jobs import archive as jobs
from hailstat.operators.skew import SPLIT_ROWS_SETTING
from hailstat.tables import ARCHIVE, COMPACTED_ARCHIVE, TELEMETRY_QUARANTINE
from tests.compare import assert_rows
from tests.rows import event, get_parquet_mtimes, message, report


def test_merge_appends_new_events_once_without_rewriting_files(table, warehouse):
    jobs.import_archive(
        warehouse, table("raw_telemetry", [report(0), report(0, sim_day=5)])
    )
    mtimes_after_import = get_parquet_mtimes(ARCHIVE.path(warehouse))
    payloads = [event(0), event(1), event(1), event(1, sim_day=None), None]
    messages_df = table(
        "telemetry_messages", [message(9, payload) for payload in payloads]
    )

    jobs.merge_messages(warehouse, messages_df)
    mtimes_after_merge = get_parquet_mtimes(ARCHIVE.path(warehouse))
    assert_rows(
        ARCHIVE.read(warehouse).groupBy("sim_day").count(), [(0, 2), (5, 1), (None, 1)]
    )
    assert ARCHIVE.read(warehouse).select("id").distinct().count() == 4
    assert mtimes_after_import.items() < mtimes_after_merge.items()

    jobs.merge_messages(warehouse, messages_df)
    assert get_parquet_mtimes(ARCHIVE.path(warehouse)) == mtimes_after_merge


@pytest.mark.parametrize("copies", [1, 3000], ids=["single events", "floods of copies"])
def test_large_merge_is_partitioned_into_bounded_tasks(
    table, warehouse, setting, copies
):
    setting("spark.hailstat.rowsPerTask", 200)
    setting(SPLIT_ROWS_SETTING, 20)
    archived_rows = [report(n) for n in range(2000)] + [
        report(None) for _ in range(copies)
    ]
    payloads = [event(n, speed=-0.0) for n in range(1000, 4000)] + [
        event(None),
        event(-1),
    ] * copies
    messages = [message(0, payload, msg_offset=n) for n, payload in enumerate(payloads)]

    jobs.import_archive(warehouse, table("raw_telemetry", archived_rows))
    jobs.merge_messages(warehouse, table("telemetry_messages", messages))

    merged_df = ARCHIVE.read(warehouse)
    assert merged_df.filter("msg_offset IS NULL").count() == len(archived_rows)
    inserted_df = merged_df.filter("msg_offset IS NOT NULL").select("msg_offset")
    assert_rows(inserted_df, [(n,) for n in (*range(1000, 3000), 3001)])
    rows_per_file_df = (
        merged_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 300


def test_messages_with_non_fatal_errors_are_quarantined_and_passed_downstream(
    table, warehouse
):
    payloads = [
        event(0),
        event(0, fare="1.5"),
        event(None),
        event(0, vehicle_id=None),
        " \n",
    ]
    messages = [message(0, payload, msg_offset=n) for n, payload in enumerate(payloads)]
    accepted_df = jobs.quarantine(warehouse, table("telemetry_messages", messages))
    assert_rows(
        accepted_df.select("msg_offset", "fare"), [(0, 0.0), (1, None), (2, 0.0)]
    )
    assert_rows(
        TELEMETRY_QUARANTINE.read(warehouse).select("msg_offset", "reason"),
        [(1, "wrong_type"), (2, "no_timestamp"), (3, "no_vehicle"), (4, "empty")],
    )
