"""Test that streaming output is independent of micro-batch boundaries and failures."""

from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hailstat.functions.clock import DAY, HOUR
from hailstat.jobs.costs import refresh_current_costs
from hailstat.plans import catalog
from hailstat.sources.dataset import stream_table
from hailstat.streaming import health, hygiene, live_views
from hailstat.streaming.costs import start_cost_feed
from hailstat.streaming.runner import stopping
from hailstat.tables import (
    COST_QUARANTINE,
    CURRENT_COSTS,
    DISTINCT_EVENTS,
    LIVE_MARGINS,
    LIVE_TRIPS,
    MINUTE_METRICS,
)
from hailstat.warehouse import Warehouse
from tests.awkward import LARGE_SCALE_SETTINGS, generate_edge_case_tables
from tests.compare import assert_rows, assert_tables_equal, run_sql, get_reference_sql
from tests.rows import (
    T0,
    add_file,
    cost,
    event,
    get_parquet_mtimes,
    loaded_cost,
    message,
    unreadable,
    write_dataset,
)

QUERIES = catalog()
STREAMED_TABLES = {
    "telemetry_messages": ("arrived_at", "partition_id", "msg_offset"),
    "cost_messages": ("arrived_at", "partition_id", "msg_offset"),
    "cost_drops": ("arrived_at", "drop_id"),
}
STREAMS = [
    *(name for name in QUERIES if name.endswith("_stream")),
    "speed_layer",
    "alert_watcher",
    "ongoing_outage_alerts",
    "reconcile_on_arrival",
    "reconcile_rewritten_files",
    "profitability_catch_up",
    "full_day_cycle",
]
SIMULATE_CRASH = ContextVar("power_cut", default=False)


@pytest.fixture(autouse=True)
def unreliable_power(monkeypatch):
    """Make streams started with SIMULATE_CRASH set write a batch, then fail before the commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up power cut")

        return original_foreach_batch(
            writer, process_and_fail if SIMULATE_CRASH.get() else process_batch
        )

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@contextmanager
def failing_before_commit():
    token = SIMULATE_CRASH.set(True)
    try:
        with pytest.raises(StreamingQueryException, match="made-up power cut"):
            yield
    finally:
        SIMULATE_CRASH.reset(token)


def third_by_arrival(rows: list[dict], third: int) -> list[dict]:
    return rows[len(rows) * third // 3 : len(rows) * (third + 1) // 3]


def third_by_partition(rows: list[dict], third: int) -> list[dict]:
    """Select whole partitions, or every third file, to simulate unbounded lag in the others."""
    return [
        row
        for row in rows
        if row.get("partition_id", row.get("drop_id")) % 3 == 2 - third
    ]


SPLIT_STRATEGIES = {"by arrival": third_by_arrival, "by partition": third_by_partition}


def run_with_mishaps(folder, spark, name: str, cut: str):
    """Stream the edge-case data in three runs, injecting a crash into the second."""
    tables = generate_edge_case_tables()
    static_tables = {
        table: rows for table, rows in tables.items() if table not in STREAMED_TABLES
    }
    data_dir = write_dataset(folder / name / cut, **static_tables)
    run = partial(
        QUERIES[name], spark, data_dir, warehouse=Warehouse(spark, f"{data_dir}/out")
    )

    def append_split(split_index: int) -> None:
        for table, sort_columns in STREAMED_TABLES.items():
            rows = sorted(
                tables[table], key=lambda row: [row[column] for column in sort_columns]
            )
            add_file(data_dir, table, SPLIT_STRATEGIES[cut](rows, split_index))

    append_split(0)
    run()
    append_split(1)
    with failing_before_commit():
        run()
    append_split(2)
    return run().toArrow()


@pytest.fixture
def feed(spark, dataset, warehouse):
    """Provide a helper that appends telemetry, runs a stream and returns its state row count."""
    data_dir = dataset()

    def run(start_query, *messages: dict) -> int:
        add_file(data_dir, "telemetry_messages", messages)
        query = start_query(
            stream_table(spark, data_dir, "telemetry_messages"), warehouse
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run


@pytest.mark.parametrize("cut", SPLIT_STRATEGIES)
@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_sql_across_splits_restarts_and_crash(
    side_by_side, tmp_path, awkward_dir, name, cut
):
    # Sketches are exact at this low vehicle cardinality, so the exact query is a valid reference.
    reference_name = "zone_metrics_snapshot" if name == "speed_layer" else name
    expected = run_sql(get_reference_sql(reference_name), awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(
        side_by_side(partial(run_with_mishaps, tmp_path), LARGE_SCALE_SETTINGS),
        expected,
    )


def test_invalid_cost_messages_are_quarantined(spark, dataset, warehouse):
    payloads = [
        None,
        cost(1.0, sim_day="3"),
        cost("1.5"),
        cost(2.0, vehicle_id="sound"),
    ]
    data_dir = dataset(cost_messages=[message(0, payload) for payload in payloads])
    current_costs_df = QUERIES["cost_feed_stream"](spark, data_dir, warehouse)
    assert_rows(
        current_costs_df.select("vehicle_id", "fuel_cost"),
        [("veh_0001", None), ("sound", 2.0)],
    )
    assert_rows(
        COST_QUARANTINE.read(warehouse).select("reason", "rejected"),
        [("empty", True), ("no_day", True), ("wrong_type", False)],
    )


@pytest.mark.parametrize(
    ("start", "table", "column", "total"),
    [
        (hygiene.start_deduplication, DISTINCT_EVENTS, "fare", 5),
        (live_views.start_minute_metrics, MINUTE_METRICS, "active_vehicles", 5),
        (live_views.start_minute_metrics, MINUTE_METRICS, "total_fare", 6),
        (live_views.start_trip_totals, LIVE_TRIPS, "total_fare", 6),
    ],
)
def test_late_duplicate_needs_no_state_and_reads_only_its_hour_partition(
    feed, warehouse, start, table, column, total
):
    trip_events = [
        event(day * DAY, "on_trip", trip_id=f"ride {day}", fare=1.0) for day in range(5)
    ]
    assert (
        feed(
            start,
            *(message(day * DAY, payload) for day, payload in enumerate(trip_events)),
        )
        == 0
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    with unreadable(
        warehouse.root,
        (path for path in mtimes_before if f"/hour={T0 // HOUR}/" not in path),
    ):
        assert feed(start, message(4 * DAY + 1, trip_events[0])) == 0
    mtimes_after = get_parquet_mtimes(warehouse.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        len({path.split("/")[1] for path in mtimes_after.keys() - mtimes_before}) <= 1
    )
    assert table.read(warehouse).agg(F.sum(column)).first()[0] == total


def test_costs_are_reloaded_only_when_changed(feed, warehouse, table):
    def make_trip_message(second: int) -> dict:
        return message(second, event(second, "on_trip", fare=5.0, sim_day=1))

    refresh_current_costs(warehouse, table("daily_costs", [loaded_cost(0, 7.0)]))
    feed(live_views.start_live_margins, make_trip_message(0))
    cost_paths = [
        path
        for path in get_parquet_mtimes(warehouse.root)
        if path.startswith("current_costs")
    ]
    with unreadable(warehouse.root, cost_paths):
        feed(live_views.start_live_margins, make_trip_message(1))
    assert_rows(LIVE_MARGINS.read(warehouse).select("margin"), [(3.0,)])

    refresh_current_costs(warehouse, table("daily_costs", [loaded_cost(1, 20.0)]))
    feed(live_views.start_live_margins, make_trip_message(2))
    assert_rows(LIVE_MARGINS.read(warehouse).select("margin"), [(-5.0,)])


def test_cost_message_upserts_only_its_vehicle_day(spark, dataset, warehouse):
    data_dir = dataset(
        daily_costs=[loaded_cost(0, 1.0, vehicle_id=name) for name in "abc"]
    )
    QUERIES["cost_feed_stream"](spark, data_dir, warehouse)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    add_file(data_dir, "cost_messages", [message(0, cost(9.0, vehicle_id="b"))])
    start_cost_feed(
        stream_table(spark, data_dir, "cost_messages"), warehouse
    ).awaitTermination()

    mtimes_after = get_parquet_mtimes(warehouse.root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        pq.read_metadata(warehouse.path(path)).num_rows
        for path in mtimes_after.keys() - mtimes_before
    } == {1}
    current_costs_df = CURRENT_COSTS.read(warehouse).select(
        "vehicle_id", "fuel_cost", "origin"
    )
    assert_rows(
        current_costs_df,
        [("a", 1.0, "kept"), ("b", 9.0, "updated"), ("c", 1.0, "kept")],
    )


def test_health_table_has_a_row_per_stream_and_batch(spark, dataset, warehouse):
    data_dir = dataset(telemetry_messages=[message(0, event(0)), message(1, None)])
    QUERIES["stream_progress_metrics"](spark, data_dir, warehouse)
    add_file(
        data_dir, "telemetry_messages", [message(2, event(2, vehicle_id="second"))]
    )
    metrics_df = QUERIES["stream_progress_metrics"](spark, data_dir, warehouse)
    assert_rows(
        metrics_df.select(
            "stream", "batch_id", "input_rows", "state_rows", "backlog_rows"
        ),
        [
            ("ingest", 0, 2, 0, 0),
            ("ingest", 1, 1, 0, 0),
            ("vehicle_state", 0, 2, 1, 0),
            ("vehicle_state", 1, 1, 2, 0),
        ],
    )
    assert metrics_df.filter("duration_ms > 0 AND rows_per_second > 0").count() == 4


def test_one_failing_stream_stops_the_others(spark, dataset, warehouse):
    data_dir = dataset(telemetry_messages=[message(0, event(0))])
    messages_df = stream_table(spark, data_dir, "telemetry_messages")
    healthy_query = health.start_heartbeat(messages_df, warehouse, every="1 hour")
    with failing_before_commit():
        with stopping(
            [healthy_query, hygiene.start_straggler_routing(messages_df, warehouse)]
        ) as queries:
            health.supervise(queries, warehouse)
    assert not healthy_query.isActive


def test_topic_backlog_is_computed_from_offsets():
    source = {
        "description": "KafkaV2[Subscribe[telemetry]]",
        "endOffset": {"telemetry": {"0": 90, "1": 50}},
        "latestOffset": {"telemetry": {"0": 100, "1": 50, "2": 3}},
    }
    assert health.get_topic_backlog(source) == 13
    assert (
        health.get_topic_backlog(
            source | {"description": "FileStreamSource[somewhere]"}
        )
        is None
    )
