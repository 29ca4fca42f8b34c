"""Test idempotent table writes and resolution of shared directories from the Spark session."""

import time
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from hailstat import session
from hailstat.hourly import Ledger
from hailstat.session import create_literal_df
from hailstat.warehouse import (
    AppendTable,
    BatchStateTable,
    DailyTable,
    UpsertTable,
    Warehouse,
)
from tests.compare import assert_rows
from tests.rows import get_parquet_mtimes

COLUMNS = {"name": "string", "sim_day": "int"}
DAILY_TABLE = DailyTable("daily", COLUMNS)
APPEND_TABLE = AppendTable("batches", COLUMNS, partition_by=("sim_day",))
UPSERT_TABLE = UpsertTable("current", COLUMNS, key=("name",))
STATE_TABLE = BatchStateTable("carried", COLUMNS)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, COLUMNS, values)


@pytest.mark.parametrize(
    "unwritten", [DAILY_TABLE, APPEND_TABLE, UPSERT_TABLE], ids=lambda table: table.name
)
def test_unwritten_table_is_empty_with_declared_schema(warehouse, unwritten):
    assert unwritten.read(warehouse).dtypes == list(COLUMNS.items())
    assert unwritten.read(warehouse).isEmpty()


def test_replace_days_leaves_other_partitions_untouched(warehouse, rows):
    DAILY_TABLE.replace_days(warehouse, rows(("a", 1), ("b", 2), ("c", 2), ("d", None)))
    day_one_mtimes = get_parquet_mtimes(f"{DAILY_TABLE.path(warehouse)}/sim_day=1")
    DAILY_TABLE.replace_days(warehouse, rows(("e", 2)))
    assert_rows(DAILY_TABLE.read(warehouse), [("a", 1), ("e", 2), ("d", None)])
    assert (
        get_parquet_mtimes(f"{DAILY_TABLE.path(warehouse)}/sim_day=1") == day_one_mtimes
    )


def test_write_batch_is_idempotent(warehouse, rows):
    for batch_id, name in [(0, "a"), (1, "b"), (1, "b"), (2, "b")]:
        APPEND_TABLE.write_batch(warehouse, rows((name, 1)), batch_id)
    assert_rows(APPEND_TABLE.read(warehouse), [("a", 1), ("b", 1), ("b", 1)])


def test_replace_days_clears_requested_days_without_new_rows(warehouse, rows):
    DAILY_TABLE.replace_days(warehouse, rows(("a", 1), ("b", 2), ("c", 3)))
    DAILY_TABLE.replace_days(warehouse, rows(("d", 2)), days=[1, 2, 9])
    assert_rows(DAILY_TABLE.read(warehouse), [("d", 2), ("c", 3)])


def test_read_combines_compacted_snapshot_with_later_batches(warehouse, rows):
    APPEND_TABLE.import_rows(warehouse, rows(("imported", 1)))
    for batch_id in range(3):
        APPEND_TABLE.write_batch(warehouse, rows(("a", 1), ("undated", None)), batch_id)
    APPEND_TABLE.compact(warehouse, 1)
    for batch_id, name in [(2, "a"), (3, "late")]:
        APPEND_TABLE.write_batch(warehouse, rows((name, 1)), batch_id)
    # Simulate an interrupted compaction.
    Path(warehouse.path("compacted/batches/sim_day=1/through=3")).mkdir()

    expected = [("imported", 1), ("late", 1)] + [("a", 1)] * 3
    for n_files in (3, 2):
        assert len(APPEND_TABLE.read_day(warehouse, 1).inputFiles()) == n_files
        assert_rows(APPEND_TABLE.read_day(warehouse, 1), expected)
        assert_rows(APPEND_TABLE.read(warehouse), expected + [("undated", None)] * 3)
        APPEND_TABLE.compact(warehouse, 1, min_batches=1)


def test_ledger_retracts_rows_and_preserves_duplicates(spark, warehouse):
    ledger = Ledger("ledger", {"name": "string", "time": "double"}, time="time")
    versions = [[("a", 1.0), ("a", 1.0), ("b", None)], [("a", 1.0), ("c", 4000.0)], []]
    for batch_id, version in enumerate(versions):
        for _ in range(2):
            previous_df = ledger.read(warehouse, before=batch_id)
            ledger.revise(
                warehouse,
                create_literal_df(spark, ledger.columns, version),
                previous_df,
                batch_id,
            )
        ledger.compact(warehouse, 0)
        assert_rows(ledger.read(warehouse), version)


def test_upsert_handles_replays_and_empty_batches_with_bounded_storage(warehouse, rows):
    table = replace(UPSERT_TABLE, full_copy_every=2)
    expected = {}
    for batch_id, names in enumerate(
        [["a", None], ["b"], [], ["a"], [None], [], ["c"]]
    ):
        changes = dict.fromkeys(names, batch_id)
        for _ in range(2):
            table.upsert(warehouse, rows(*changes.items()), batch_id)
        expected |= changes
        assert_rows(table.read(warehouse), list(expected.items()))
    assert (
        len({path.split("/")[0] for path in get_parquet_mtimes(table.path(warehouse))})
        <= 4
    )


def test_replayed_batch_loads_previous_batch_state(warehouse, rows):
    assert STATE_TABLE.load(warehouse, 0).isEmpty()
    STATE_TABLE.save(warehouse, rows(("a", 0)), 0)
    STATE_TABLE.save(warehouse, rows(("b", 1)), 1)
    assert_rows(STATE_TABLE.load(warehouse, 1), [("a", 0)])
    STATE_TABLE.save(warehouse, rows(), 2)
    assert STATE_TABLE.load(warehouse, 3).isEmpty()


def test_load_raises_when_previous_batch_state_is_missing(warehouse):
    with pytest.raises(RuntimeError, match="lacks batch 4"):
        STATE_TABLE.load(warehouse, 5)


def test_scratch_warehouses_are_distinct_and_in_shared_checkpoint_dir(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.root != second.root
    assert first.root.startswith(session.get_shared_checkpoint_dir(spark))


def test_build_session_preserves_active_session_config(spark):
    assert session.build_session() is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_background_task_is_awaited_and_propagates_errors(spark):
    def fail_after_delay() -> None:
        time.sleep(0.2)
        raise OSError("made-up full disk")

    with pytest.raises(OSError, match="full disk"), session.alongside(
        spark, fail_after_delay
    ):
        pass


def mock_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.get_shared_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_checkpoint_dir(mock_cluster_session({}))
