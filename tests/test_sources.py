"""Test the source readers for Kafka topics, drop folders and log files."""

import json

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from hailstat.operators import cost_files, decode, logs
from hailstat.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA
from hailstat.session import create_single_row_df
from hailstat.sources.feeds import Feeds, MissingFeedError
from hailstat.sources.files import read_drop_folder, read_log_files
from hailstat.sources.topics import as_messages
from tests.compare import assert_rows
from tests.rows import T0, at, cost, drop_file, event


def test_kafka_records_are_converted_to_messages(spark):
    payload = json.dumps(event(0, zone="aéroport"), ensure_ascii=False).encode()
    records_df = create_single_row_df(spark, partition=2, offset=2**40, value=payload)
    messages_df = as_messages(
        records_df.withColumn("timestamp", timestamp_seconds(lit(T0)))
    )
    assert messages_df.dtypes == list(MESSAGE_SCHEMA.items())
    assert_rows(
        decode.events(messages_df, "zone"), [(2, 2**40, at(0), "veh_0001", "aéroport")]
    )


def test_read_drop_folder_returns_one_delivery_per_file(spark, tmp_path):
    drop_file(
        tmp_path / "north" / "costs_day_0003.json", [cost(1.0), cost(2)], arrival=5
    )
    drop_file(tmp_path / "south side" / "costs_day_3.json", [cost(7.0)], arrival=9)
    drop_file(tmp_path / "south side" / "costs day+4.json", [], arrival=11)

    deliveries_df = read_drop_folder(spark, str(tmp_path))
    parsed_df = cost_files.parse_deliveries(deliveries_df)
    assert deliveries_df.dtypes == list(DELIVERY_SCHEMA.items())
    assert_rows(
        parsed_df.select("folder", "file_name", "arrived_at", "state"),
        [
            ("north", "costs_day_0003.json", at(5), "ok"),
            ("south side", "costs_day_3.json", at(9), "ok"),
            ("south side", "costs day+4.json", at(11), "misnamed"),
        ],
    )
    current_costs_df = cost_files.current_file_costs(
        cost_files.extract_cost_records(parsed_df)
    )
    assert_rows(current_costs_df.select("sim_day", "fuel_cost"), [(3, 7.0)])


def test_log_files_are_read_line_by_line(spark, tmp_path):
    # Synthetic console output.
    lines = [
        f'api-1  | {{"ts": {T0}, "message": "a | b"}}',
        "Traceback (most recent call last):",
    ]
    (tmp_path / "console.log").write_text("\n".join(lines))
    assert_rows(
        logs.decode_lines(read_log_files(spark, str(tmp_path))).drop("line_id"),
        [
            ("api-1", True, at(0), None, "unknown", "a | b", None),
            (None, False, None, None, None, None, None),
        ],
    )


def test_unconfigured_feed_error_names_missing_source(spark):
    with pytest.raises(MissingFeedError, match="drop folder"):
        Feeds(spark).deliveries()
