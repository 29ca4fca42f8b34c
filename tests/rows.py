"""Factories for synthetic input rows and helpers for writing them as test datasets."""

import itertools
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hailstat.sources.dataset import INPUT_TABLES, table_path

# Start of business day 0, in epoch seconds. Test times are offsets from this, in seconds.
T0 = 1_740_960_000

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after the start of day 0."""
    return datetime(1970, 1, 1) + timedelta(seconds=T0) + timedelta(seconds=seconds)


def event(seconds: float | None, status: str | None = "idle", **fields: object) -> dict:
    """Build a telemetry event, with `fields` overriding the defaults."""
    return {
        "trip_id": None,
        "driver_id": "drv_0001",
        "vehicle_id": "veh_0001",
        "lat": 31.24,
        "lon": -41.62,
        "speed": 0.0,
        "status": status,
        "fare": 0.0,
        "zone": "airport",
        "timestamp": None if seconds is None else float(T0 + seconds),
        "sim_day": 0,
    } | fields


def report(
    seconds: float | None, status: str | None = "idle", **fields: object
) -> dict:
    """Build an archived `event` row with an auto-incrementing ID."""
    return {"id": next(_id_counter)} | event(seconds, status, **fields)


def message(arrival: float, payload: dict | str | None, **fields: object) -> dict:
    """Build a topic message with an auto-incrementing offset."""
    serialized = json.dumps(payload) if isinstance(payload, dict) else payload
    position = {"partition_id": 0, "msg_offset": next(_id_counter)}
    return position | {"arrived_at": at(arrival), "payload": serialized} | fields


def cost(fuel: object = 0.0, maintenance: object = 0.0, **fields: object) -> dict:
    """Build a raw cost record in the provider format."""
    return {
        "vehicle_id": "veh_0001",
        "fuel_cost": fuel,
        "maintenance_cost": maintenance,
        "distance_covered": 10.0,
        "service_flag": False,
        "sim_day": 0,
    } | fields


def loaded_cost(
    received: float, fuel: object = 0.0, maintenance: object = 0.0, **fields
) -> dict:
    """Build a `cost` record with ingestion metadata, as loaded from the topic."""
    metadata = {"record_id": next(_id_counter), "received_at": at(received)}
    return metadata | cost(fuel, maintenance, **fields)


def delivery(
    arrival: float, name: int | str, content: list | str, folder: str = "depot_a"
) -> dict:
    """Build a file delivery row; an integer `name` expands to that day's standard file name."""
    return {
        "drop_id": next(_id_counter),
        "folder": folder,
        "file_name": f"costs_day_{name:04d}.json" if isinstance(name, int) else name,
        "arrived_at": at(arrival),
        "content": (
            content if isinstance(content, str) else json.dumps(content, indent=2)
        ),
    }


def commit(seconds: float, next_offset: int, consumer_group: str) -> dict:
    """Build a consumer offset commit with an auto-incrementing ID."""
    return {
        "commit_id": next(_id_counter),
        "consumer_group": consumer_group,
        "partition_id": 0,
        "next_offset": next_offset,
        "committed_at": at(seconds),
    }


def zone(name: str, lat: float = 31.24, lon: float = -41.62) -> dict:
    """Build a service zone row."""
    return {"zone": name, "centre_lat": lat, "centre_lon": lon}


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given rows and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        add_file(str(folder), name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def add_file(data_dir: str, table: str, rows: Iterable[dict], age: int = 0) -> None:
    """Append a Parquet file to a table. Streams read it last unless backdated by `age` seconds."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    part_number = next(_id_counter)
    path = Path(table_path(data_dir, table)) / f"part-{part_number:08d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    os.utime(temp_path, (T0 + part_number - age, T0 + part_number - age))
    temp_path.rename(path)


def drop_file(path: Path, records: list[dict], arrival: int = 0) -> Path:
    """Write a provider's JSON cost file with its mtime set to the arrival time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(records, indent=2))
    os.utime(path, (T0 + arrival, T0 + arrival))
    return path


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a dataset table as dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its mtime in nanoseconds."""
    files = Path(folder).rglob("part-*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


@contextmanager
def unreadable(folder: str, files: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite files with null bytes so that reading them fails."""
    paths = [Path(folder, name) for name in files]
    originals = [(path, path.read_bytes(), path.stat().st_mtime_ns) for path in paths]
    assert originals
    for path, content, _ in originals:
        path.write_bytes(bytes(len(content)))
    yield
    for path, content, mtime_ns in originals:
        path.write_bytes(content)
        os.utime(path, ns=(mtime_ns, mtime_ns))
