"""Helpers for running SQL on DuckDB and comparing results regardless of row order."""

import importlib
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hailstat.plans import catalog
from hailstat.sources.dataset import INPUT_TABLES, table_path


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module = importlib.import_module(f"{catalog()[query_name].__module__}_sql")
    return getattr(module, query_name.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` on DuckDB, loading only the input tables it references."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = table_path(data_dir, name)
            if name in sql and Path(path).exists():
                conn.from_arrow(pq.read_table(path)).create(name)
        return conn.sql(sql).to_arrow_table()


def plain(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def index_by_key(result: DataFrame | pa.Table, *key_cols: str) -> dict[tuple, dict]:
    """Index the result rows by the given columns, which must form a unique key."""
    rows = plain(result).to_pylist()
    rows_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, tolerating floating-point error from summation order."""
    actual, expected = plain(actual), plain(expected)
    assert actual.schema == expected.schema
    assert_rows(actual, _to_tuples(expected))


def assert_rows(actual: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that `actual` contains exactly the `expected` rows, in any order."""
    actual_rows = sorted(_to_tuples(plain(actual)), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.5f}" if type(value) in (int, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-8)
    return got == want
