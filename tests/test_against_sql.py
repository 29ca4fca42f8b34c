"""Test queries against their DuckDB reference SQL on sample data, and check empty input."""

import pytest

from hailstat.plans import catalog
from tests.compare import assert_tables_equal, run_sql, get_reference_sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# The two excluded queries report on execution rather than input rows; streaming tests cover them.
DETERMINISTIC_QUERIES = [
    name
    for name in QUERIES
    if name not in ("no_data_watchdog_live", "stream_progress_metrics")
]


def make_query_runner(data_dir: str):
    return lambda spark, name: QUERIES[name](spark, data_dir).toArrow()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(side_by_side, sample_dir, name):
    expected = run_sql(get_reference_sql(name), sample_dir)
    assert expected.num_rows > 0
    assert_tables_equal(side_by_side(make_query_runner(sample_dir)), expected)


@pytest.mark.parametrize("name", DETERMINISTIC_QUERIES)
def test_empty_input_returns_no_rows(side_by_side, dataset, name):
    assert side_by_side(make_query_runner(dataset())).num_rows == 0
