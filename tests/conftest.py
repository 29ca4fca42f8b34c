"""Shared fixtures: the Spark session, sample datasets and factories for small test datasets."""

import json
import logging
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from hailstat.session import build_session
from hailstat.sources.dataset import read_table
from hailstat.sources.jdbc import Database, in_process_database
from hailstat.warehouse import Warehouse
from tests.awkward import LARGE_SCALE_SETTINGS, generate_edge_case_tables
from tests.rows import write_dataset

pytest.register_assert_rewrite("tests.compare")

# Jobs on tiny inputs finish before the JVM's optimizing JIT compiler pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
MAX_CONCURRENT_CASES = 8


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "hailstat-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            # Results must not depend on the session time zone, so use an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def dataset(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new dataset, leaving the rest empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("dataset"), **tables)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(
    spark: SparkSession, dataset: Callable[..., str]
) -> Callable[[str, list], DataFrame]:
    """Return a factory that builds a DataFrame for the named input table from rows."""
    return lambda name, rows: read_table(spark, dataset(**{name: rows}), name)


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    with in_process_database(spark) as db:
        yield db


@pytest.fixture
def logged(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[dict]]:
    """Return a function that filters the captured job log records by message."""
    caplog.set_level(logging.INFO, "hailstat")

    def get_log_records(message: str) -> list[dict]:
        records = (
            json.loads(log.message) for log in caplog.records if log.name == "hailstat"
        )
        return [record for record in records if record["message"] == message]

    return get_log_records


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(setting: Callable[[str, object], None]) -> None:
    for name, value in LARGE_SCALE_SETTINGS.items():
        setting(name, value)


@pytest.fixture(scope="module")
def worked_out() -> dict[str, Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, worked_out: dict[str, Future]
) -> Callable:
    """Provide a runner that returns `func(session, **params)` for the current parametrized case.

    Small queries leave most cores idle, so the first case runs all selected cases concurrently and
    caches the results. Each case gets its own Spark session with the given settings.
    """

    def get_result(func: Callable, settings: Mapping[str, str] | None = None) -> object:
        def run_in_new_session(case: pytest.Function) -> object:
            session = spark.newSession()
            for name, value in (settings or {}).items():
                session.conf.set(name, value)
            return func(session, **case.callspec.params)

        if request.node.nodeid not in worked_out:
            with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        worked_out[case.nodeid] = pool.submit(run_in_new_session, case)
        return worked_out[request.node.nodeid].result()

    return get_result
