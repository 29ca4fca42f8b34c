"""JDBC access to a relational database, using caller-supplied connection settings.

Spark commits each task's rows separately, so a task retried after an executor loss would insert
duplicates. Both `append` and `replace` guard against this.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailstat import runlog
from hailstat.schemas import Columns
from hailstat.session import cached, is_local_mode

SETTINGS_PREFIX = "spark.hailstat.jdbc."
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, connection properties and a connection limit."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database at `spark.hailstat.jdbc.url`, or None if that isn't set.

        Other settings with that prefix, such as `user` and `password`, become JDBC properties.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = properties.pop("url", None)
        connections = int(properties.pop("connections", cls.connections))
        return None if url is None else cls(spark, url, properties, connections)

    def ensure_table(
        self,
        table: str,
        columns: Columns,
        required: Sequence[str] = (),
        key: str | None = None,
        index: str | None = None,
    ) -> None:
        """Create `table` with the database's native column types if it doesn't exist."""
        schema = ", ".join(
            f"`{name}` {data_type}{' NOT NULL' if name in (key, *required) else ''}"
            for name, data_type in columns.items()
        )
        try:
            self._write(
                self.spark.createDataFrame([], schema).limit(0), table, "errorifexists"
            )
        except AnalysisException as error:
            if "already exists" in str(error):
                return
            raise
        if key is not None:
            self.execute(f'ALTER TABLE {table} ADD PRIMARY KEY ("{key}")')
        if index is not None:
            self.execute(f'CREATE INDEX {table}_by_{index} ON {table} ("{index}")')

    def append(self, df: DataFrame, table: str, key: str) -> None:
        """Insert the rows whose integer `key` isn't already in `table`.

        A retried task violates the primary key and fails the write. The next attempt skips the rows
        that were already committed.
        """
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            existing_df = (
                self.read(table, key)
                .select(key)
                .filter(col(key).between(min_key, max_key))
            )
            new_df = df.join(existing_df, key, "left_anti").repartitionByRange(
                self.connections, key
            )
            try:
                # Write in key order so that each connection fills its own range of the index.
                self._write(new_df.sortWithinPartitions(key), table, "append")
                return
            except Py4JJavaError:
                if attempt == WRITE_ATTEMPTS:
                    raise
                runlog.record("jdbc", "append failed", logging.WARNING, table=table)

    def replace(
        self, df: DataFrame, table: str, key: str, stale_df: DataFrame | None = None
    ) -> None:
        """Delete the stored rows whose `key` appears in `df` or `stale_df`, then insert `df`.

        The executors load a staging table, and the delete and insert run in one transaction, so
        readers see either the old rows or the new ones.
        """
        with ExitStack() as stack:
            staging_tables = [stack.enter_context(self._staged(df, like=table))]
            if stale_df is not None:
                stale_keys_df = stale_df.select(key).distinct()
                staging_tables.append(
                    stack.enter_context(self._staged(stale_keys_df, like=table))
                )
            column_list = _quote_identifiers(df.columns)
            self.execute(
                *(
                    f'DELETE FROM {table} WHERE "{key}" IN (SELECT DISTINCT "{key}" FROM {staging_table})'
                    for staging_table in staging_tables
                ),
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_tables[0]}",
            )

    def read(self, table: str, key: str) -> DataFrame:
        """Read `table` in parallel, partitioned by its integer `key`. Filters are pushed down."""
        bounds_sql = (
            f'SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {table}'
        )
        min_key, max_key = self.query(bounds_sql).fillna(0).first()
        reader = self.spark.read.options(**self.properties)
        return reader.jdbc(self.url, table, key, min_key, max_key, self.connections)

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database over a single connection. Intended for small results."""
        return self.spark.read.options(**self.properties).jdbc(
            self.url, f"({sql}) answer"
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements that Spark's reader and writer can't express, in one transaction."""
        with closing(self._connect(self.url)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    @contextmanager
    def _staged(self, df: DataFrame, like: str) -> Iterator[str]:
        """Load `df` into a staging table with the column types of `like`, and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex}"
        column_list = _quote_identifiers(df.columns)
        self.execute(
            f"CREATE TABLE {staging_table} AS SELECT {column_list} FROM {like} WITH NO DATA"
        )
        try:
            self._load_exactly(df, staging_table)
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _load_exactly(self, df: DataFrame, staging_table: str) -> None:
        """Load `df` into an empty table, starting over if a retried task inserted duplicates."""
        with cached(df.repartition(self.connections)) as partitioned_df:
            expected_count = partitioned_df.count()
            for _ in range(WRITE_ATTEMPTS):
                self._write(partitioned_df, staging_table, "append")
                if (
                    self.query(
                        f"SELECT COUNT(*) AS loaded FROM {staging_table}"
                    ).first()[0]
                    == expected_count
                ):
                    return
                self.execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"{expected_count} rows didn't arrive exactly once in {WRITE_ATTEMPTS} tries"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, dict(self.properties))

    def _connect(self, url: str) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        java_properties = java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(url, java_properties)


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for testing, and drop it on exit.

    It opens no port and is visible only to the driver process, so it requires local mode.
    Unlike PostgreSQL, it rejects NaN and infinite doubles.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors can't reach an in-process database; supply a JDBC URL"
        )
    system = spark.sparkContext._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    database = Database(spark, url, connections=4)
    database._connect(f"{url};create=true").close()
    try:
        yield database
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            database._connect(f"{url};drop=true")


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
