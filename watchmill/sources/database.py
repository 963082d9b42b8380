"""Storage backends for dashboard tables: a JDBC database or a folder of Parquet tables."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from watchmill import files
from watchmill.errors import DatabaseError
from watchmill.session import get_setting
from watchmill.sources.tables import VersionedTable
from watchmill.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_MAX_LOAD_ATTEMPTS = 3
DEFAULT_CONNECTIONS = 8

# Maps column names to SQL types. Only used when a table has to be created.
ColumnTypes = Mapping[str, str] | None


class Database(Protocol):
    def check(self) -> None:
        """Raise :class:`DatabaseError` if tables cannot be published."""

    def replace(
        self, table: str, df: DataFrame, column_types: ColumnTypes = None
    ) -> None:
        """Atomically replace all rows of a table, creating it if it does not exist."""

    def read(self, table: str) -> DataFrame:
        """Read a published table."""


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


class JdbcDatabase:
    """A JDBC database, loaded in parallel over at most ``max_connections`` connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = DEFAULT_CONNECTIONS,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections

    def check(self) -> None:
        with self._transaction():
            logger.info("The database can be reached")

    def replace(
        self, table: str, df: DataFrame, column_types: ColumnTypes = None
    ) -> None:
        """Load a staging table, then replace the target table's rows in one transaction.

        The dashboard never sees a partially loaded table, and an existing table keeps its column
        types, indexes and grants. A new table uses ``column_types``, or Spark's widest types.
        """
        staging_table = f"{_validate_table_name(table)}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(map(self._quote, df.columns))
        ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in (column_types or {}).items()
        )
        create_options = {"createTableColumnTypes": ddl} if ddl else {}
        for name, options in ((table, create_options), (staging_table, {})):
            df.limit(0).write.options(**options).jdbc(
                self.url, name, "ignore", self.properties
            )
        try:
            row_count = self._load_staging(staging_table, df)
            with self._transaction() as statement:
                statement.executeUpdate(f"DELETE FROM {table}")
                statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        logger.info("Published %d rows to %s", row_count, table)

    def read(self, table: str) -> DataFrame:
        """Read a table, partitioning the read across connections by its integer columns, if any."""
        unpartitioned_df = self.spark.read.jdbc(
            self.url, table, properties=self.properties
        )
        hash_terms = [
            f"ABS(MOD(COALESCE({self._quote(name)}, 0), {self.connections}))"
            for name, data_type in unpartitioned_df.dtypes
            if data_type in ("int", "bigint")
        ]
        if not hash_terms:
            return unpartitioned_df
        partition_expr = f"MOD({' + '.join(hash_terms)}, {self.connections})"
        predicates = [
            f"{partition_expr} = {index}" for index in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def _load_staging(self, staging_table: str, df: DataFrame) -> int:
        """Load ``df`` into the staging table and return the verified row count.

        If an executor is lost just after a task commits, Spark reruns the task and inserts
        duplicates. On a row count mismatch, the table is cleared and the load is retried.
        """
        expected = df.count()
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "append", self.properties)
            with self._transaction() as statement:
                result = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
                result.next()
                actual = result.getLong(1)
                result.close()
                if actual == expected:
                    return expected
                logger.warning(
                    "%s holds %d rows instead of %d", staging_table, actual, expected
                )
                statement.executeUpdate(f"DELETE FROM {staging_table}")
        raise DatabaseError(
            f"{staging_table} held the wrong number of rows {_MAX_LOAD_ATTEMPTS} times"
        )

    def _quote(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            # Java's DriverManager does not see connector JARs added with --jars.
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction. Commit on success and roll back on error."""
        try:
            connection = self._connect()
            try:
                connection.setAutoCommit(False)
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
            finally:
                connection.close()
        except Py4JJavaError as error:
            raise DatabaseError(error.java_exception.toString()) from error


class FolderDatabase:
    """Publishes tables as versioned Parquet folders, for dashboards that read the data lake."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def check(self) -> None:
        if not files.exists(self.spark, self.folder):
            raise DatabaseError(f"The table folder {self.folder} does not exist")

    def replace(
        self, table: str, df: DataFrame, column_types: ColumnTypes = None
    ) -> None:
        versioned_table = self._versions(table)
        version = versioned_table.next_number()
        versioned_table.write(df, version)
        logger.info("Published %s", versioned_table.path(version))

    def read(self, table: str) -> DataFrame:
        return self._versions(table).read_latest()

    def _versions(self, table: str) -> VersionedTable:
        return VersionedTable(
            self.spark, files.join(self.folder, _validate_table_name(table))
        )


def get_configured_database(spark: SparkSession) -> JdbcDatabase | None:
    """Return the database defined by the ``jdbc.*`` settings, or None if ``jdbc.url`` is unset."""
    url = get_setting(spark, "jdbc.url")
    if url is None:
        return None
    settings = {
        key: get_setting(spark, f"jdbc.{key}") for key in ("user", "password", "driver")
    }
    properties = {key: value for key, value in settings.items() if value is not None}
    max_connections = int(get_setting(spark, "jdbc.connections") or DEFAULT_CONNECTIONS)
    return JdbcDatabase(spark, url, properties, max_connections)


def create_temp_database(spark: SparkSession) -> Database:
    """Create an empty database that needs no server and lasts until the application ends.

    In local mode with local scratch storage, this is the embedded Derby bundled with Spark.
    Otherwise it is a shared folder, since separate executors cannot reach an embedded database.
    """
    scratch_folder = create_scratch_folder(spark, "database")
    local_path = files.to_local_path(spark, scratch_folder)
    if local_path is None or not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        return FolderDatabase(spark, scratch_folder)
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", files.join(local_path, "derby.log")
    )
    return JdbcDatabase(spark, f"jdbc:derby:{local_path}/dashboard;create=true")


def get_dashboard_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a temporary one."""
    database = get_configured_database(spark)
    if database is None:
        logger.warning(
            "No jdbc.url is set: publishing to a database that ends with this run"
        )
    return database or create_temp_database(spark)
