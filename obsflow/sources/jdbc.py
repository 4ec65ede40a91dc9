"""JDBC-backed serving table."""

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.sources.serving import PRIMARY_KEY, REQUIRED
from obsflow.weather import METRICS

# Environment variables that hold the PostgreSQL connection settings.
_CONNECTION_ENV_VARS = (
    "WEATHER_DB_HOST",
    "WEATHER_DB_PORT",
    "WEATHER_DB_NAME",
    "WEATHER_DB_USER",
    "WEATHER_DB_PASSWORD",
)

_STANDARD_TYPES = {
    "double": "DOUBLE PRECISION",
    "bigint": "BIGINT",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP",
}
_POSTGRESQL_TYPES = {**_STANDARD_TYPES, "timestamp": "TIMESTAMP WITH TIME ZONE"}


@dataclass(frozen=True)
class Database:
    """Connection settings for a database that supports standard ``MERGE``, e.g. PostgreSQL 15+."""

    url: str
    user: str
    password: str = field(repr=False)
    jdbc_class: str = "org.postgresql.Driver"

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "Database":
        """Load settings from the environment, failing fast with a list of any missing variables."""
        missing = [name for name in _CONNECTION_ENV_VARS if not env.get(name)]
        if missing:
            raise ValueError(f"Missing database settings: {', '.join(missing)}")
        host, port, name, user, password = (env[name] for name in _CONNECTION_ENV_VARS)
        return cls(f"jdbc:postgresql://{host}:{port}/{name}", user, password)

    @property
    def is_postgresql(self) -> bool:
        """Whether the database uses the PostgreSQL dialect."""
        return self.url.startswith("jdbc:postgresql:")

    def options(self) -> dict[str, str]:
        """Return the connection settings as Spark JDBC options."""
        return dict(
            url=self.url, user=self.user, password=self.password, driver=self.jdbc_class
        )


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


@dataclass(frozen=True)
class JdbcServingTable:
    """Serving table upserted by bulk-loading a staging table and running one database ``MERGE``.

    Attributes:
        hour_column: Name of the ``local_hour`` column in the database.
        connections: Maximum concurrent connections that executors use to load the staging table.
    """

    spark: SparkSession
    database: Database
    table: str = "weather_hourly"
    hour_column: str = "hour"
    connections: int = 16
    batch_size: int = 10_000

    def read(self) -> DataFrame:
        """Read the serving table in parallel, partitioned by longitude range."""
        df = self.spark.read.load(
            format="jdbc",
            dbtable=_quote_identifier(self.table),
            customSchema=f"`{self.hour_column}` timestamp_ntz",
            partitionColumn="longitude",
            lowerBound=-180,
            upperBound=180,
            numPartitions=self.connections,
            fetchsize=self.batch_size,
            **self.database.options(),
        )
        return df.withColumnRenamed(self.hour_column, "local_hour")

    def upsert(self, df: DataFrame, export_id: int) -> int:
        """Stage ``df``, merge it in one transaction and return the affected row count."""
        with self.stage(
            df, export_id
        ) as staging_table, self._transaction() as connection:
            if not self._has_table(connection, self.table):
                self._execute(connection, self.create_statement())
            return self._execute(connection, self.merge_statement(staging_table))

    @contextmanager
    def stage(self, df: DataFrame, export_id: int) -> Iterator[str]:
        """Load ``df`` into a per-run staging table, yield its name and drop it on exit."""
        staging_table = f"staging_{export_id}_{uuid4().hex}"
        try:
            df.select(*schemas.STAGING).write.save(
                format="jdbc",
                dbtable=_quote_identifier(staging_table),
                createTableColumnTypes="hour_text VARCHAR(19)",
                numPartitions=self.connections,
                batchsize=self.batch_size,
                **self.database.options(),
            )
            yield staging_table
        finally:
            with self._transaction() as connection:
                if self._has_table(connection, staging_table):
                    self._execute(
                        connection, f"DROP TABLE {_quote_identifier(staging_table)}"
                    )

    def create_statement(self) -> str:
        """Build the ``CREATE TABLE`` statement for the serving table, including constraints."""
        types = _POSTGRESQL_TYPES if self.database.is_postgresql else _STANDARD_TYPES
        column_defs = ", ".join(
            f"{self._column(name)} {types[sql_type]}"
            + (" NOT NULL" if name in PRIMARY_KEY + REQUIRED else "")
            for name, sql_type in schemas.SERVING.items()
        )
        key = ", ".join(map(self._column, PRIMARY_KEY))
        return f"CREATE TABLE {_quote_identifier(self.table)} ({column_defs}, PRIMARY KEY ({key}))"

    def merge_statement(self, staging_table: str) -> str:
        """Build the ``MERGE`` that inserts new keys and updates rows whose metrics changed.

        If an executor is lost just after a task commits, the retried task stages duplicate rows.
        On PostgreSQL they are deduplicated; on other databases the export fails safely.
        """
        source_sql = _quote_identifier(staging_table)
        if self.database.is_postgresql:
            source_sql = f"(SELECT DISTINCT * FROM {source_sql})"
        target = {name: f"t.{self._column(name)}" for name in schemas.SERVING}
        source = {name: f"s.{_quote_identifier(name)}" for name in schemas.SERVING}
        source["local_hour"] = 'CAST(s."hour_text" AS TIMESTAMP)'
        merge_condition = " AND ".join(
            f"{target[name]} = {source[name]}" for name in PRIMARY_KEY
        )
        update_condition = " OR ".join(
            f"{target[name]} <> {source[name]} OR ({target[name]} IS NULL) <> ({source[name]} IS NULL)"
            for name in METRICS
        )
        assignments = ", ".join(
            f"{self._column(name)} = {source[name]}"
            for name in source
            if name not in PRIMARY_KEY
        )
        return (
            f"MERGE INTO {_quote_identifier(self.table)} t USING {source_sql} s ON {merge_condition}"
            f" WHEN MATCHED AND ({update_condition}) THEN UPDATE SET {assignments}"
            f" WHEN NOT MATCHED THEN INSERT ({', '.join(map(self._column, source))})"
            f" VALUES ({', '.join(source.values())})"
        )

    def _column(self, name: str) -> str:
        return _quote_identifier(self.hour_column if name == "local_hour" else name)

    @contextmanager
    def _transaction(self) -> Iterator:
        database = self.database
        connect = self.spark._jvm.java.sql.DriverManager.getConnection
        with closing(
            connect(database.url, database.user, database.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @staticmethod
    def _has_table(connection, table_name: str) -> bool:
        metadata = connection.getMetaData()
        with closing(
            metadata.getTables(None, connection.getSchema(), table_name, None)
        ) as tables:
            while tables.next():
                if tables.getString("TABLE_NAME") == table_name:
                    return True
        return False

    @staticmethod
    def _execute(connection, sql: str) -> int:
        with closing(connection.createStatement()) as statement:
            return statement.executeUpdate(sql)
