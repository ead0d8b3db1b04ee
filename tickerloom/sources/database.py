"""Read and write staging tables in a relational database over JDBC."""

import math
import sys
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickerloom.functions.numbers import any_true
from tickerloom.schemas import MAX_LENGTHS, PUBLISHED_COLUMN_NAMES, SCHEMAS
from tickerloom.session import map_concurrently, runs_in_one_process

# Session settings: <prefix>url, <prefix>user, <prefix>password and <prefix>connections.
SETTING_PREFIX = "spark.tickerloom.jdbc."
DEFAULT_CONNECTIONS = 8
_ROWS_PER_TRIP = 10_000
_LOAD_ATTEMPTS = 3

_SQL_TYPES = {"bigint": "BIGINT", "date": "DATE", "double": "DOUBLE PRECISION"}
_KEY_COLUMNS = ("id", "date", "stock")
# Derby does not support infinity, so the largest double is used as a sentinel value.
_DERBY_STAND_INS = {math.inf: sys.float_info.max, -math.inf: -sys.float_info.max}


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database. Both can rename and drop tables inside a transaction.

    Columns use the published names, such as ``"Gross Profit"``, so existing SQL keeps working.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a ``Database`` from the session's JDBC settings.

        If no URL is set, a local session falls back to an embedded Derby database.
        Executors in other processes cannot connect to it, so a cluster must configure a URL.
        """
        keys = ("url", "user", "password", "connections")
        settings = {key: spark.conf.get(SETTING_PREFIX + key, None) for key in keys}
        credentials = {
            key: settings[key] for key in ("user", "password") if settings[key]
        }
        connections = int(settings["connections"] or DEFAULT_CONNECTIONS)
        return cls(
            spark, settings["url"] or _get_embedded_url(spark), credentials, connections
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the given tables. Rows must be typed and fit ``MAX_LENGTHS``.

        Spark commits each task's rows separately, so they are written to temporary tables that
        are then renamed to the target names in a single transaction.
        """
        load_id = uuid.uuid4().hex[:12]
        tmp_names = {table: f"{table}_{load_id}" for table in tables}
        with self._transaction() as connection:
            for table, df in tables.items():
                columns_ddl = ", ".join(map(self._column_sql, df.schema))
                _execute(
                    connection, f'CREATE TABLE "{tmp_names[table]}" ({columns_ddl})'
                )
        try:
            map_concurrently(
                self.spark, lambda t: self._insert(tmp_names[t], tables[t]), tables
            )
            with self._transaction() as connection:
                for table in tables:
                    _execute(
                        connection,
                        f'ALTER TABLE "{tmp_names[table]}" ADD PRIMARY KEY ("ID")',
                    )
                    _drop_table_if_exists(connection, table)
                    _execute(connection, self._rename_sql(tmp_names[table], table))
        finally:
            with self._transaction() as connection:
                for tmp_name in tmp_names.values():
                    _drop_table_if_exists(connection, tmp_name)

    def read(self, table: str) -> DataFrame:
        """Read the whole table over parallel connections, partitioned by ``ID`` range.

        A staged table is cast to its declared schema, regardless of which tool created it, and
        must contain every declared column.
        """
        with self._transaction() as connection:
            min_id = _query_scalar(connection, f'SELECT MIN("ID") FROM "{table}"')
            max_id = _query_scalar(connection, f'SELECT MAX("ID") FROM "{table}"')
        jdbc_df = self.spark.read.format("jdbc").load(
            **self._options(table),
            partitionColumn="ID",
            lowerBound=min_id,
            upperBound=max_id,
            fetchsize=_ROWS_PER_TRIP,
            # Database string comparisons may ignore trailing spaces; symbols must match exactly.
            pushDownPredicate=False,
        )
        df = jdbc_df.withColumnsRenamed(
            {db_name: name for name, db_name in PUBLISHED_COLUMN_NAMES.items()}
        )
        if schema := SCHEMAS.get(table):
            if missing := [
                PUBLISHED_COLUMN_NAMES[name]
                for name in schema.names
                if name not in df.columns
            ]:
                raise ValueError(
                    f"the database's table {table} lacks the columns {missing}"
                )
            df = df.select(
                *[F.col(column.name).cast(column.dataType) for column in schema]
            )
        sentinel_to_inf = {
            sentinel: value for value, sentinel in _DERBY_STAND_INS.items()
        }
        return (
            df.replace(sentinel_to_inf, subset=_get_double_columns(df))
            if self._is_derby
            else df
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _insert(self, table: str, df: DataFrame) -> None:
        """Load ``df`` into an empty temporary table.

        If an executor is lost after a task commits but before it reports success, Spark retries
        the task and duplicates its rows. A row count check detects this, and the table is then
        cleared and reloaded.
        """
        if self._is_derby:
            df = _replace_with_sentinels(df)
        jdbc_df = df.withColumnsRenamed(PUBLISHED_COLUMN_NAMES)
        writer = jdbc_df.write.format("jdbc").mode("append")
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            writer.save(**self._options(table), batchsize=_ROWS_PER_TRIP)
            with self._transaction() as connection:
                if (
                    _query_scalar(connection, f'SELECT COUNT(*) FROM "{table}"')
                    == expected_count
                ):
                    return
                _execute(connection, f'DELETE FROM "{table}"')
        raise RuntimeError(
            f"{table} never held exactly the {expected_count} rows that were sent"
        )

    def _options(self, table: str) -> dict[str, str]:
        options = {
            "url": self.url,
            "dbtable": f'"{table}"',
            "numPartitions": str(self.connections),
        }
        return options | self.credentials

    def _column_sql(self, column: StructField) -> str:
        name = column.name
        dtype = column.dataType.simpleString()
        if dtype != "string":
            sql_type = _SQL_TYPES[dtype]
        elif not self._is_derby:
            sql_type = f"VARCHAR({MAX_LENGTHS[name]})"
        else:
            # Derby measures length in UTF-16 code units and accepts Spark's null strings only in
            # CLOB columns.
            sql_type = f"{'VARCHAR' if name in _KEY_COLUMNS else 'CLOB'}({2 * MAX_LENGTHS[name]})"
        return f'"{PUBLISHED_COLUMN_NAMES[name]}" {sql_type}{" NOT NULL" if name in _KEY_COLUMNS else ""}'

    def _rename_sql(self, old: str, new: str) -> str:
        if self._is_derby:
            return f'RENAME TABLE "{old}" TO "{new}"'
        return f'ALTER TABLE "{old}" RENAME TO "{new}"'

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _get_embedded_url(spark: SparkSession) -> str:
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise write a log file to the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    return "jdbc:derby:memory:tickerloom;create=true"


def _replace_with_sentinels(df: DataFrame) -> DataFrame:
    if not df.filter(
        any_true(F.abs(name) == sys.float_info.max for name in _get_double_columns(df))
    ).isEmpty():
        raise ValueError(
            "Derby cannot hold the largest double, which stands for infinity there"
        )
    return df.replace(_DERBY_STAND_INS, subset=_get_double_columns(df))


def _get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def _execute(connection, sql: str) -> None:
    connection.createStatement().executeUpdate(sql)


def _query_scalar(connection, sql: str) -> int:
    result_set = connection.createStatement().executeQuery(sql)
    try:
        result_set.next()
        return result_set.getLong(1)
    finally:
        result_set.close()


def _drop_table_if_exists(connection, table: str) -> None:
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), table, None
    )
    table_names = []
    while result_set.next():
        table_names.append(result_set.getString("TABLE_NAME"))
    result_set.close()
    if table in table_names:
        _execute(connection, f'DROP TABLE "{table}"')
