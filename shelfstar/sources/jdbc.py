"""JDBC-backed table store with parallel reads and writes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, to_json

from shelfstar.model import Table
from shelfstar.session import is_local
from shelfstar.sources.folders import resolve_hadoop_path
from shelfstar.sources.scratch import materialize, scratch_folder
from shelfstar.sources.store import Store

log = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3
# Environment variables that hold the database user and password.
CREDENTIAL_ENV_VARS = {"user": "SHELFSTAR_DB_USER", "password": "SHELFSTAR_DB_PASSWORD"}
# Unique string columns need an indexable type. It is wide because overlong names are reported
# rather than truncated.
_UNIQUE_TEXT_TYPE = "VARCHAR(2000)"
_TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}
# Additional connections only add contention inside Derby.
_DERBY_CONNECTIONS = 4
_DERBY_LOG_KEY = "derby.stream.error.file"
_DERBY_SHUTDOWN_SQLSTATE = "08006"


def credentials_from_env(env: Mapping[str, str]) -> dict[str, str]:
    """Return connection properties for the ``CREDENTIAL_ENV_VARS`` that are set in ``env``."""
    return {key: env[name] for key, name in CREDENTIAL_ENV_VARS.items() if name in env}


class JdbcStore(Store):
    """A store backed by a JDBC database; ``connections`` limits concurrent tasks per table.

    Tables are created with a primary key and, if ``constrained`` is set, with unique and foreign
    key constraints. Array columns are stored as JSON strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        constrained: bool = True,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.connections = connections
        self.constrained = constrained
        self._is_derby = url.startswith("jdbc:derby:")
        self._properties = dict(properties or {})
        self._options = {**_TRANSFER_OPTIONS, **self._properties}

    def unconstrained(self) -> JdbcStore:
        return JdbcStore(
            self.spark, self.url, self._properties, self.connections, False
        )

    def exists(self, table: Table) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            result = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            return result.next()

    def create(self, table: Table) -> None:
        # Spark chooses the database column types and declares literal columns NOT NULL.
        key_literals = {
            name: lit(0).cast(table.columns[name]) for name in table.primary_key
        }
        empty_df = _serialize_arrays(table, table.empty(self.spark)).withColumns(
            key_literals
        )
        writer = empty_df.write
        if self.constrained and _has_unique_text(table):
            writer = writer.option(
                "createTableColumnTypes", f"{table.unique} {_UNIQUE_TEXT_TYPE}"
            )
        writer.jdbc(self.url, table.name, properties=self._options)
        with self._connect() as connection:
            for clause in self._constraints(
                table, partial(_quote_identifier, connection)
            ):
                connection.createStatement().execute(
                    f"ALTER TABLE {table.name} ADD {clause}"
                )

    def create_if_absent(self, *tables: Table) -> list[Table]:
        # Create parent tables first, since a foreign key must reference an existing table.
        parents = super().create_if_absent(
            *(table for table in tables if not table.parents)
        )
        return parents + super().create_if_absent(
            *(table for table in tables if table.parents)
        )

    def _constraints(self, table: Table, quote: Callable[[str], str]) -> Iterator[str]:
        yield f"PRIMARY KEY ({', '.join(map(quote, table.primary_key))})"
        if not self.constrained:
            return
        if self._is_derby and _has_unique_text(table):
            # Derby ignores trailing spaces in comparisons, so add the length to the unique key.
            column = quote(table.unique)
            length_column = quote(f"{table.unique}_length")
            yield f"COLUMN {length_column} INTEGER GENERATED ALWAYS AS (LENGTH({column}))"
            yield f"UNIQUE ({column}, {length_column})"
        elif table.unique:
            yield f"UNIQUE ({quote(table.unique)})"
        for parent in filter(self.exists, table.parents):
            column = quote(parent.serial)
            yield f"FOREIGN KEY ({column}) REFERENCES {parent.name} ({column})"

    def read(self, table: Table) -> DataFrame:
        partition_column = table.primary_key[0]
        min_id, max_id = self._id_range(table, partition_column)
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            column=partition_column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=min(self.connections, max(max_id - min_id, 1)),
            properties=self._options,
        )
        arrays = {
            name: from_json(name, table.columns[name]) for name in _array_columns(table)
        }
        return table.conform(df.withColumns(arrays))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Insert rows using one transaction per task.

        If a task is lost just after committing, its retry fails with a primary key violation.
        The write is then retried with only the missing rows, so no duplicates are inserted.
        """
        pending_df = table.conform(rows)
        for _ in range(WRITE_ATTEMPTS - 1):
            try:
                return self._insert(table, pending_df)
            except Py4JJavaError:
                log.warning(
                    "A write to %s failed; trying its missing rows again", table.name
                )
                pending_df = materialize(self._missing(table, pending_df))
        return self._insert(table, pending_df)

    def _missing(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows not yet stored, including id collisions, which will fail on insert."""
        row_key = struct(*sorted({*table.primary_key, *table.key})).alias("_identity")
        stored = self.read(table).select(row_key)
        return (
            rows.select("*", row_key)
            .join(stored, "_identity", "left_anti")
            .drop("_identity")
        )

    def _insert(self, table: Table, rows: DataFrame) -> None:
        if self._is_derby and _has_unique_text(table):
            # Spark binds a null string as a null CLOB, which Derby rejects for a VARCHAR column.
            null_key_df = rows.filter(col(table.unique).isNull()).drop(table.unique)
            if not null_key_df.isEmpty():
                self._send(table, null_key_df)
            rows = rows.dropna(subset=table.unique)
        self._send(table, rows)

    def _send(self, table: Table, rows: DataFrame) -> None:
        # Range-partition and sort so each connection fills its own primary key range in order.
        partitioned_df = _serialize_arrays(table, rows).repartitionByRange(
            self.connections, *table.primary_key
        )
        writer = partitioned_df.sortWithinPartitions(*table.primary_key).write
        writer.jdbc(self.url, table.name, mode="append", properties=self._options)

    def _id_range(self, table: Table, column: str) -> tuple[int, int]:
        with self._connect() as connection:
            quoted_column = _quote_identifier(connection, column)
            result = connection.createStatement().executeQuery(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table.name}"
            )
            result.next()
            return result.getLong(1), result.getLong(2)

    def _connect(self) -> closing[JavaObject]:
        return closing(_open_connection(self.spark, self.url, self._properties))


@contextmanager
def embedded_database(
    spark: SparkSession, credentials: Mapping[str, str] | None = None
) -> Iterator[JdbcStore]:
    """Create an empty Derby database in scratch space for dry runs, and delete it on exit.

    The database opens no port and is visible only to this process, so it requires a local master.
    If ``credentials`` is given, connections must authenticate with that ``user`` and ``password``.
    """
    with scratch_folder(spark, "database") as folder:
        fs, path = resolve_hadoop_path(spark, folder)
        if not is_local(spark) or fs.getScheme() != "file":
            raise RuntimeError(
                "An embedded database needs a local master and scratch folder."
            )
        root = path.toUri().getPath()
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            _DERBY_LOG_KEY, f"{root}/derby.log"
        )
        url = f"jdbc:derby:{root}/tables"
        auth = dict(credentials or {})
        with closing(
            _open_connection(spark, url, {**auth, "create": "true"})
        ) as connection:
            if auth:
                statement = connection.prepareCall(
                    "CALL SYSCS_UTIL.SYSCS_CREATE_USER(?, ?)"
                )
                statement.setString(1, auth["user"])
                statement.setString(2, auth["password"])
                statement.execute()
                connection.createStatement().execute(
                    f"CREATE SCHEMA {connection.getSchema()}"
                )
        if auth:
            # Derby enforces authentication only after a restart.
            _shut_down_derby(spark, url, auth)
        try:
            yield JdbcStore(spark, url, auth, _DERBY_CONNECTIONS)
        finally:
            _shut_down_derby(spark, url, auth)


def _has_unique_text(table: Table) -> bool:
    return table.columns.get(table.unique) == "string"


def _array_columns(table: Table) -> list[str]:
    return [name for name, dtype in table.columns.items() if dtype.startswith("array")]


def _serialize_arrays(table: Table, df: DataFrame) -> DataFrame:
    return df.withColumns({name: to_json(name) for name in _array_columns(table)})


def _shut_down_derby(
    spark: SparkSession, url: str, credentials: Mapping[str, str]
) -> None:
    try:
        _open_connection(spark, url, {**credentials, "shutdown": "true"})
    except Py4JJavaError as error:
        # Derby reports a clean shutdown as an exception.
        if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
            raise


def _open_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _quote_identifier(connection: JavaObject, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"
