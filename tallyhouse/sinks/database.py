"""Database configuration, table definitions and JDBC access.

PostgreSQL is the production target. Embedded Derby, which ships with Spark, is the fallback in
local mode.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tallyhouse.errors import ConfigurationError
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.sql_text import validate_table_name
from tallyhouse.workspace import is_local_mode, shared_folder

URL_SETTING = "spark.tallyhouse.database.url"
USER_SETTING = "spark.tallyhouse.database.user"
PASSWORD_ENV_VAR = "PGPASSWORD"

BATCH_SIZE = 20_000
CONNECTIONS = 8

_ENCRYPTED_MODES = ("require", "verify-ca", "verify-full")
_NUMBER_TYPES = {IntegerType(): "INTEGER", LongType(): "BIGINT"}
_SPREADING_TEXTS = 3
# A temporary database needs no crash durability. Writers use table locks instead of row locks.
_TEMP_DATABASE_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.logSwitchInterval": str(2**26),
    "derby.storage.checkpointInterval": str(2**27),
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific JDBC settings and SQL syntax."""

    url_pattern: str
    jdbc_class: str
    remote: bool
    properties: Mapping[str, str]
    no_such_table: tuple[str, ...]
    staging_table: str
    unbounded_text: str
    writable_text: str
    units_per_character: int


POSTGRESQL = Dialect(
    url_pattern="jdbc:postgresql:",
    jdbc_class="org.postgresql.Driver",
    remote=True,
    properties={"ssl": "true", "sslmode": "require", "reWriteBatchedInserts": "true"},
    no_such_table=("42P01",),
    staging_table="UNLOGGED TABLE",
    unbounded_text="TEXT",
    writable_text="VARCHAR",
    units_per_character=1,
)
# Derby measures string length in UTF-16 code units, up to two per character. On Derby, Spark's JDBC
# writer can only write null strings to CLOB columns.
EMBEDDED_DERBY = Dialect(
    url_pattern="jdbc:derby:(?!//)",
    jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
    remote=False,
    properties={},
    no_such_table=("42X05", "42Y07"),
    staging_table="TABLE",
    unbounded_text="CLOB",
    writable_text="CLOB",
    units_per_character=2,
)


@dataclass(frozen=True)
class Table:
    """A table definition. ``widths`` gives each string column's maximum length in characters.

    Loads are partitioned by the ``period`` columns. With ``direct_loads``, string columns use a
    type compatible with Spark's JDBC writer.
    """

    name: str
    schema: StructType
    widths: Mapping[str, int]
    key: tuple[str, ...] = ()
    period: tuple[str, ...] = ()
    direct_loads: bool = False

    def __post_init__(self) -> None:
        validate_table_name(self.name)

    def column_type(self, column: str, dialect: Dialect, bounded: bool = True) -> str:
        data_type = self.schema[column].dataType
        if data_type != StringType():
            return _NUMBER_TYPES[data_type]
        if not bounded:
            return dialect.unbounded_text
        text_type = dialect.writable_text if self.direct_loads else "VARCHAR"
        return f"{text_type}({self.widths[column] * dialect.units_per_character})"

    def create_statement(self, dialect: Dialect) -> str:
        definitions = []
        for name in self.schema.names:
            constraint = " NOT NULL" if name in self.key else ""
            definitions.append(
                f"{quoted(name)} {self.column_type(name, dialect)}{constraint}"
            )
        if self.key:
            definitions.append(f"PRIMARY KEY ({', '.join(map(quoted, self.key))})")
        return f"CREATE TABLE {self.name} ({', '.join(definitions)})"

    def shares(self, num_partitions: int) -> list[str]:
        """Return disjoint JDBC partition predicates covering every row of a table without a key.

        Rows are bucketed on the numeric columns plus the lengths of the first few string columns,
        so that even a single month's rows are distributed across partitions.
        """
        numeric_cols = [
            column.name for column in self.schema if column.dataType in _NUMBER_TYPES
        ]
        string_cols = [name for name in self.schema.names if name not in numeric_cols]
        length_exprs = [
            f"LENGTH({quoted(name)})" for name in string_cols[:_SPREADING_TEXTS]
        ]
        hash_inputs = [*map(quoted, numeric_cols), *length_exprs]
        hash_expr = " + ".join(
            f"ABS(MOD(COALESCE({expr}, 0), {num_partitions}))" for expr in hash_inputs
        )
        return [
            f"MOD({hash_expr}, {num_partitions}) = {i}" for i in range(num_partitions)
        ]


class Transaction:
    """A JDBC transaction for server-side SQL statements, with no bulk data transfer."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, parameters: Sequence[object] = ()) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def numbers(
        self, sql: str, parameters: Sequence[object] = ()
    ) -> list[tuple[int, ...]]:
        """Run a small control query and return its rows as integer tuples, with nulls as zero."""
        with self._prepared(sql, parameters) as statement:
            result_set, rows = statement.executeQuery(), []
            column_indices = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(result_set.getLong(i) for i in column_indices))
            return rows

    @contextmanager
    def _prepared(self, sql: str, parameters: Sequence[object]) -> Iterator:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for i, value in enumerate(parameters, start=1):
                statement.setObject(i, value)
            yield statement


@dataclass(frozen=True)
class Database:
    """A JDBC URL with credentials. Remote connections require SSL."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        effective_properties = self.connection_properties | dict(
            parse_qsl(self.url.partition("?")[2])
        )
        if (
            self.dialect.remote
            and effective_properties["sslmode"].lower() not in _ENCRYPTED_MODES
        ):
            raise ConfigurationError(
                f"sslmode must be one of {', '.join(_ENCRYPTED_MODES)}"
            )

    @property
    def dialect(self) -> Dialect:
        for dialect in (POSTGRESQL, EMBEDDED_DERBY):
            if re.match(dialect.url_pattern, self.url):
                return dialect
        raise ConfigurationError(
            "only PostgreSQL and embedded Derby addresses are supported"
        )

    @property
    def connection_properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        merged = {**self.dialect.properties, **self.properties, **credentials}
        return {name: value for name, value in merged.items() if value is not None}

    @property
    def spark_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "driver": self.dialect.jdbc_class,
            **self.connection_properties,
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.connection_properties.items():
            properties.setProperty(name, value)
        jdbc_driver = getattr(spark._jvm, self.dialect.jdbc_class)()
        with closing(jdbc_driver.connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def has_table(self, spark: SparkSession, table: Table) -> bool:
        try:
            with self.transaction(spark) as transaction:
                transaction.numbers(f"SELECT COUNT(*) FROM {table.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _get_sql_state(spark, error) not in self.dialect.no_such_table:
                raise
            return False
        return True

    def ensure_table(self, spark: SparkSession, table: Table) -> None:
        """Create ``table`` if it does not exist. An existing table is never altered."""
        if not self.has_table(spark, table):
            with self.transaction(spark) as transaction:
                transaction.execute(table.create_statement(self.dialect))

    def read(
        self, spark: SparkSession, table: Table, num_partitions: int = CONNECTIONS
    ) -> DataFrame:
        """Read ``table`` in parallel, using one JDBC connection per partition.

        Tables with a numeric key are range-partitioned, so each connection scans only its own rows.
        """
        if not table.key or table.schema[table.key[0]].dataType not in _NUMBER_TYPES:
            return self.read_where(spark, table, table.shares(num_partitions))
        key = quoted(table.key[0])
        with self.transaction(spark) as transaction:
            [(min_key, max_key)] = transaction.numbers(
                f"SELECT MIN({key}), MAX({key}) FROM {table.name}"
            )
        bounds = sorted(
            {
                min_key + (max_key - min_key) * i // num_partitions
                for i in range(1, num_partitions)
            }
        )
        lower_predicates = ["1 = 1", *(f"{key} > {bound}" for bound in bounds)]
        upper_predicates = [*(f"{key} <= {bound}" for bound in bounds), "1 = 1"]
        return self.read_where(
            spark,
            table,
            list(map(" AND ".join, zip(lower_predicates, upper_predicates))),
        )

    def read_where(
        self, spark: SparkSession, table: Table, predicates: Sequence[str]
    ) -> DataFrame:
        """Read the rows matching the SQL ``predicates``, using one connection per predicate."""
        reader = spark.read.option("fetchsize", BATCH_SIZE)
        # Disable predicate pushdown, since databases may ignore case or trailing spaces in strings.
        properties = {**self.spark_options, "pushDownPredicate": "false"}
        df = reader.jdbc(
            self.url, table.name, predicates=predicates, properties=properties
        )
        return conform_to_schema(df, table.schema)


def quoted(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def session_database(spark: SparkSession) -> Database:
    """Return the database configured for the session, falling back to embedded Derby.

    An embedded database is visible only to its own process, so clusters must configure a URL.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(
            url, spark.conf.get(USER_SETTING, None), os.environ.get(PASSWORD_ENV_VAR)
        )
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return _get_temp_database(spark)


def _get_temp_database(spark: SparkSession) -> Database:
    """Return a per-application embedded database, on disk if the shared directory is local."""
    location = urlsplit(
        f"{shared_folder(spark)}/database-{spark.sparkContext.applicationId}"
    )
    on_disk = location.scheme in ("", "file")
    database = Database(
        f"jdbc:derby:{location.path if on_disk else 'memory:scratch'};create=true"
    )
    log_settings = (
        {"derby.stream.error.file": f"{location.path}.log"} if on_disk else {}
    )
    # Derby reads JVM system properties at database startup; they must not leak to other databases.
    system = spark._jvm.java.lang.System
    settings = _TEMP_DATABASE_SETTINGS | log_settings
    unset_properties = [name for name in settings if system.getProperty(name) is None]
    try:
        for name in unset_properties:
            system.setProperty(name, settings[name])
        with database.transaction(spark):
            return database
    finally:
        for name in unset_properties:
            system.clearProperty(name)


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    is_sql_error = spark._jvm.java.lang.Class.forName(
        "java.sql.SQLException"
    ).isInstance(cause)
    return cause.getSQLState() if is_sql_error else None
