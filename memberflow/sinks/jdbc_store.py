"""Store implementation backed by a relational database over JDBC.

Executors load each change into a staging table in parallel. One transaction then merges all staged
rows into their target tables and records the commit, so no row passes through the Spark driver.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, struct, to_json, unix_micros

from memberflow.errors import StateConflictError
from memberflow.functions.text import fingerprint, truncate_with_digest
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.tables import empty_table

_COMMIT_TABLE = Table(
    "last_commit", {"version": "bigint", "notes": "string"}, key=["version"]
)

# VARCHAR length of string columns. Longer values are truncated and suffixed with their digest.
_TEXT_WIDTH = 4000

# Digest of a row's key, or of all its columns if there is no key. The database matches rows on this alone.
_DIGEST = "row_digest"

# Tables with `sorted_by` keep growing, so they are read with one JDBC partition per digest range.
_DIGEST_RANGES = [("0", "4"), ("4", "8"), ("8", "c"), ("c", "g")]


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL and options for Spark's JDBC source, such as `user` and `password`."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table with one partition per predicate. Filters are pushed down to the database."""
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.options)
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class JdbcStore(Store):
    """A store whose database tables are named `<prefix>_<table>`. Missing tables are created.

    Keys are matched by digest, so they can be any length and remain distinct even if the
    database collation ignores case or trailing spaces.
    """

    def __init__(self, spark: SparkSession, database: JdbcConfig, prefix: str):
        if not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(f"{prefix!r} cannot start a table name")
        self._spark = spark
        self._database = database
        self._prefix = prefix
        self._known_tables: set[str] = set()
        with database.transaction(spark) as connection:
            self._quote = connection.getMetaData().getIdentifierQuoteString()
        last_commit = self.read(_COMMIT_TABLE).first()
        self._version = last_commit.version if last_commit else 0
        self._notes = json.loads(last_commit.notes) if last_commit else {}

    @property
    def version(self) -> int:
        return self._version

    @property
    def notes(self) -> Mapping[str, object]:
        return self._notes

    def read(self, table: Table, where: str = "true") -> DataFrame:
        digest = self._quoted(_DIGEST)
        predicates = [
            f"{digest} >= '{low}' AND {digest} < '{high}'"
            for low, high in _DIGEST_RANGES
        ]
        df = self._database.read(
            self._spark, self._ensure(table), predicates if table.sorted_by else None
        )
        return table.conform(df).filter(where)

    def commit(self, changes: Sequence[TableChange], **notes: object) -> None:
        for change in changes:
            self._stage(change)
        merged_notes = {**self._notes, **notes}
        with self._database.transaction(self._spark) as connection:
            self._record_commit(connection, merged_notes)
            for change in changes:
                for sql, *params in self._statements(change):
                    _execute(connection, sql, *params)
        self._version += 1
        self._notes = merged_notes

    def _record_commit(self, connection, notes: dict) -> None:
        """Increment the version if it matches this writer's, which also locks out concurrent writers."""
        name = self._ensure(_COMMIT_TABLE)
        version_col = self._quoted("version")
        notes_col = self._quoted("notes")
        if self._version == 0:
            sql = f"INSERT INTO {name} ({self._quoted(_DIGEST)}, {version_col}, {notes_col}) VALUES ('only', 1, ?)"
        else:
            sql = f"UPDATE {name} SET {version_col} = {version_col} + 1, {notes_col} = ? WHERE {version_col} = {self._version}"
        if _execute(connection, sql, json.dumps(notes)) != 1:
            raise StateConflictError(
                f"another writer has committed to the {self._prefix} tables"
            )

    def _statements(self, change: TableChange) -> Iterator[tuple]:
        """Yield the standard SQL statements and bind parameters that apply a staged change to its table."""
        table = change.table
        name = self._ensure(change.table)
        digest = self._quoted(_DIGEST)
        staging = _staging_name(name)
        columns = self._quoted(*table.columns, _DIGEST)
        if change.replace:
            yield (f"DELETE FROM {name}",)
        if change.withdraw is not None:
            column, value = change.withdraw
            yield f"DELETE FROM {name} WHERE {self._quoted(column)} >= ?", self._parameter(
                value, table.columns[column]
            )
        if table.key:
            yield (
                f"DELETE FROM {name} WHERE {digest} IN (SELECT {digest} FROM {staging})",
            )
        yield (
            f"INSERT INTO {name} ({columns}) SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) s",
        )
        if change.floor is not None:
            column, min_value = change.floor
            yield f"DELETE FROM {name} WHERE {self._quoted(column)} < ?", min_value

    def _parameter(self, value: int, dtype: str):
        java = self._spark._jvm.java
        if dtype == "timestamp":
            instant = java.time.Instant.EPOCH.plus(
                value, java.time.temporal.ChronoUnit.MICROS
            )
            return getattr(java.sql.Timestamp, "from")(instant)
        return (
            java.sql.Date.valueOf(java.time.LocalDate.ofEpochDay(value))
            if dtype == "date"
            else value
        )

    def _quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{column}{self._quote}" for column in columns)

    def _ensure(self, table: Table) -> str:
        """Create the table and its indexes if it does not exist, and return its name in the database."""
        name = f"{self._prefix}_{table.name}"
        if name not in self._known_tables:
            if not self._exists(name):
                self._load(
                    _prepare_for_write(empty_table(self._spark, table.columns), table),
                    table,
                    name,
                    "errorifexists",
                )
                self._index(table, name)
            self._known_tables.add(name)
        return name

    def _exists(self, name: str) -> bool:
        with self._database.transaction(self._spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(
                metadata.getTables(connection.getCatalog(), None, stored_name, None)
            ) as result_set:
                return result_set.next()

    def _index(self, table: Table, name: str) -> None:
        with self._database.transaction(self._spark) as connection:
            if table.key:
                _execute(
                    connection,
                    f"CREATE UNIQUE INDEX {name}_key ON {name} ({self._quoted(_DIGEST)})",
                )
            if table.sorted_by:
                _execute(
                    connection,
                    f"CREATE INDEX {name}_order ON {name} ({self._quoted(table.sorted_by)})",
                )

    def _stage(self, change: TableChange) -> None:
        """Load a change into its staging table.

        A retried task may insert its rows twice. Identical source rows are numbered here so that
        the commit can deduplicate retried inserts while preserving legitimate duplicates.
        """
        table = change.table
        duplicate_window = Window.partitionBy(*table.columns).orderBy(lit(0))
        copy_no = lit(1) if table.key else row_number().over(duplicate_window)
        staging_df = _prepare_for_write(change.rows, table).withColumn(
            "copy_no", copy_no
        )
        self._load(staging_df, table, _staging_name(self._ensure(table)), "overwrite")

    def _load(self, df: DataFrame, table: Table, name: str, mode: str) -> None:
        options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": "16",
            **self._database.options,
        }
        text_types = [
            f"{column} VARCHAR({_TEXT_WIDTH})"
            for column, dtype in table.columns.items()
            if dtype == "string"
        ]
        options["createTableColumnTypes"] = ", ".join(
            [*text_types, f"{_DIGEST} VARCHAR(64)"]
        )
        df.write.jdbc(self._database.url, name, mode, options)


def _staging_name(name: str) -> str:
    return f"{name}_staging"


def _prepare_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Conform to the table schema, truncate long strings and add the row digest."""
    truncated_cols = {
        name: truncate_with_digest(col(name), _TEXT_WIDTH)
        for name, dtype in table.columns.items()
        if dtype == "string"
    }
    digest_cols = (
        unix_micros(name).alias(name) if table.columns[name] == "timestamp" else name
        for name in table.key or table.columns
    )
    return (
        table.conform(df)
        .withColumns(truncated_cols)
        .withColumn(_DIGEST, fingerprint(to_json(struct(*digest_cols))))
    )


def _execute(connection, sql: str, *params: object) -> int:
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(params, start=1):
            statement.setObject(index, value)
        return statement.executeUpdate()
