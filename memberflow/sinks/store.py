"""Sink interface for committing changes to multiple tables atomically.

Atomic commits keep totals, alerts and consumer offsets consistent across crashes and replays.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from memberflow.schemas import (
    DAY_PROVINCE_KEY,
    LEDGER_SCHEMA,
    TOPIC_PARTITION_KEY,
    TOTALS_SCHEMA,
)


@dataclass(frozen=True)
class Table:
    """An output table definition. Rows are upserted if it has a `key`, and appended otherwise.

    For a table that keeps growing and is read by time range, `sorted_by` names the time column.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    sorted_by: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table, at most one per key.

    `floor` is a column and its inclusive lower bound. Existing and new rows below it are deleted:
    this expires buffered rows by time, and deletes a key whose count has dropped to zero.

    Before the write, `replace` deletes all existing rows, and `withdraw` deletes those at or above
    a column value: a number, epoch microseconds for a timestamp or epoch days for a date.
    """

    table: Table
    rows: DataFrame
    floor: tuple[str, int] | None = None
    withdraw: tuple[str, int] | None = None
    replace: bool = False


LEDGER = Table("offset_ledger", LEDGER_SCHEMA, key=["consumer", *TOPIC_PARTITION_KEY])


def totals_table(name: str) -> Table:
    return Table(name, TOTALS_SCHEMA, key=DAY_PROVINCE_KEY)


class Store(ABC):
    """Transactional storage for one job's tables. It supports a single writer; a second fails on commit."""

    @property
    @abstractmethod
    def version(self) -> int:
        """The number of commits so far."""

    @property
    @abstractmethod
    def notes(self) -> Mapping[str, object]:
        """Small metadata values committed with the tables, such as the last batch ID."""

    @abstractmethod
    def read(self, table: Table, where: str = "true") -> DataFrame:
        """Return a table's committed rows, or an empty DataFrame if it was never written.

        `where` is pushed down to the scan. If it matches a row, it must match all later versions of that key.
        """

    @abstractmethod
    def commit(self, changes: Sequence[TableChange], **notes: object) -> None:
        """Atomically apply all changes and merge `notes` into the commit metadata."""

    def holds(self, table: Table) -> bool:
        """Return False only if the table is empty, which lets the first batch skip merging."""
        return not self.read(table).isEmpty()

    def has_applied(self, sequence_key: str, sequence_id: int) -> bool:
        """Return whether batch `sequence_id`, or a later one, has been committed under `sequence_key`."""
        return self.notes.get(sequence_key, -1) >= sequence_id

    def commit_once(
        self,
        sequence_key: str,
        sequence_id: int,
        changes: Sequence[TableChange],
        **notes: object,
    ) -> bool:
        """Commit a batch idempotently. Return True if it was written, or False if it was a replay."""
        if self.has_applied(sequence_key, sequence_id):
            return False
        self.commit(changes, **notes, **{sequence_key: sequence_id})
        return True

    def seed(self, *initial_changes: TableChange) -> None:
        """Write the initial rows of a new store. Do nothing if the store already has a commit."""
        if self.version == 0:
            self.commit(initial_changes)
