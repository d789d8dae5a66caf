"""Interfaces between a streaming job's business logic and the consumer that runs it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from memberflow.functions.time import MICROS_PER_SECOND, SLOT_SECONDS
from memberflow.schemas import POSITION_SCHEMA
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.tables import empty_table

# The columns that `LogJob.prepare` keeps for every message.
RECEIPT_COLUMNS = [*POSITION_SCHEMA, "arrival_ts", "reject_reason"]

MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class Clock:
    """The stream's watermark state, in epoch microseconds of arrival time.

    Stored results cover the time before the previous watermark, `was_complete`. Results due between
    it and the current watermark, `complete`, are written next. Late messages are never dropped: they
    rewind the watermark and set `reopened`, marking stored results from `was_complete` onward as stale.
    """

    latest: int = MIN_TIMESTAMP
    was_complete: int = MIN_TIMESTAMP
    complete: int = MIN_TIMESTAMP
    reopened: bool = False

    @classmethod
    def of(cls, store: Store) -> "Clock":
        return cls(**store.notes.get("clock", {}))

    def advanced(self, watermark: int, latest: int = MIN_TIMESTAMP) -> "Clock":
        return replace(
            self,
            latest=max(self.latest, latest),
            complete=max(self.complete, watermark),
        )

    def set_back(self, timestamp: int) -> "Clock":
        timestamp = min(self.was_complete, timestamp)
        return Clock(self.latest, timestamp, timestamp, reopened=True)

    def served(self) -> "Clock":
        """Return the clock after all results due by the watermark have been written."""
        return Clock(self.latest, self.complete, self.complete)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's pre-aggregated rows, the store before the batch, and the watermark state after it.

    `cache` persists a DataFrame shared by several changes until the batch is committed.
    """

    rows: DataFrame
    store: Store
    clock: Clock
    cache: Callable[[DataFrame], DataFrame]

    def remembered(self, table: Table) -> DataFrame:
        """Read the state from earlier batches. Empty when reprocessing, as `rows` then includes those messages."""
        return (
            empty_table(self.rows.sparkSession, table.columns)
            if self.clock.reopened
            else self.store.read(table)
        )

    def remember(
        self, table: Table, df: DataFrame, eviction_cutoff: tuple[str, int]
    ) -> TableChange:
        return TableChange(table, df, eviction_cutoff, replace=self.clock.reopened)

    def conclude(
        self, table: Table, df: DataFrame, since: tuple[str, int]
    ) -> TableChange:
        """Return a change that appends the results due from `since` onward, replacing any stale ones."""
        return TableChange(table, df, withdraw=since if self.clock.reopened else None)


class LogJob(ABC):
    """Transforms messages into table changes.

    A batch feeds several tables, but reading it twice or caching it in full would be expensive, so
    its prepared rows are pre-aggregated first. Accepted messages are grouped by partition and the
    job-specific columns. Each group keeps its maximum `msg_offset` and `arrival_ts`, their minimums
    as `first_offset` and `first_arrival` (in microseconds), and its count as `messages`. A job
    should therefore leave its columns null for messages that it ignores.

    Jobs are dataclasses. A store is bound to the `repr` of the job that populated it, so settings
    that may change between runs are excluded from the `repr`.
    """

    # SQL predicate selecting the prepared rows that must not be merged with others.
    kept_apart: str = "false"

    # Prepared columns to aggregate rather than group by, mapped to their SQL aggregate functions.
    measures: Mapping[str, str] = {}

    @property
    def lookups(self) -> list[DataFrame]:
        """Static lookup tables joined to every batch. They are cached while the job runs."""
        return []

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Map each message to one row with `RECEIPT_COLUMNS` and the job-specific columns."""

    @abstractmethod
    def changes(self, batch: MicroBatch) -> list[TableChange]:
        """Return the table changes to commit for a batch."""


class TimedJob(LogJob):
    """A job that emits results or evicts state as the watermark advances."""

    # Microseconds of message history that can affect a result. When the watermark is rewound, all
    # messages are replayed from this long before it. None if the job's own tables are sufficient.
    lookback: int | None

    def end_of_input(self, latest: int) -> int:
        """Return the final watermark for an input whose last message arrived at `latest`."""
        return latest

    def next_due(self, clock: Clock) -> int | None:
        """Return the next timestamp at which the job's tables may change without new input, if any."""
        is_pending = clock.complete <= clock.latest + self.lookback
        return clock.complete + SLOT_SECONDS * MICROS_PER_SECOND if is_pending else None
