"""Run jobs on the message stream with exactly-once semantics.

Each micro-batch ends in a single commit containing the job's changes, the quarantined messages, the
consumer's end offsets and the batch ID. Jobs keep their state in tables of the same store. A
replayed batch is therefore skipped, and a job that has lost its checkpoint resumes from the
committed offsets with its totals and open windows intact.

Windows close on a watermark that follows the slowest known partition. If a message still arrives
late, e.g. from a new partition, results from its arrival time onward are recomputed from the log.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import Event, Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from memberflow.errors import DataQualityError
from memberflow.functions.time import MICROS_PER_SECOND
from memberflow.operators.cleansing import IS_REJECTED
from memberflow.operators.joins import join_lookup, shuffle_partitions
from memberflow.operators.offsets import compute_offset_updates
from memberflow.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION_KEY, POSITION_SCHEMA
from memberflow.sinks.store import LEDGER, TableChange, Store, Table
from memberflow.sources.ledger import Subscription, get_stored_offsets
from memberflow.sources.streams import MessageSource
from memberflow.sources.tables import empty_table
from memberflow.streaming.control import (
    BATCH_ID_KEY,
    QueryCheckpoint,
    await_queries,
    is_caught_up,
    start_query,
    stop_gracefully,
)
from memberflow.streaming.job import (
    MIN_TIMESTAMP,
    RECEIPT_COLUMNS,
    MicroBatch,
    Clock,
    LogJob,
    TimedJob,
)

QUARANTINE = Table("quarantine", {**POSITION_SCHEMA, "reject_reason": "string"})

# Starting offsets of the consumer's first run and of its current checkpoint. The ledger keeps
# advancing, but a restart must select the same rows.
_FIRST_OFFSETS = Table("first_offsets", LEDGER.columns, LEDGER.key)
_START_OFFSETS = Table("start_offsets", LEDGER.columns, LEDGER.key)

# The latest arrival time of each partition that has delivered messages, in microseconds.
_PROGRESS = Table(
    "partition_progress",
    {"topic": "string", "partition_id": "bigint", "reached": "bigint"},
)

# Progress has only one row per log partition, but Spark does not coalesce a cached table's small partitions.
_SHUFFLE_PARTITIONS_PER_PROGRESS_TASK = 100


class Reader(Protocol):
    """One or more consumers that run as a single streaming query."""

    job: LogJob
    source: MessageSource

    def start(
        self, every_seconds: int | None = None, *, single_batch: bool = False
    ) -> StreamingQuery: ...

    def advance(self, now: float | None = None, *, final: bool = False) -> None: ...


@dataclass(frozen=True)
class Consumer:
    """A named reader that runs a job on a source and writes the results to a store.

    Resumes from the checkpoint in `state_dir` if there is one. Otherwise it starts from its offsets
    in the store, falling back to those in `ledger` and then to the beginning of `topics` (all topics
    if None). A consumer that first started from offsets reads only their partitions; any other also
    discovers new partitions. With `strict`, a rejected message fails the batch.
    """

    spark: SparkSession
    name: str
    job: LogJob
    source: MessageSource
    store: Store
    state_dir: str
    topics: Sequence[str] | None = None
    ledger: DataFrame | None = None
    strict: bool = False
    _writing: Lock = field(default_factory=Lock, init=False, repr=False)

    def start(
        self, every_seconds: int | None = None, *, single_batch: bool = False
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or `availableNow` if `every_seconds` is None.

        `single_batch` means the source delivers the rest of a bounded input in one batch. A first
        run then finalizes its remaining results in the same commit, leaving nothing for `advance`.
        """
        checkpoint = self.saved_state()
        messages = self.source.stream(self.spark, self.subscribe(checkpoint))
        commit_batch = partial(
            self._commit_batch, is_last=single_batch and checkpoint.is_new
        )
        return start_query(
            self.job.prepare(messages), commit_batch, checkpoint, every_seconds
        )

    def saved_state(self) -> QueryCheckpoint:
        return QueryCheckpoint(
            self.spark, self.state_dir, self.store, f"{self.name}: {self.job!r}"
        )

    def subscribe(self, checkpoint: QueryCheckpoint) -> Subscription:
        """Return the subscription for the lifetime of `checkpoint`. A new checkpoint claims the store first."""
        if checkpoint.is_new:
            self._fix_start(checkpoint)
        offsets = (
            self.store.read(_START_OFFSETS) if self.store.notes["resumed"] else None
        )
        return Subscription(offsets, self.topics, self.store.notes["assigned"])

    def advance(self, now: float | None = None, *, final: bool = False) -> None:
        """Commit results that are due without waiting for a new message.

        This covers results invalidated by late data, results due by `now` (epoch seconds) and,
        with `final`, results finalized by the end of the input.
        """
        if not isinstance(self.job, TimedJob):
            return
        with self._writing, temporary_cache() as cache:
            clock = Clock.of(self.store)
            if clock.latest == MIN_TIMESTAMP:
                return
            if final:
                clock = clock.advanced(self.job.end_of_input(clock.latest))
            if (
                now is not None
                and (due := self.job.next_due(clock)) is not None
                and due <= now * MICROS_PER_SECOND
            ):
                clock = clock.advanced(int(now * MICROS_PER_SECOND))
            if clock == clock.served():
                return
            messages = empty_table(self.spark, MESSAGE_SCHEMA)
            if clock.reopened:
                since = (
                    None
                    if clock.was_complete == MIN_TIMESTAMP
                    else clock.was_complete - self.job.lookback
                )
                messages = read_committed_messages(
                    self.spark, self.source, self.store, self.name, since
                )
            batch = MicroBatch(
                cache(merge_prepared_rows(self.job.prepare(messages), self.job)),
                self.store,
                clock,
                cache,
            )
            self.store.commit(self.job.changes(batch), clock=asdict(clock.served()))

    def _fix_start(self, checkpoint: QueryCheckpoint) -> None:
        is_first_run = "assigned" not in self.store.notes
        ledgers = [
            self.store.read(LEDGER) if self.store.holds(LEDGER) else None,
            self.ledger if is_first_run else None,
        ]
        for ledger in ledgers:
            if (
                ledger is not None
                and not (offsets := get_stored_offsets(ledger, self.name)).isEmpty()
            ):
                tables = (
                    [_START_OFFSETS, _FIRST_OFFSETS, LEDGER]
                    if is_first_run
                    else [_START_OFFSETS]
                )
                assigned = self.store.notes.get("assigned", True)
                checkpoint.claim_store(
                    [TableChange(table, offsets) for table in tables],
                    resumed=True,
                    assigned=assigned,
                )
                return
        checkpoint.claim_store(resumed=False, assigned=False)

    def _commit_batch(
        self, prepared_df: DataFrame, batch_id: int, *, is_last: bool
    ) -> None:
        if self.store.has_applied(BATCH_ID_KEY, batch_id):
            return
        with temporary_cache() as cache:
            batch_df = cache(merge_prepared_rows(prepared_df, self.job))
            if not isinstance(self.job, TimedJob):
                # Materialize the cache first; the changes are written concurrently and would each try to fill it.
                batch_df.count()
            self.commit(batch_df, batch_id, is_last=is_last)

    def commit(self, batch_df: DataFrame, batch_id: int, *, is_last: bool) -> None:
        """Commit the job's table changes for a pre-aggregated batch, together with its end offsets."""
        with self._writing, temporary_cache() as cache:
            rejected_df = batch_df.filter(IS_REJECTED)
            if (
                self.strict
                and (rejected_row := QUARANTINE.conform(rejected_df).first())
                is not None
            ):
                raise DataQualityError(f"rejected message: {rejected_row.asDict()}")
            offsets = get_stored_offsets(self.store.read(LEDGER), self.name)
            changes, read_positions = [TableChange(QUARANTINE, rejected_df)], batch_df

            clock = Clock.of(self.store)
            if isinstance(self.job, TimedJob):
                # Derive the watermark, partition progress and ledger offsets from a single pass over the batch.
                progress = cache(self._progress(batch_df, offsets))
                read_positions = progress.filter("in_batch")
                changes.append(
                    TableChange(
                        _PROGRESS, progress.filter("reached IS NOT NULL"), replace=True
                    )
                )
                clock = self._clock_after(clock, progress)
                if is_last and clock.latest != MIN_TIMESTAMP:
                    clock = clock.advanced(self.job.end_of_input(clock.latest))
            changes.append(
                TableChange(
                    LEDGER, compute_offset_updates(read_positions, offsets, self.name)
                )
            )

            # Defer reprocessing to `advance`, so consecutive batches with late data re-read the log only once.
            if not clock.reopened or self.job.lookback is None:
                changes += self.job.changes(
                    MicroBatch(batch_df, self.store, clock, cache)
                )
                clock = clock.served()
            self.store.commit_once(BATCH_ID_KEY, batch_id, changes, clock=asdict(clock))

    def _progress(self, batch_df: DataFrame, offsets: DataFrame) -> DataFrame:
        """Return one row per partition assigned or seen so far, with its progress and batch statistics."""
        batch_progress = batch_df.selectExpr(
            *POSITION_SCHEMA,
            "messages",
            "first_offset",
            "first_arrival",
            "unix_micros(arrival_ts) AS reached",
        )
        return (
            batch_progress.unionByName(
                offsets.select(*TOPIC_PARTITION_KEY, "next_offset"),
                allowMissingColumns=True,
            )
            .unionByName(self.store.read(_PROGRESS), allowMissingColumns=True)
            .groupBy(*TOPIC_PARTITION_KEY)
            .agg(
                expr("count(messages) > 0 AS in_batch"),
                expr("max(msg_offset) AS msg_offset"),
                expr("max(reached) AS reached"),
                expr("min(first_arrival) AS first_arrival"),
                expr("min(first_offset) < max(next_offset) AS out_of_order"),
            )
            .repartition(
                math.ceil(
                    shuffle_partitions(batch_df) / _SHUFFLE_PARTITIONS_PER_PROGRESS_TASK
                ),
                *TOPIC_PARTITION_KEY,
            )
        )

    def _clock_after(self, clock: Clock, progress: DataFrame) -> Clock:
        """Advance the watermark to the slowest known partition, rewinding it first for late data.

        If the source declares a lag bound, advance at least to the batch's slowest partition minus that lag.
        """
        stats = progress.selectExpr(
            "min(first_arrival) AS earliest",
            "max(reached) AS latest",
            "bool_or(out_of_order) AS out_of_order",
            f"min(coalesce(reached, {MIN_TIMESTAMP})) AS slowest",
            "min(reached) FILTER (WHERE first_arrival IS NOT NULL) AS slowest_delivering",
        ).first()
        if stats.earliest is None:
            return clock
        if stats.out_of_order or stats.earliest < clock.complete:
            clock = clock.set_back(stats.earliest)
        if self.source.lag_seconds is not None:
            clock = clock.advanced(
                stats.slowest_delivering - self.source.lag_seconds * MICROS_PER_SECOND
            )
        return clock.advanced(stats.slowest, stats.latest)


def merge_prepared_rows(prepared_df: DataFrame, job: LogJob) -> DataFrame:
    """Pre-aggregate prepared rows as described in `LogJob`."""
    group_cols = [
        name
        for name in prepared_df.columns
        if name not in (*RECEIPT_COLUMNS, *job.measures)
    ]
    no_merge_key = expr(
        f"if({IS_REJECTED} OR {job.kept_apart}, msg_offset, NULL) AS _apart"
    )
    measures = {"msg_offset": "max", "arrival_ts": "max", **job.measures}
    agg_exprs = [
        "count(*) AS messages",
        "min(msg_offset) AS first_offset",
        "unix_micros(min(arrival_ts)) AS first_arrival",
        *(f"{agg_func}({name}) AS {name}" for name, agg_func in measures.items()),
    ]
    grouped = prepared_df.groupBy(
        *TOPIC_PARTITION_KEY, "reject_reason", no_merge_key, *group_cols
    )
    return grouped.agg(*map(expr, agg_exprs)).drop("_apart")


def read_committed_messages(
    spark: SparkSession,
    source: MessageSource,
    store: Store,
    consumer: str,
    since: int | None,
) -> DataFrame:
    """Read a consumer's committed messages from `since` (epoch microseconds) onward, or all if None."""
    end_offsets = get_stored_offsets(store.read(LEDGER), consumer)
    topics = [row.topic for row in end_offsets.select("topic").distinct().collect()]
    start_offsets = store.read(_FIRST_OFFSETS).selectExpr(
        *TOPIC_PARTITION_KEY, "next_offset AS first_read"
    )
    offset_ranges = end_offsets.select(*TOPIC_PARTITION_KEY, "next_offset").join(
        start_offsets, TOPIC_PARTITION_KEY, "left"
    )
    return (
        join_lookup(
            source.retained(spark, topics, since),
            offset_ranges,
            TOPIC_PARTITION_KEY,
            "inner",
        )
        .filter(
            "msg_offset < next_offset AND (first_read IS NULL OR msg_offset >= first_read)"
        )
        .select(*MESSAGE_SCHEMA)
    )


def run_consumers(
    consumers: Sequence[Reader],
    stop_event: Event,
    every_seconds: int | None = None,
    clock: Callable[[], float] | None = None,
    *,
    final: bool = False,
    single_batch: bool = False,
) -> None:
    """Run consumers concurrently, stopping all of them if any fails.

    `every_seconds` is the trigger interval; if None, only the available messages are processed.
    Whenever a consumer has caught up, its watermark advances using `clock`, which returns epoch
    seconds. With `final`, no more input is expected: the consumers stop once all have caught up,
    and finalize their remaining results.
    """

    def advance_consumers() -> bool:
        caught_up = [is_caught_up(query) for query in queries]
        for consumer, is_idle in zip(consumers, caught_up):
            consumer.advance(
                clock() - (consumer.source.lag_seconds or 0)
                if clock and is_idle
                else None
            )
        return final and all(caught_up)

    with temporary_cache() as cache, ExitStack() as startup_cleanup:
        queries = []
        for consumer in consumers:
            if not single_batch:
                for lookup_df in consumer.job.lookups:
                    cache(lookup_df)
            queries.append(consumer.start(every_seconds, single_batch=single_batch))
            startup_cleanup.callback(stop_gracefully, queries[-1])
        startup_cleanup.pop_all()
        await_queries(
            queries, stop_event, None if every_seconds is None else advance_consumers
        )

    has_read_all = not stop_event.is_set()
    for consumer in consumers:
        consumer.advance(
            clock() if clock and has_read_all else None, final=final and has_read_all
        )


@contextmanager
def temporary_cache() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames, and unpersist them on exit."""
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist()

        yield cache
