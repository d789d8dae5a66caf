"""Fan out a single read of the log files to multiple counter jobs."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from memberflow.errors import StateConflictError
from memberflow.sources.ledger import Subscription, select_for_subscriptions
from memberflow.sources.streams import FileLog
from memberflow.streaming.consumer import Consumer, merge_prepared_rows, temporary_cache
from memberflow.streaming.control import BATCH_ID_KEY, start_query
from memberflow.streaming.counters import AllCounters


@dataclass(frozen=True)
class SharedReader:
    """Scans, parses and pre-aggregates each micro-batch once for `consumers` that run counter jobs.

    The aggregated rows contain the columns prepared by `job` plus each counter's derived columns.
    Each consumer selects its unread rows and commits to its own store with its own offsets.
    The consumers share one checkpoint, stored in the first consumer's state directory, so their
    state directories can only be used together.
    """

    spark: SparkSession
    job: AllCounters
    source: FileLog
    consumers: Sequence[Consumer]

    def __post_init__(self):
        if not isinstance(self.source, FileLog):
            raise ValueError(
                "only log files can be shared; a broker lets each consumer seek to its own offsets"
            )

    def start(
        self, every_seconds: int | None = None, *, single_batch: bool = False
    ) -> StreamingQuery:
        """Start one streaming query for all consumers. See `Consumer.start`."""
        states = [consumer.saved_state() for consumer in self.consumers]
        resuming = [
            consumer
            for consumer, state in zip(self.consumers, states)
            if not state.is_new
        ]
        if len(resuming) < len(states) and any(
            consumer.store.has_applied(BATCH_ID_KEY, 0) for consumer in resuming
        ):
            raise StateConflictError(
                "only some of the jobs that share a read have their state; use a new state folder"
            )

        subscriptions = {
            _consumer_column_name(consumer, "unread"): consumer.subscribe(state)
            for consumer, state in zip(self.consumers, states)
        }
        messages = select_for_subscriptions(
            self.source.stream(self.spark, Subscription()), subscriptions
        )
        derived_columns = (
            column.alias(_consumer_column_name(consumer, name))
            for consumer in self.consumers
            for name, column in consumer.job.derived_columns().items()
        )
        commit_batch = partial(
            self._commit_batch, is_last=single_batch and not resuming
        )
        return start_query(
            self.job.prepare(messages, *subscriptions, *derived_columns),
            commit_batch,
            states[0],
            every_seconds,
        )

    def advance(self, now: float | None = None, *, final: bool = False) -> None:
        for consumer in self.consumers:
            consumer.advance(now, final=final)

    def _commit_batch(
        self, batch_df: DataFrame, batch_id: int, *, is_last: bool
    ) -> None:
        # After a crash, only some consumers may have committed the batch.
        pending = [
            consumer
            for consumer in self.consumers
            if not consumer.store.has_applied(BATCH_ID_KEY, batch_id)
        ]
        if not pending:
            return
        with temporary_cache() as cache, ThreadPoolExecutor(len(pending)) as pool:
            aggregated_df = cache(merge_prepared_rows(batch_df, self.job))
            # Materialize the cache first; otherwise each concurrent commit would start populating it.
            aggregated_df.count()
            futures = []
            for consumer in pending:
                commit = inheritable_thread_target(self.spark)(consumer.commit)
                futures.append(
                    pool.submit(
                        commit,
                        _select_consumer_rows(consumer, aggregated_df),
                        batch_id,
                        is_last=is_last,
                    )
                )
            for future in futures:
                future.result()


def _consumer_column_name(consumer: Consumer, column: str) -> str:
    return f"{consumer.name}_{column}"


def _select_consumer_rows(consumer: Consumer, aggregated_df: DataFrame) -> DataFrame:
    """Return a consumer's unread aggregated rows, with its derived columns under their unprefixed names."""
    unread = col(_consumer_column_name(consumer, "unread"))
    derived_columns = {
        name: col(_consumer_column_name(consumer, name))
        for name in consumer.job.derived_columns()
    }
    return aggregated_df.filter(unread > 0).withColumns(
        {**derived_columns, "messages": col("messages") * unread}
    )
