"""Start, await and stop streaming queries, and bind their checkpoints to their output stores."""

import signal
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from memberflow.errors import StateConflictError
from memberflow.sinks.store import TableChange, Store
from memberflow.workspace import Folder

# Metadata key under which a store tracks the IDs of committed micro-batches.
BATCH_ID_KEY = "batch_id"

# A job started from the command line stops whenever this file exists in its state directory.
STOP_FILE = "STOP"

_OWNER_KEY = "owner"
_POLL_SECONDS = 0.2


class QueryCheckpoint:
    """A query's checkpoint directory.

    Batch IDs are only meaningful within one checkpoint, so the checkpoint and its output store share
    an owner ID. A checkpoint that belongs to another store, or has been superseded by a newer one,
    is rejected. So is a store that was written for a different `purpose`, such as another time zone.
    """

    def __init__(self, spark: SparkSession, path: str, store: Store, purpose: str):
        if not path:
            raise ValueError("a streaming job needs a folder for its saved state")
        self._folder = Folder(spark, path)
        self._store = store
        self._purpose = purpose
        self.path = path
        self.is_new = not self._folder.exists(_OWNER_KEY)
        if store.notes.get("purpose", purpose) != purpose:
            raise StateConflictError(
                f"the output tables belong to {store.notes['purpose']}, not to {purpose}"
            )
        if self.is_new and self._folder.exists("offsets"):
            raise StateConflictError(f"{path} holds the checkpoint of some other query")
        if not self.is_new and self._folder.read_text(_OWNER_KEY) != store.notes.get(
            _OWNER_KEY
        ):
            raise StateConflictError(
                f"the state in {path} does not belong to these output tables"
            )

    def claim_store(
        self, changes: Sequence[TableChange] = (), **metadata: object
    ) -> None:
        """Register this new checkpoint as the store's only writer and reset the batch ID."""
        owner_id = uuid.uuid4().hex
        self._store.commit(
            changes,
            **metadata,
            purpose=self._purpose,
            **{_OWNER_KEY: owner_id, BATCH_ID_KEY: -1},
        )
        self._folder.create_text(_OWNER_KEY, owner_id)


def invalidate_checkpoint() -> dict[str, object]:
    """Return metadata that invalidates a store's current checkpoint. Commit it with manual offset changes."""
    return {_OWNER_KEY: None}


def start_query(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    state: QueryCheckpoint,
    every_seconds: int | None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or `availableNow` if `every_seconds` is None."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    return writer.option("checkpointLocation", state.path).start()


class _StopRequest(Event):
    def __init__(self, state: Folder):
        super().__init__()
        self._state = state

    def is_set(self) -> bool:
        if self._state.exists(STOP_FILE):
            self.set()
        return super().is_set()


@contextmanager
def stop_requests(spark: SparkSession, state_dir: str) -> Iterator[Event]:
    """Yield an event set by SIGTERM, SIGINT or a stop file. On a cluster, the file is often the only option."""
    stop_event = _StopRequest(Folder(spark, state_dir))
    prev_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in prev_handlers.items():
            signal.signal(sig, handler)


def stop_gracefully(query: StreamingQuery) -> StreamingQueryException | None:
    """Stop the query once the in-flight micro-batch has committed. Return the query's exception, if any."""

    def get_progress_timestamp() -> str | None:
        progress = query.isActive and query.lastProgress
        return progress["timestamp"] if progress else None

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        time.sleep(_POLL_SECONDS)
    error = query.exception()
    query.stop()
    return error


def is_caught_up(query: StreamingQuery) -> bool:
    """Return whether the query is between triggers and the last trigger found no new data."""
    status = query.status
    return not (status["isTriggerActive"] or status["isDataAvailable"]) and status[
        "message"
    ].startswith("Waiting")


def await_queries(
    queries: Sequence[StreamingQuery],
    stop_event: Event,
    on_poll: Callable[[], bool] | None = None,
) -> None:
    """Wait until all queries terminate, one fails or `stop_event` is set. All queries are stopped on exit.

    `on_poll` is called on every polling iteration and can end the wait by returning True.
    """
    try:
        active_queries = list(queries)
        while (
            active_queries and not stop_event.is_set() and not (on_poll and on_poll())
        ):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        errors = [stop_gracefully(query) for query in queries]
    for error in errors:
        if error is not None:
            raise error
