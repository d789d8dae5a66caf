"""Run streaming jobs on the log files in a data directory."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from threading import Event

from pyspark.sql import SparkSession

from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import Store
from memberflow.sources.ledger import DEFAULT_TOPICS, parse_topics
from memberflow.sources.streams import DEFAULT_LAG_SECONDS, FileLog
from memberflow.sources.tables import read_table_if_present, table_path
from memberflow.streaming.consumer import Consumer, run_consumers
from memberflow.streaming.job import LogJob
from memberflow.workspace import new_temp_path

# Default consumer name, used to store the offsets of a job without a named consumer.
WHOLE_LOG = "whole_log"


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job. Reusing `state` and `output` resumes an earlier run.

    every_seconds: run on this processing-time trigger until `stop` is set, instead of stopping
        once the available files have been read.
    files_per_trigger: split a backlog into micro-batches of this many files, instead of by size.
    files_in_order: later files contain later arrivals in all partitions, so windows need not wait
        for an idle partition.
    final: no more input is expected, so the run catches up, closes the remaining windows and
        stops. Otherwise they stay open until the next run.
    clock: returns the time in epoch seconds, used to close windows while the stream is idle.
    strict: fail on a rejected message instead of quarantining it.
    """

    state: str
    output: str
    every_seconds: int | None = None
    files_per_trigger: int | None = None
    files_in_order: bool = False
    final: bool = False
    strict: bool = False
    clock: Callable[[], float] | None = None
    stop: Event = field(default_factory=Event, repr=False)

    @classmethod
    def throwaway(cls, spark: SparkSession) -> "Run":
        """A complete run from the beginning, in new folders under `spark.checkpoint.dir`."""
        temp_dir = new_temp_path(spark, "stream")
        return cls(state=f"{temp_dir}/state", output=f"{temp_dir}/tables", final=True)

    def afresh(self) -> "Run":
        """Return a copy with a new state directory, so the job resumes from the offsets in its tables."""
        return replace(self, state=f"{self.state}/{uuid.uuid4().hex}")

    def source(self, data_dir: str, before: str | None = None) -> FileLog:
        lag_seconds = DEFAULT_LAG_SECONDS if self.files_in_order else None
        return FileLog(
            table_path(data_dir, "behavior_log"),
            self.files_per_trigger,
            lag_seconds,
            before,
        )


def replay(
    spark: SparkSession,
    data_dir: str,
    job: LogJob,
    run: Run | None,
    consumer: str | None = None,
    topics: str = DEFAULT_TOPICS,
    before: str | None = None,
) -> Store:
    """Run a job on the messages that `consumer` has not yet read, and return the job's store.

    Without a consumer, the job reads every topic in full. `before` is passed to `FileLog`.
    """
    run = run or Run.throwaway(spark)
    source = run.source(data_dir, before)
    reader = Consumer(
        spark,
        consumer or WHOLE_LOG,
        job,
        source,
        ParquetStore(spark, run.output),
        run.state,
        topics=parse_topics(topics) if consumer else None,
        ledger=(
            read_table_if_present(spark, data_dir, "offset_ledger")
            if consumer
            else None
        ),
        strict=run.strict,
    )
    single_batch = (
        run.final and run.every_seconds is None and source.fits_one_batch(spark)
    )
    run_consumers(
        [reader],
        run.stop,
        run.every_seconds,
        run.clock,
        final=run.final,
        single_batch=single_batch,
    )
    return reader.store
