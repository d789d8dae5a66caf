"""Streaming sources for the message log: Kafka, or Parquet files that hold the same messages."""

import json
import posixpath
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from memberflow.schemas import MESSAGE_SCHEMA, to_ddl
from memberflow.sources.ledger import Subscription
from memberflow.workspace import Folder

DEFAULT_LAG_SECONDS = 10

# Kafka's starting offsets are passed as a single option, so they must fit in driver memory.
MAX_ASSIGNED_PARTITIONS = 200_000

# A file backlog is split into micro-batches sized for about one task per core.
_BYTES_PER_CORE = 128 << 20


class MessageSource(Protocol):
    """A replayable streaming source of rows that match `schemas.MESSAGE_SCHEMA`.

    `lag_seconds` is how far a message's arrival time is expected to lag behind messages already
    delivered from other partitions, so that an idle partition does not block progress. None assumes
    no ordering across partitions. It affects only output latency, never the final results.
    """

    lag_seconds: int | None

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame: ...

    def retained(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        since_micros: int | None = None,
    ) -> DataFrame:
        """Batch-read the retained messages of `topics`, starting at epoch time `since_micros`."""


@dataclass(frozen=True)
class FileLog:
    """A message source backed by a Parquet file, or by a folder to which Parquet files are added.

    Parquet is used because payloads may contain newlines and arbitrary bytes. If `before` is set,
    messages arriving at or after that time are dropped, and reading them requires a new checkpoint.
    """

    path: str
    files_per_trigger: int | None = None
    lag_seconds: int | None = None
    before: str | None = None

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        if self.files_per_trigger is None:
            reader = reader.option("maxBytesPerTrigger", _bytes_per_trigger(spark))
        else:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        # Spark can stream a single file only if its path is a glob pattern.
        parent, name = posixpath.split(self.path)
        is_file = Folder(spark, parent or ".").is_file(name)
        messages = subscription.select(
            reader.parquet(
                posixpath.join(parent, f"{{{name}}}") if is_file else self.path
            )
        )
        if self.before is None:
            return messages
        return messages.filter(col("arrival_ts") < to_timestamp(lit(self.before)))

    def retained(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        since_micros: int | None = None,
    ) -> DataFrame:
        messages = (
            spark.read.schema(to_ddl(MESSAGE_SCHEMA))
            .parquet(self.path)
            .filter(col("topic").isin(*topics))
        )
        return (
            messages
            if since_micros is None
            else messages.filter(f"arrival_ts >= timestamp_micros({since_micros})")
        )

    def fits_one_batch(self, spark: SparkSession) -> bool:
        parent, name = posixpath.split(self.path)
        return self.files_per_trigger is None and Folder(spark, parent or ".").size(
            name
        ) <= _bytes_per_trigger(spark)


@dataclass(frozen=True)
class KafkaLog:
    """A message source backed by Kafka. Requires the spark-sql-kafka package.

    Arrival time is the record's timestamp, so topics should use LogAppendTime. `options` are passed
    to the connector unchanged; set credentials there.

    `stale_offsets` controls how out-of-range stored offsets are handled: `fail`, or `skip` to the
    offsets the broker still retains. Stored offsets of `retired_topics` are ignored.
    """

    brokers: str
    messages_per_trigger: int | None = None
    lag_seconds: int | None = DEFAULT_LAG_SECONDS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    stale_offsets: Literal["fail", "skip"] = "fail"
    retired_topics: Sequence[str] = ()

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "startingOffsets": "earliest",
        }
        if subscription.is_fixed:
            start_offsets = _offsets_by_topic(
                subscription.offsets.filter(~col("topic").isin(*self.retired_topics))
            )
            options["assign"] = json.dumps(
                {topic: sorted(start_offsets[topic]) for topic in sorted(start_offsets)}
            )
            options["startingOffsets"] = json.dumps(start_offsets, sort_keys=True)
        elif subscription.topics is not None:
            options["subscribe"] = ",".join(
                topic
                for topic in subscription.topics
                if topic not in self.retired_topics
            )
        else:
            options["subscribePattern"] = ".*"
        if self.messages_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_trigger)
        if self.stale_offsets == "skip":
            options["failOnDataLoss"] = "false"
        return {**options, **self.options}

    def retained_options(
        self, topics: Sequence[str], since_micros: int | None
    ) -> dict[str, str]:
        options = self.reader_options(Subscription(topics=topics))
        if since_micros is not None:
            del options["startingOffsets"]
            options["startingTimestamp"] = str(max(since_micros // 1000, 0))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        return options

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        messages = self._load(
            spark, spark.readStream, self.reader_options(subscription)
        )
        # The connector can seek only with a fixed partition assignment; otherwise filter out consumed offsets.
        return messages if subscription.is_fixed else subscription.select(messages)

    def retained(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        since_micros: int | None = None,
    ) -> DataFrame:
        return self._load(
            spark, spark.read, self.retained_options(topics, since_micros)
        )

    @staticmethod
    def _load(spark: SparkSession, reader, options: Mapping[str, str]) -> DataFrame:
        # minPartitions makes Spark split a hot partition's offset range across multiple tasks.
        reader = reader.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(reader.options(**options).load())


def _bytes_per_trigger(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BYTES_PER_CORE


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match `schemas.MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "topic",
        "CAST(partition AS bigint) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS arrival_ts",
        "CAST(key AS string) AS msg_key",
        "value AS payload",
    )


def _offsets_by_topic(offsets: DataFrame) -> dict[str, dict[int, int]]:
    rows = offsets.take(MAX_ASSIGNED_PARTITIONS + 1)
    if len(rows) > MAX_ASSIGNED_PARTITIONS:
        raise ValueError(
            f"one consumer cannot be assigned over {MAX_ASSIGNED_PARTITIONS} partitions"
        )
    start_offsets = defaultdict(dict)
    for row in rows:
        start_offsets[row.topic][row.partition_id] = row.next_offset
    return start_offsets
