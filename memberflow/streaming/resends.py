"""Streaming job that deduplicates messages resent by producers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    substring,
    timestamp_micros,
    unhex,
    unix_micros,
)

from memberflow.functions.integers import floor_div
from memberflow.functions.text import fingerprint
from memberflow.functions.time import MICROS_PER_SECOND
from memberflow.operators.cleansing import IS_CLEAN
from memberflow.schemas import TOPIC_PARTITION_KEY, POSITION_SCHEMA
from memberflow.sinks.store import TableChange, Table
from memberflow.streaming.job import MicroBatch, TimedJob
from memberflow.streaming.replay import Run, replay

ORIGINALS = Table("originals", {**POSITION_SCHEMA, "arrival_ts": "timestamp"})

# Duplicate groups, by first occurrence's position. Only a digest is stored, as payloads contain phone numbers.
RECENT_PAYLOADS = Table(
    "recent_payloads",
    {
        "digest": "binary",
        "first_copy": "bigint",
        "last_copy": "bigint",
        **POSITION_SCHEMA,
    },
)

DEDUP_WINDOW_SECONDS = 600

_DEDUP_WINDOWS_PER_BUCKET = 24
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class MessageDeduplicator(TimedJob):
    """Drops a message if an identical payload arrived at most `memory_seconds` before it.

    Each duplicate extends the deduplication window, and the first occurrence by arrival time and
    position is kept. Spark's streaming deduplication supports neither, so a message is emitted only
    once the clock has passed it and no earlier duplicate can still appear in another partition.
    """

    memory_seconds: int = DEDUP_WINDOW_SECONDS

    @property
    def lookback(self) -> int:
        return self.memory_seconds * MICROS_PER_SECOND

    def end_of_input(self, latest: int) -> int:
        return latest + 1

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Within a period no longer than the deduplication window, only the first occurrence can be
        # kept, so a retry storm aggregates to one row per partition and period.
        return messages.select(
            *POSITION_SCHEMA,
            "arrival_ts",
            expr("if(payload IS NULL, 'no_payload', NULL) AS reject_reason"),
            substring(unhex(fingerprint(col("payload"))), 1, _DIGEST_BYTES).alias(
                "digest"
            ),
            floor_div(unix_micros("arrival_ts"), self.lookback + 1).alias("period"),
        )

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        lookback, clock = self.lookback, batch.clock
        duplicate_groups = batch.rows.filter(IS_CLEAN).selectExpr(
            "digest",
            *TOPIC_PARTITION_KEY,
            "first_offset AS msg_offset",
            "first_arrival AS first_copy",
            "unix_micros(arrival_ts) AS last_copy",
        )
        # Partition each payload's history into time buckets. A duplicate group is replicated to
        # every bucket it can affect, but can only be emitted from the bucket where it starts.
        bucket_micros = _DEDUP_WINDOWS_PER_BUCKET * (lookback + 1)
        first_bucket = f"first_copy DIV {bucket_micros}"
        last_bucket = f"(last_copy + {lookback}) DIV {bucket_micros}"
        arrival_window = Window.partitionBy("digest", "stretch").orderBy(
            "first_copy", *POSITION_SCHEMA
        )
        originals = (
            batch.remembered(RECENT_PAYLOADS)
            .unionByName(RECENT_PAYLOADS.conform(duplicate_groups))
            .withColumn(
                "stretch", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
            )
            .withColumn(
                "last_seen",
                F.max("last_copy").over(
                    arrival_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter(f"stretch = {first_bucket}")
            .filter(f"last_seen IS NULL OR first_copy - last_seen > {lookback}")
            .filter(
                f"first_copy >= {clock.was_complete} AND first_copy < {clock.complete}"
            )
            .withColumn("arrival_ts", timestamp_micros("first_copy"))
        )
        return [
            batch.conclude(ORIGINALS, originals, ("arrival_ts", clock.was_complete)),
            batch.remember(
                RECENT_PAYLOADS,
                duplicate_groups,
                ("last_copy", clock.complete - lookback),
            ),
        ]


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    memory_seconds: int = DEDUP_WINDOW_SECONDS,
) -> DataFrame:
    """Return the messages left after dropping duplicates resent within `memory_seconds` (default: ten minutes)."""
    return replay(spark, data_dir, MessageDeduplicator(memory_seconds), run).read(
        ORIGINALS
    )
