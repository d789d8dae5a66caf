"""Consumer offset jobs: starting offsets, offset commits, consumer lag and gap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from memberflow.functions.text import decode_line
from memberflow.functions.time import arrival_slot
from memberflow.operators.cleansing import split_messages
from memberflow.operators.offsets import (
    compute_offset_updates,
    find_offset_gaps,
    offset_ranges,
    with_backlog,
)
from memberflow.schemas import LEDGER_SCHEMA, TOPIC_PARTITION_KEY, POSITION_SCHEMA
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import LEDGER, TableChange
from memberflow.sources.ledger import (
    DEFAULT_TOPICS,
    JOB_CONSUMERS,
    filter_from_offsets,
    get_stored_offsets,
    parse_topics,
)
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path


def scan_offset_ledger(
    spark: SparkSession, data_dir: str, *, consumers: Sequence[str] = JOB_CONSUMERS
) -> DataFrame:
    """Return the committed offsets of the streaming jobs."""
    return read_table(spark, data_dir, "offset_ledger").filter(
        col("consumer").isin(*consumers)
    )


def source_from_offsets(
    spark: SparkSession, data_dir: str, *, consumer: str = "orders"
) -> DataFrame:
    """Decode a consumer's unread messages in the partitions where it has committed offsets."""
    offsets = get_stored_offsets(read_table(spark, data_dir, "offset_ledger"), consumer)
    unread = filter_from_offsets(read_table(spark, data_dir, "behavior_log"), offsets)
    decoded = unread.withColumn("line", decode_line(col("payload")))
    return split_messages(decoded).select(
        *POSITION_SCHEMA, "arrival_ts", "line", "field_count"
    )


def source_resume_or_earliest(
    spark: SparkSession,
    data_dir: str,
    *,
    consumers: Sequence[str] = JOB_CONSUMERS,
    topics: str = DEFAULT_TOPICS
) -> DataFrame:
    """Return the starting offset and backlog size per consumer and partition.

    A consumer with committed offsets resumes only those partitions. A consumer with none starts
    at the earliest offset of every partition of `topics`.
    """
    log = read_table(spark, data_dir, "behavior_log")
    offsets = scan_offset_ledger(spark, data_dir, consumers=consumers)
    resume_offsets = with_backlog(offsets, log).selectExpr(
        "consumer",
        *TOPIC_PARTITION_KEY,
        "'resume' AS start_mode",
        "next_offset AS start_offset",
        "unread AS messages",
    )
    earliest_offsets = (
        offset_ranges(log.filter(col("topic").isin(parse_topics(topics))))
        .withColumn("consumer", explode(lit(sorted(set(consumers)))))
        .join(offsets.select("consumer").distinct(), "consumer", "left_anti")
        .selectExpr(
            "consumer",
            *TOPIC_PARTITION_KEY,
            "'earliest' AS start_mode",
            "from_offset AS start_offset",
            "messages",
        )
    )
    return resume_offsets.unionByName(earliest_offsets)


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-open offset range read per five-second micro-batch and partition."""
    log = read_table(spark, data_dir, "behavior_log")
    return offset_ranges(
        log.withColumn("batch_id", arrival_slot("arrival_ts")), "batch_id"
    )


def sink_commit_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    consumer: str = "orders"
) -> DataFrame:
    """Commit every partition's end offset for a consumer to a writable copy of the ledger.

    Offsets never decrease, so the commit is idempotent for a given `output`.
    """
    store = ParquetStore(spark, output or new_temp_path(spark, "ledger"))
    store.seed(TableChange(LEDGER, read_table(spark, data_dir, "offset_ledger")))
    offsets = get_stored_offsets(store.read(LEDGER), consumer)
    store.commit(
        [
            TableChange(
                LEDGER,
                compute_offset_updates(
                    read_table(spark, data_dir, "behavior_log"), offsets, consumer
                ),
            )
        ]
    )
    return store.read(LEDGER)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag and flag committed offsets outside the retained log.

    Offsets are not contiguous, so lag is computed by counting messages instead of subtracting offsets.
    """
    log = read_table(spark, data_dir, "behavior_log")
    return with_backlog(read_table(spark, data_dir, "offset_ledger"), log).selectExpr(
        *LEDGER_SCHEMA,
        "unread",
        "oldest_unread_ts",
        """CASE WHEN from_offset IS NULL THEN 'no_messages'
                WHEN next_offset < from_offset THEN 'expired'
                WHEN next_offset > until_offset THEN 'ahead'
                WHEN unread = 0 THEN 'caught_up'
                ELSE 'behind'
           END AS status""",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the log and when each gap occurred."""
    return find_offset_gaps(read_table(spark, data_dir, "behavior_log"))
