"""Rewind the order job to an earlier timestamp and reprocess the log from there."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from memberflow.errors import StateConflictError
from memberflow.functions.time import DEFAULT_ZONE, MICROS_PER_SECOND
from memberflow.operators.geo import RegionIndex
from memberflow.operators.joins import join_lookup
from memberflow.operators.offsets import offset_ranges
from memberflow.operators.ranges import (
    resolve_overlaps_by_latest,
    overlay_ranges,
    filter_valid_ranges,
)
from memberflow.schemas import DAY_PROVINCE_KEY, TOPIC_PARTITION_KEY
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import LEDGER, TableChange, Store
from memberflow.sources.lookups import load_region_index
from memberflow.sources.streams import MessageSource
from memberflow.sources.tables import read_table
from memberflow.streaming.consumer import QUARANTINE, read_committed_messages
from memberflow.streaming.control import invalidate_checkpoint
from memberflow.streaming.counters import ORDER_TOTALS, OrderCounter, add_to_totals
from memberflow.streaming.replay import WHOLE_LOG, Run, replay
from memberflow.workspace import materialize, new_temp_path


def rewind_orders(
    spark: SparkSession,
    store: Store,
    moment: datetime,
    job: OrderCounter,
    source: MessageSource,
    consumer: str = WHOLE_LOG,
) -> None:
    """Roll back a stopped job's totals, quarantine and offsets to exclude arrivals at or after `moment`.

    All three are updated in one commit, so the rewind is idempotent. `job` must use the same IP
    ranges that the orders were counted with. Afterwards the job needs a new state directory.
    """
    if moment.tzinfo is None:
        raise ValueError("the moment to rewind to needs a time zone")
    if (
        type(job) is not OrderCounter
        or store.notes.get("purpose") != f"{consumer}: {job!r}"
    ):
        raise StateConflictError(
            f"only plain order totals can be rewound, not those of {store.notes.get('purpose')}"
        )

    messages = read_committed_messages(
        spark, source, store, consumer, round(moment.timestamp() * MICROS_PER_SECOND)
    )
    rollback_ranges = materialize(
        offset_ranges(job.prepare(messages), *DAY_PROVINCE_KEY, "is_order"), "rewound"
    )
    decrements = rollback_ranges.filter("is_order").selectExpr(
        *DAY_PROVINCE_KEY, "-messages AS messages"
    )
    totals = add_to_totals(store.read(ORDER_TOTALS), decrements)
    if (negative_total := totals.filter("cnt < 0").first()) is not None:
        raise StateConflictError(
            f"the orders were counted by another dictionary: {negative_total.asDict()}"
        )

    offsets = rollback_ranges.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.min("from_offset").alias("next_offset")
    )
    quarantined = join_lookup(
        store.read(QUARANTINE), offsets, TOPIC_PARTITION_KEY, "left"
    )
    changes = [
        TableChange(ORDER_TOTALS, totals, floor=("cnt", 1)),
        TableChange(
            QUARANTINE,
            quarantined.filter("next_offset IS NULL OR msg_offset < next_offset"),
            replace=True,
        ),
        TableChange(LEDGER, offsets.withColumn("consumer", lit(consumer))),
    ]
    store.commit(changes, **invalidate_checkpoint())


def rewind_and_replay_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rewind_to: str = "2024-05-03T00:00:00Z",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count the log's orders, rewind to `rewind_to`, and replay from there with the corrected IP ranges.

    Returns the stored total per day and province after each of the three stages.
    """
    output = output or new_temp_path(spark, "rewind")
    run = Run(state=f"{output}/state", output=f"{output}/tables", final=True)
    if ParquetStore(spark, run.output).version:
        raise StateConflictError(f"{output} holds the tables of an earlier run")
    job = OrderCounter(load_region_index(spark, data_dir), zone)

    store = replay(spark, data_dir, job, run.afresh())
    totals_before = store.read(ORDER_TOTALS).withColumnRenamed("cnt", "cnt_before")

    rewind_orders(
        spark, store, datetime.fromisoformat(rewind_to), job, run.source(data_dir)
    )
    totals_rewound = store.read(ORDER_TOTALS).withColumnRenamed("cnt", "cnt_rewound")

    corrections = materialize(
        resolve_overlaps_by_latest(
            filter_valid_ranges(read_table(spark, data_dir, "ip_range_updates"))
        ),
        "ranges",
    )
    corrected_ranges = materialize(
        overlay_ranges(read_table(spark, data_dir, "ip_ranges"), corrections), "ranges"
    )
    store = replay(
        spark,
        data_dir,
        replace(job, regions=RegionIndex(corrected_ranges)),
        run.afresh(),
    )
    totals_after = store.read(ORDER_TOTALS).withColumnRenamed("cnt", "cnt_after")
    return (
        totals_before.join(totals_rewound, DAY_PROVINCE_KEY, "full")
        .join(totals_after, DAY_PROVINCE_KEY, "full")
        .fillna(0)
    )
