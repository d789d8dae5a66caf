"""Streaming jobs that aggregate the log into totals per day and province."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from memberflow.functions.time import DEFAULT_ZONE, is_settled
from memberflow.schemas import DAY_PROVINCE_KEY
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import LEDGER, TableChange
from memberflow.sources.ledger import DEFAULT_TOPICS
from memberflow.sources.lookups import get_latest_arrival, load_region_index
from memberflow.sources.tables import read_table
from memberflow.streaming.counters import (
    EVENT_TOTALS,
    LATE_ORDERS,
    NEW_MEMBER_TOTALS,
    ORDER_TOTALS,
    TOTALS_BY_JOB,
    AllCounters,
    ClosingOrderCounter,
    EventCounter,
    NewMemberCounter,
    OrderCounter,
)
from memberflow.streaming.replay import Run, replay


def daily_orders_by_region(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "orders",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count unread orders per day and province, and return the totals for days at least 48 hours old.

    All days are stored and the age filter is applied at read time, because a day can reach the
    threshold while the stream is idle.
    """
    store = replay(
        spark,
        data_dir,
        OrderCounter(load_region_index(spark, data_dir), zone),
        run,
        consumer,
        topics,
    )
    return store.read(ORDER_TOTALS).filter(
        is_settled("dt", get_latest_arrival(spark, data_dir), zone)
    )


def daily_orders_by_region_recent(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "orders",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count unread orders per day and province, and return the running totals for the last two days."""
    store = replay(
        spark,
        data_dir,
        OrderCounter(load_region_index(spark, data_dir), zone),
        run,
        consumer,
        topics,
    )
    return store.read(ORDER_TOTALS).filter(
        ~is_settled("dt", get_latest_arrival(spark, data_dir), zone)
    )


def daily_new_members_by_region(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "new_members",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count new members per day and province, deduplicating orders by uid within each five-second batch."""
    job = NewMemberCounter(load_region_index(spark, data_dir), zone, scope="batch")
    return replay(spark, data_dir, job, run, consumer, topics).read(NEW_MEMBER_TOTALS)


def daily_new_members_by_region_per_day(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "new_members",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count new members per day and province, keeping only the earliest order per uid and day."""
    job = NewMemberCounter(load_region_index(spark, data_dir), zone, scope="day")
    return replay(spark, data_dir, job, run, consumer, topics).read(NEW_MEMBER_TOTALS)


def daily_events_by_region(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "activity",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count all unread valid events per day and province."""
    job = EventCounter(load_region_index(spark, data_dir), zone)
    return replay(spark, data_dir, job, run, consumer, topics).read(EVENT_TOTALS)


def stream_all_counters(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Compute the order, new-member and activity totals in a single pass over the whole log."""
    store = replay(
        spark, data_dir, AllCounters(load_region_index(spark, data_dir), zone), run
    )
    labelled_dfs = (
        store.read(table).select(lit(job).alias("job"), "*")
        for job, table in TOTALS_BY_JOB.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def stream_orders_closing_days(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Maintain order totals that are finalized after 48 hours, and count late orders separately."""
    store = replay(
        spark,
        data_dir,
        ClosingOrderCounter(load_region_index(spark, data_dir), zone),
        run,
    )
    late_counts = (
        store.read(LATE_ORDERS)
        .groupBy(*DAY_PROVINCE_KEY)
        .agg(expr("count(*) AS late_cnt"))
    )
    return (
        store.read(ORDER_TOTALS)
        .join(late_counts, DAY_PROVINCE_KEY, "full")
        .fillna(0, ["cnt", "late_cnt"])
        .withColumn(
            "is_closed", is_settled("dt", get_latest_arrival(spark, data_dir), zone)
        )
    )


def resume_totals_after_state_loss(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "orders",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Resume the order job from the stored totals and offsets after its checkpoint state is lost.

    Counting from zero would overwrite correct totals with partial ones. The totals and offsets were
    committed atomically, so adding the unread orders causes no data loss or double counting.
    """
    run = run or Run.throwaway(spark)
    ParquetStore(spark, run.output).seed(
        TableChange(ORDER_TOTALS, read_table(spark, data_dir, "region_totals")),
        TableChange(LEDGER, read_table(spark, data_dir, "offset_ledger")),
    )
    job = OrderCounter(load_region_index(spark, data_dir), zone)
    return replay(spark, data_dir, job, run, consumer).read(ORDER_TOTALS)


def sink_upsert_with_offsets(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "orders",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run the order job and return the totals and offsets as of its last commit.

    `kind` is `total` or `offset`; the columns of the other kind are null.
    """
    store = replay(
        spark,
        data_dir,
        OrderCounter(load_region_index(spark, data_dir), zone),
        run,
        consumer,
    )
    totals = store.read(ORDER_TOTALS).selectExpr("'total' AS kind", "*")
    offsets = store.read(LEDGER).selectExpr("'offset' AS kind", "* EXCEPT (consumer)")
    return totals.unionByName(offsets, allowMissingColumns=True)
