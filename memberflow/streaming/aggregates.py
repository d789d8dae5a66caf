"""Monitoring tables maintained by Spark's built-in streaming aggregation.

State is stored in the query's checkpoint. Each micro-batch emits the cumulative values of the
groups that changed, and these are upserted into a table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, window
from pyspark.sql.streaming import StreamingQuery

from memberflow.errors import StateConflictError
from memberflow.functions.sketches import distinct_estimate, distinct_sketch
from memberflow.functions.time import DEFAULT_ZONE
from memberflow.operators.archive import IS_ORDER, IS_USER
from memberflow.operators.cleansing import (
    IS_CLEAN,
    clean_events,
    parse_messages,
    raw_orders,
)
from memberflow.schemas import DAY_PROVINCE_KEY, POSITION_SCHEMA
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.ledger import Subscription
from memberflow.sources.lookups import load_region_index
from memberflow.streaming.control import (
    BATCH_ID_KEY,
    QueryCheckpoint,
    await_queries,
    start_query,
)
from memberflow.streaming.replay import Run


def start_upserts(
    aggregate_df: DataFrame,
    table: Table,
    store: Store,
    state_dir: str,
    every_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into `table`.

    A new checkpoint counts from zero and would overwrite valid rows, so it requires a new table.
    """
    checkpoint = QueryCheckpoint(
        aggregate_df.sparkSession, state_dir, store, table.name
    )
    if checkpoint.is_new:
        if store.holds(table):
            raise StateConflictError(
                f"{table.name} already has rows, but {state_dir} has no saved state"
            )
        checkpoint.claim_store()

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not store.commit_once(
            BATCH_ID_KEY, batch_id, [TableChange(table, batch_df)]
        ):
            # Spark updates its state store only when a batch is evaluated, so evaluate replays too.
            batch_df.write.format("noop").mode("append").save()

    return start_query(aggregate_df, upsert, checkpoint, every_seconds)


def _run_streaming_aggregate(
    spark: SparkSession,
    data_dir: str,
    run: Run | None,
    name: str,
    key: list[str],
    aggregate_of: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    run = run or Run.throwaway(spark)
    aggregate_df = aggregate_of(run.source(data_dir).stream(spark, Subscription()))
    table = Table(name, dict(aggregate_df.dtypes), key)
    store = ParquetStore(spark, run.output)
    await_queries(
        [start_upserts(aggregate_df, table, store, run.state, run.every_seconds)],
        run.stop,
    )
    return store.read(table)


def stream_running_count(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Maintain running order counts per day and province over the whole log. Late orders are never dropped."""
    regions = load_region_index(spark, data_dir)

    def count_orders(messages: DataFrame) -> DataFrame:
        return regions.daily_counts(raw_orders(messages), zone)

    return _run_streaming_aggregate(
        spark, data_dir, run, "running_counts", DAY_PROVINCE_KEY, count_orders
    )


def stream_sliding_window(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    length: str = "20 seconds",
    slide: str = "5 seconds",
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain event and order counts over a sliding window of arrival time.

    By default, late messages are always counted. `forget_after` sets a watermark delay, such as "1 day":
    once the fastest partition is that far past a window, its state is evicted and its late messages are dropped.
    """

    def count_by_window(messages: DataFrame) -> DataFrame:
        if forget_after is not None:
            messages = messages.withWatermark("arrival_ts", forget_after)
        return (
            clean_events(messages)
            .groupBy(window("arrival_ts", length, slide))
            .agg(expr("count(*) AS events"), expr(f"count_if({IS_ORDER}) AS orders"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "events",
                "orders",
            )
        )

    return _run_streaming_aggregate(
        spark, data_dir, run, "pulse", ["window_start"], count_by_window
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    alarm_percent: int = 10,
) -> DataFrame:
    """Count rejected messages and IP geolocation misses per hour and topic to detect faulty releases.

    `alarm` is set when more than `alarm_percent` of the messages are rejected. State grows by only 24
    rows per topic and day, so there is no watermark and late messages are never dropped.
    """
    regions = load_region_index(spark, data_dir)

    def compute_quality_metrics(messages: DataFrame) -> DataFrame:
        return (
            regions.resolve(parse_messages(messages))
            .groupBy(window("arrival_ts", "1 hour"), "topic")
            .agg(
                expr("count(*) AS messages"),
                expr("count_if(reject_reason = 'field_count') AS bad_field_count"),
                expr("count_if(reject_reason = 'short_phone') AS short_phone"),
                expr("count_if(reject_reason = 'bad_number') AS bad_number"),
                expr(f"count_if({IS_CLEAN}) AS clean"),
                expr(f"count_if({IS_CLEAN} AND region IS NULL) AS geo_misses"),
            )
            .selectExpr(
                "window.start AS hour_start",
                "* EXCEPT (window)",
                f"(messages - clean) * 100 > messages * {alarm_percent} AS alarm",
            )
        )

    return _run_streaming_aggregate(
        spark,
        data_dir,
        run,
        "feed_quality",
        ["hour_start", "topic"],
        compute_quality_metrics,
    )


def stream_user_profiles(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain each user's latest masked attributes and order count.

    The latest event is chosen by event time, so a late event cannot overwrite a newer profile.
    """
    regions = load_region_index(spark, data_dir)
    profile_cols = ["user_name", "phone", "level", "os"]

    def build_profiles(messages: DataFrame) -> DataFrame:
        user_stats_df = (
            clean_events(messages)
            .filter(IS_USER)
            .groupBy("uid")
            .agg(
                F.max(
                    struct("event_time", *POSITION_SCHEMA, *profile_cols, "ip")
                ).alias("latest"),
                expr("min(event_time) AS first_time"),
                expr("count(*) AS events"),
                expr(f"count_if({IS_ORDER}) AS orders"),
            )
        )
        return regions.locate(user_stats_df.select("*", "latest.*")).selectExpr(
            "uid",
            *profile_cols,
            "province",
            "first_time",
            "event_time AS last_time",
            "events",
            "orders",
        )

    return _run_streaming_aggregate(
        spark, data_dir, run, "profiles", ["uid"], build_profiles
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Estimate distinct users per day and province, using one bounded-size sketch per group."""
    regions = load_region_index(spark, data_dir)

    def estimate_active_users(messages: DataFrame) -> DataFrame:
        return (
            regions.place(clean_events(messages).filter(IS_USER), zone)
            .groupBy(*DAY_PROVINCE_KEY)
            .agg(
                expr("count(*) AS events"),
                distinct_estimate(distinct_sketch("uid")).alias("users"),
            )
        )

    return _run_streaming_aggregate(
        spark, data_dir, run, "active_users", DAY_PROVINCE_KEY, estimate_active_users
    )
