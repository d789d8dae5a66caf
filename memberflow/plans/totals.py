"""Batch jobs for order totals: backfill, repair, history and reconciliation."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, unix_date

from memberflow.functions.labels import pack_day_region
from memberflow.functions.time import (
    DEFAULT_ZONE,
    HOUR_SECONDS,
    arrival_slot,
    day_age_ms,
    is_settled,
    local_day,
)
from memberflow.operators.cleansing import clean_events, raw_orders
from memberflow.operators.ordering import BLOCK, with_running_aggregates
from memberflow.schemas import DAY_PROVINCE_KEY, ORDER_EVENT, POSITION_SCHEMA
from memberflow.sinks.files import overwrite_day_partitions
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, totals_table
from memberflow.sources.lookups import get_latest_arrival, load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path

REGION_TOTALS = totals_table("region_totals")


def _compute_order_totals(spark: SparkSession, data_dir: str, zone: str) -> DataFrame:
    orders = raw_orders(read_table(spark, data_dir, "behavior_log"))
    return load_region_index(spark, data_dir).daily_counts(orders, zone)


def daily_orders_by_region_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Backfill order totals per day and province from the full retained log.

    The table at `output` is partitioned by day. A rerun overwrites only the partitions it computes.
    """
    return overwrite_day_partitions(
        _compute_order_totals(spark, data_dir, zone),
        output or new_temp_path(spark, "order-totals"),
    )


def sink_upsert_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Upsert recomputed order totals into a writable copy of the stored totals.

    The totals are absolute values, so the upsert is idempotent for a given `output`.
    """
    store = ParquetStore(spark, output or new_temp_path(spark, "region-totals"))
    store.seed(TableChange(REGION_TOTALS, read_table(spark, data_dir, "region_totals")))
    store.commit(
        [TableChange(REGION_TOTALS, _compute_order_totals(spark, data_dir, zone))]
    )
    return store.read(REGION_TOTALS)


def reconcile_stored_totals(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare stored and recomputed totals over the log's arrival date range."""
    log = read_table(spark, data_dir, "behavior_log")
    date_bounds = (
        unix_date(local_day(agg_func("arrival_ts"), zone))
        for agg_func in (F.min, F.max)
    )
    is_in_range = unix_date("dt").between(*log.select(*date_bounds).first())
    stored = read_table(spark, data_dir, "region_totals").withColumnRenamed(
        "cnt", "stored_cnt"
    )
    recomputed = _compute_order_totals(spark, data_dir, zone).withColumnRenamed(
        "cnt", "log_cnt"
    )
    return (
        stored.join(recomputed, DAY_PROVINCE_KEY, "full")
        .filter(is_in_range)
        .selectExpr(
            "*",
            """CASE WHEN stored_cnt IS NULL THEN 'not_stored'
                    WHEN log_cnt IS NULL THEN 'not_in_log'
                    WHEN stored_cnt = log_cnt THEN 'equal'
                    ELSE 'different'
               END AS status""",
        )
    )


def running_count_history(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the running order total per day and province after each micro-batch, including late orders."""
    orders = load_region_index(spark, data_dir).place(
        raw_orders(read_table(spark, data_dir, "behavior_log")), zone
    )
    batch_id = arrival_slot("arrival_ts")
    hour_bucket = arrival_slot("arrival_ts", HOUR_SECONDS)
    batch_counts = orders.groupBy(
        batch_id.alias("batch_id"), hour_bucket.alias(BLOCK), *DAY_PROVINCE_KEY
    ).agg(expr("count(*) AS added"))
    return with_running_aggregates(
        batch_counts, DAY_PROVINCE_KEY, "batch_id", cnt=(F.sum, "added")
    ).drop(BLOCK)


def dedup_user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by uid within each five-second micro-batch and count the dropped duplicates."""
    return (
        clean_events(read_table(spark, data_dir, "behavior_log"), ORDER_EVENT)
        .groupBy(arrival_slot("arrival_ts").alias("batch_id"), "uid")
        .agg(
            F.min(struct(*POSITION_SCHEMA, "event_time")).alias("survivor"),
            expr("count(*) - 1 AS dropped"),
        )
        .select("batch_id", "uid", "survivor.*", "dropped")
    )


def day_age(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return order totals with each day's age in milliseconds as of the log's latest arrival time."""
    now = get_latest_arrival(spark, data_dir)
    return _compute_order_totals(spark, data_dir, zone).withColumn(
        "age_ms", day_age_ms("dt", now, zone)
    )


def filter_by_day_age(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Literal["aged", "recent"] = "aged",
    zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return order totals for days at least 48 hours old ("aged") or for newer days ("recent")."""
    is_aged = is_settled("dt", get_latest_arrival(spark, data_dir), zone)
    return _compute_order_totals(spark, data_dir, zone).filter(
        {"aged": is_aged, "recent": ~is_aged}[keep]
    )


def day_region_key(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return order totals with a composite string key of the form day_province."""
    composite_key = pack_day_region(col("dt"), col("province"))
    return _compute_order_totals(spark, data_dir, zone).select(
        composite_key.alias("day_region"), "cnt"
    )
