"""Batch jobs for order-page alerts: backfill, episode grouping, evaluation and follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from memberflow.functions.time import DAY_SECONDS, arrival_slot
from memberflow.operators.archive import IS_ORDER, IS_PAGE_VISIT, IS_USER
from memberflow.operators.bursts import BurstRule
from memberflow.operators.cleansing import clean_events
from memberflow.operators.joins import prefilter_by_keys
from memberflow.operators.membership import member_uids, without_members
from memberflow.operators.spans import find_consecutive_runs, with_followed_flag
from memberflow.schemas import ORDER_EVENT, PAGE_VISIT_EVENT, POSITION_SCHEMA
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, Table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path

UNPAID_ALERTS = Table("unpaid_alerts", {"uid": "string"})


def _count_visits_per_slot(
    spark: SparkSession, data_dir: str, rule: BurstRule
) -> DataFrame:
    return rule.slot_counts(
        clean_events(read_table(spark, data_dir, "behavior_log"), PAGE_VISIT_EVENT)
    )


def filter_min_count(
    spark: SparkSession, data_dir: str, *, threshold: int = 3
) -> DataFrame:
    """Return alert candidates, including members: windows with at least `threshold` identical page visits."""
    rule = BurstRule("record", threshold)
    return rule.with_bounds(rule.bursts(_count_visits_per_slot(spark, data_dir, rule)))


def sink_append_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    delivery: int = 0,
    attempts: int = 2,
) -> DataFrame:
    """Append the uid of each alert found in the log to a writable copy of the alert table.

    Duplicate rows are kept, so replays are detected by `delivery` number rather than by row
    content. The write is submitted `attempts` times to simulate a sender retrying without an
    acknowledgement. Returns the row count per uid before and after the append.
    """
    output = output or new_temp_path(spark, "alerts")
    existing_alerts = read_table(spark, data_dir, "unpaid_alerts")
    ParquetStore(spark, output).seed(TableChange(UNPAID_ALERTS, existing_alerts))
    new_alerts = without_members(
        filter_min_count(spark, data_dir), read_table(spark, data_dir, "vip_users")
    )
    for _ in range(attempts):
        ParquetStore(spark, output).commit_once(
            "delivery", delivery, [TableChange(UNPAID_ALERTS, new_alerts)]
        )

    stored_alerts = (
        ParquetStore(spark, output)
        .read(UNPAID_ALERTS)
        .selectExpr("uid", "false AS is_before")
    )
    return (
        stored_alerts.unionByName(
            existing_alerts.selectExpr("uid", "true AS is_before")
        )
        .groupBy("uid")
        .agg(
            expr("count_if(is_before) AS rows_before"),
            expr("count_if(NOT is_before) AS rows_after"),
        )
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, *, threshold: int = 3
) -> DataFrame:
    """Merge each non-member's overlapping or adjacent alert windows into episodes."""
    rule = BurstRule("user", threshold)
    episodes = (
        find_consecutive_runs(
            rule.covered_slots(_count_visits_per_slot(spark, data_dir, rule)),
            "uid",
            "slot",
            ["alerts", "visits"],
        )
        .withColumn("episode_start", rule.window_start("run_first"))
        .withColumn("episode_end", rule.window_start("(run_last + 1)"))
        .select("uid", "episode_start", "episode_end", "alerts", "visits")
    )
    return without_members(episodes, read_table(spark, data_dir, "vip_users"))


def alert_conversion(
    spark: SparkSession, data_dir: str, *, threshold: int = 3
) -> DataFrame:
    """Evaluate the alert rule by computing the one-day conversion rate per page-visit burst size.

    Users are grouped by their peak visit count in any window. The conversion period begins at
    the start of their earliest peak window.
    """
    rule = BurstRule("user", threshold)
    peaks = (
        rule.window_counts(
            _count_visits_per_slot(spark, data_dir, rule).filter(IS_USER)
        )
        .groupBy("uid")
        .agg(expr("max(struct(cnt, -slot AS earliness)) AS best"))
        .selectExpr("uid", "best.cnt AS peak", "-best.earliness AS slot")
    )
    orders = clean_events(read_table(spark, data_dir, "behavior_log"), ORDER_EVENT)
    orders = orders.withColumn("slot", arrival_slot("arrival_ts", rule.slot_seconds))
    return (
        with_followed_flag(
            peaks, orders, "uid", "slot", DAY_SECONDS // rule.slot_seconds - 1
        )
        .groupBy("peak", (col("peak") >= threshold).alias("would_alert"))
        .agg(expr("count(*) AS users"), expr("count_if(followed) AS converted"))
        .withColumn("rate", expr("converted / users"))
    )


def alert_followup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously alerted users who still have not paid, with their latest masked details."""
    alerted_users = (
        read_table(spark, data_dir, "unpaid_alerts")
        .filter(IS_USER)
        .groupBy("uid")
        .agg(expr("count(*) AS alerts"))
        .join(member_uids(read_table(spark, data_dir, "vip_users")), "uid", "left_anti")
    )
    events = clean_events(read_table(spark, data_dir, "behavior_log"))
    activity = (
        prefilter_by_keys(events, alerted_users.select("uid"))
        .groupBy("uid")
        .agg(
            expr(f"count_if({IS_PAGE_VISIT}) AS page_visits"),
            expr(f"bool_or({IS_ORDER}) AS paid"),
            F.max(
                struct("arrival_ts", *POSITION_SCHEMA, "user_name", "phone", "ip")
            ).alias("latest"),
        )
    )
    unpaid_users = (
        alerted_users.join(activity, "uid", "left")
        .filter("paid IS NOT TRUE")
        .select("*", "latest.*")
    )
    return (
        load_region_index(spark, data_dir)
        .locate(unpaid_users)
        .selectExpr(
            "uid",
            "alerts",
            "coalesce(page_visits, 0) AS page_visits",
            "arrival_ts AS last_seen",
            "user_name",
            "phone",
            "if(latest IS NULL, NULL, province) AS province",
        )
    )
