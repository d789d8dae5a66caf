"""Membership jobs: member table updates, membership checks and shared-account detection."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, timestamp_seconds, when

from memberflow.functions.text import MASKABLE_LENGTH, fingerprint
from memberflow.functions.time import DEFAULT_ZONE, event_day
from memberflow.operators.archive import (
    IS_PAGE_VISIT,
    IS_USER,
    count_actions,
    filter_valid_times,
    build_user_timelines,
    with_previous_action,
)
from memberflow.operators.bloom import build_bloom_filter, with_might_contain
from memberflow.operators.cleansing import clean_events
from memberflow.operators.components import connected_components
from memberflow.operators.joins import with_group_totals
from memberflow.operators.membership import (
    member_uids,
    with_membership,
    without_members,
)
from memberflow.schemas import ORDER_EVENT, PAGE_VISIT_EVENT
from memberflow.sinks.files import write_table
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, Table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize, new_temp_path

MEMBERS = Table(
    "members", {"uid": "string", "joined_at": "timestamp", "is_new": "boolean"}
)


def scan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uids of all members."""
    return member_uids(read_table(spark, data_dir, "vip_users"))


def exclude_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived order-page visits by non-members, the target audience for a membership offer."""
    visits = read_table(spark, data_dir, "user_actions").filter(IS_PAGE_VISIT)
    return without_members(
        visits.select("action_id", "uid", "event_time"),
        read_table(spark, data_dir, "vip_users"),
    )


def merge_new_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new payers from the log into a writable copy of the member table, deduplicated by uid.

    New members are flagged `is_new`, with their earliest order time as `joined_at`. The merge is
    idempotent for a given `output`.
    """
    members = read_table(spark, data_dir, "vip_users").filter(IS_USER)
    members = members.groupBy("uid").agg(
        expr("min(joined_at) AS joined_at"), expr("false AS is_new")
    )
    store = ParquetStore(spark, output or new_temp_path(spark, "members"))
    store.seed(TableChange(MEMBERS, members))

    new_members = (
        clean_events(read_table(spark, data_dir, "behavior_log"), ORDER_EVENT)
        .filter(IS_USER)
        .groupBy("uid")
        .agg(
            expr("timestamp_seconds(min(event_time)) AS joined_at"),
            expr("true AS is_new"),
        )
        .join(store.read(MEMBERS), "uid", "left_anti")
    )
    store.commit([TableChange(MEMBERS, new_members)])
    return store.read(MEMBERS)


def member_flag_audit(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count mismatches between the device's member flag and membership at event time, per day and app version."""
    actions = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_USER
    )
    enriched = with_membership(
        actions,
        read_table(spark, data_dir, "vip_users"),
        at=timestamp_seconds("event_time"),
    )
    dated_actions = enriched.fillna("", ["version"]).withColumn(
        "dt", event_day("event_time", zone)
    )
    return (
        count_actions(dated_actions, "dt", "version", "is_vip", "is_member")
        .groupBy("dt", "version")
        .agg(
            expr("sum(actions) AS actions"),
            expr("sum(if(is_vip = 1 AND NOT is_member, actions, 0)) AS false_claims"),
            expr("sum(if(is_vip = 0 AND is_member, actions, 0)) AS missed_members"),
            expr("sum(if(is_vip IN (0, 1), 0, actions)) AS unreadable"),
        )
    )


def approx_member_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check order-page visitors against a persisted Bloom filter of member uids.

    `maybe_member` has no false negatives and a false positive rate of about 1%, so only matches
    need an exact lookup. The filter at `output` takes under three bytes per member.
    """
    bloom_filter = build_bloom_filter(read_table(spark, data_dir, "vip_users"), "uid")
    stored_filter = write_table(
        bloom_filter.hint("rebalance"), output or new_temp_path(spark, "member-filter")
    )
    visitors = (
        clean_events(read_table(spark, data_dir, "behavior_log"), PAGE_VISIT_EVENT)
        .groupBy("uid")
        .agg(expr("count(*) AS page_visits"))
    )
    return with_might_contain(visitors, "uid", stored_filter, "maybe_member")


def region_hopping_accounts(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 600
) -> DataFrame:
    """Find accounts that change province in at most `within_seconds`, a sign of account sharing."""
    timeline = build_user_timelines(read_table(spark, data_dir, "user_actions"), "ip")
    geolocated = (
        load_region_index(spark, data_dir).resolve(timeline).filter("region != ''")
    )
    is_hop = f"region != previous.region AND event_time - previous.event_time <= {within_seconds}"
    flagged_accounts = (
        with_previous_action(geolocated.drop("ip", "ip_num"), "region", "event_time")
        .selectExpr("uid", "region", f"if({is_hop}, event_time, NULL) AS hop_time")
        .groupBy("uid")
        .agg(
            expr("count(hop_time) AS hops"),
            expr("min(hop_time) AS first_hop_time"),
            expr("count(DISTINCT region) AS regions"),
        )
        .filter("hops > 0")
    )
    return with_membership(flagged_accounts, read_table(spark, data_dir, "vip_users"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively by shared phone number to find households that include a member.

    Each group is a connected component, identified by its minimum uid. Short numbers and all-zero
    placeholders are ignored, and raw phone numbers are never persisted.
    """
    # The intermediate table stores phone hashes, salted with a random secret that is never persisted.
    is_valid_phone = expr(f"length(phone) >= {MASKABLE_LENGTH} AND phone RLIKE '[^0]'")
    phone_key = when(
        is_valid_phone, fingerprint(concat(lit(secrets.token_hex()), "phone"))
    )
    user_phones = (
        read_table(spark, data_dir, "user_actions")
        .filter(IS_USER)
        .select("uid", "phone")
        .distinct()
    )
    users = materialize(
        user_phones.select("uid", phone_key.alias("phone_key")), "phone-holders"
    )

    # Link each account to the minimum uid sharing its phone number to avoid generating all pairs.
    edges = with_group_totals(
        users.dropna(), "phone_key", "uid", low=(F.min, "uid")
    ).filter("uid > low")
    components = connected_components(
        edges.selectExpr("uid AS high", "low")
    ).withColumnRenamed("high", "uid")

    accounts = with_membership(
        users.select("uid").distinct(), read_table(spark, data_dir, "vip_users")
    )
    grouped = accounts.join(components, "uid", "left").selectExpr(
        "uid", "coalesce(low, uid) AS group_uid", "is_member"
    )
    return with_group_totals(
        materialize(grouped, "accounts"),
        "group_uid",
        "uid",
        group_size=(F.sum, lit(1)),
        group_members=(F.sum, col("is_member").cast("int")),
    ).select("uid", "group_uid", "group_size", "group_members")
