"""Regional reports on activity, orders and payers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, unix_date

from memberflow.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    union_sketches,
)
from memberflow.functions.time import DEFAULT_ZONE
from memberflow.operators.archive import (
    IS_ORDER,
    IS_PAGE_VISIT,
    IS_USER,
    deduplicate_actions,
    filter_valid_times,
)
from memberflow.operators.cleansing import clean_events
from memberflow.schemas import DAY_PROVINCE_KEY, ORDER_EVENT, POSITION_SCHEMA
from memberflow.sinks.files import overwrite_day_partitions
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path

_DAYS_PER_WEEK = 7


def regional_daily_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Report events, page visits, orders, users and payers per day and province from the archive and log.

    The table at `output` is partitioned by day. A rerun overwrites only the partitions it computes.
    """
    columns = ["uid", "event_key", "event_time", "ip"]
    archived = deduplicate_actions(
        read_table(spark, data_dir, "user_actions"), *columns
    ).drop("action_id")
    live = clean_events(read_table(spark, data_dir, "behavior_log")).select(*columns)
    user_counts = (
        load_region_index(spark, data_dir)
        .place(archived.unionByName(live), zone)
        .groupBy(*DAY_PROVINCE_KEY, "uid")
        .agg(
            expr("count(*) AS events"),
            expr(f"count_if({IS_PAGE_VISIT}) AS page_visits"),
            expr(f"count_if({IS_ORDER}) AS orders"),
        )
    )
    report = user_counts.groupBy(*DAY_PROVINCE_KEY).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("events", "page_visits", "orders")
        ),
        expr(f"count_if({IS_USER}) AS users"),
        expr(f"count_if({IS_USER} AND orders > 0) AS payers"),
    )
    return overwrite_day_partitions(
        report, output or new_temp_path(spark, "daily-report")
    )


def first_time_payers_by_region(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count first-time payers per day and province, with a running total for each province.

    Ties on event time are broken in favor of the archive over the log.
    """
    columns = ["uid", "event_time", "ip"]
    archived = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_ORDER
    )
    live = clean_events(read_table(spark, data_dir, "behavior_log"), ORDER_EVENT)
    first_orders = (
        archived.selectExpr(*columns, "false AS is_live", "action_id")
        .unionByName(
            live.selectExpr(*columns, "true AS is_live", *POSITION_SCHEMA),
            allowMissingColumns=True,
        )
        .filter(IS_USER)
        .groupBy("uid")
        .agg(
            F.min(
                struct("event_time", "is_live", "action_id", *POSITION_SCHEMA, "ip")
            ).alias("earliest")
        )
        .select("earliest.event_time", "earliest.ip")
    )
    return (
        load_region_index(spark, data_dir)
        .daily_counts(first_orders, zone)
        .withColumnRenamed("cnt", "new_payers")
        .withColumn(
            "total_payers",
            F.sum("new_payers").over(Window.partitionBy("province").orderBy("dt")),
        )
    )


def orders_cube(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count orders and distinct payers for every combination of day, province, channel and OS.

    A null dimension means "all". `rolled_up` is the grouping ID bitmask: 8, 4, 2 and 1 in that order.
    """
    dimensions = [*DAY_PROVINCE_KEY, "channel", "os"]
    archive = read_table(spark, data_dir, "user_actions")
    orders = deduplicate_actions(
        archive.filter(IS_ORDER), "uid", "event_time", "ip", "channel", "os"
    )
    return (
        load_region_index(spark, data_dir)
        .place(orders.fillna("", ["channel", "os"]), zone)
        .cube(*dimensions)
        .agg(
            expr("CAST(grouping_id() AS int) AS rolled_up"),
            expr("count(*) AS orders"),
            expr("count(DISTINCT nullif(uid, '')) AS payers"),
        )
        .select("rolled_up", *dimensions, "orders", "payers")
    )


def top_regions_per_day(
    spark: SparkSession, data_dir: str, *, places: int = 5, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Rank each day's top `places` provinces by distinct payers, with their share of the day's payers."""
    orders = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        f"{IS_ORDER} AND {IS_USER}"
    )
    day_window = Window.partitionBy("dt")
    return (
        load_region_index(spark, data_dir)
        .place(orders, zone)
        .groupingSets([DAY_PROVINCE_KEY, ["dt"]], *DAY_PROVINCE_KEY)
        .agg(expr("count(DISTINCT uid) AS payers"))
        # The null-province row holds the daily total, so it is always the window maximum.
        .withColumn("share", col("payers") / F.max("payers").over(day_window))
        .filter("province IS NOT NULL")
        .withColumn(
            "place", row_number().over(day_window.orderBy(desc("payers"), "province"))
        )
        .filter(col("place") <= places)
        .select("dt", "place", "province", "payers", "share")
    )


def regional_order_spikes(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare each province's daily orders with the preceding seven days, and flag surges and drops.

    A surge is at least twice the trailing daily mean and a drop is at most half of it. Days on
    which orders fell to zero are included.
    """
    orders = deduplicate_actions(
        read_table(spark, data_dir, "user_actions").filter(IS_ORDER), "event_time", "ip"
    )
    return (
        load_region_index(spark, data_dir)
        .daily_counts(orders, zone)
        .withColumn("days_on", expr(f"explode(sequence(0, {_DAYS_PER_WEEK}))"))
        .groupBy(expr("date_add(dt, days_on) AS dt"), "province")
        .agg(
            expr("sum(if(days_on = 0, cnt, 0)) AS orders"),
            expr("sum(if(days_on > 0, cnt, 0)) AS prior_orders"),
        )
        .selectExpr(
            "*",
            f"try_divide({_DAYS_PER_WEEK} * orders, prior_orders) AS ratio",
            f"""CASE WHEN prior_orders < {_DAYS_PER_WEEK} THEN 'too_few'
                     WHEN {_DAYS_PER_WEEK} * orders >= 2 * prior_orders THEN 'surge'
                     WHEN 2 * {_DAYS_PER_WEEK} * orders <= prior_orders THEN 'drop'
                     ELSE 'steady'
                END AS trend""",
        )
    )


def approx_rolling_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Estimate each province's rolling 1-, 7- and 28-day active users from stored daily sketches.

    One sketch per day and province is persisted at `output`. The longer windows are computed by
    merging these sketches, so incremental runs need only the new days' events.
    """
    activity = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_USER
    )
    geolocated = load_region_index(spark, data_dir).place(activity, zone)
    daily_sketches = geolocated.groupBy(*DAY_PROVINCE_KEY).agg(
        distinct_sketch("uid").alias("users")
    )
    stored_sketches = overwrite_day_partitions(
        daily_sketches, output or new_temp_path(spark, "user-sketches")
    )

    window = Window.partitionBy("province").orderBy(unix_date("dt"))
    estimates = (
        distinct_estimate(
            union_sketches("users").over(window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in (1, _DAYS_PER_WEEK, 4 * _DAYS_PER_WEEK)
    )
    return stored_sketches.select(*DAY_PROVINCE_KEY, *estimates)
