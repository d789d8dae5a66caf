"""Video analytics jobs: engagement, peak concurrency, order attribution and ranking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from memberflow.functions.time import DAY_SECONDS, HOUR_SECONDS, LAST_VALID_SECOND
from memberflow.operators.archive import (
    IS_ORDER,
    IS_USER,
    IS_VIEW,
    deduplicate_actions,
    build_user_timelines,
    with_previous_action,
)
from memberflow.operators.joins import join_lookup, with_group_totals
from memberflow.operators.membership import with_membership
from memberflow.operators.ordering import BLOCK, with_running_aggregates
from memberflow.operators.propagation import solve_fixed_point
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

_HAS_VALID_PLAY_TIMES = f"start_video_time > 0 AND end_video_time BETWEEN start_video_time AND {LAST_VALID_SECOND}"


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, viewers, watch time and completion rate per video and membership status.

    Watch time includes only views with valid timestamps and is capped at the video's length per view.
    """
    duration = "least(end_video_time - start_video_time, video_length)"
    views_with_duration = (
        read_table(spark, data_dir, "user_actions")
        .filter(IS_VIEW)
        .withColumn(
            "duration",
            expr(f"if(video_length > 0 AND {_HAS_VALID_PLAY_TIMES}, {duration}, NULL)"),
        )
        .withColumn("completed", expr("duration = video_length"))
    )
    views = deduplicate_actions(
        views_with_duration, "uid", "video_id", "duration", "completed"
    )
    return (
        with_membership(views, read_table(spark, data_dir, "vip_users"))
        .groupBy("video_id", "is_member")
        .agg(
            expr("count(*) AS views"),
            expr("count(DISTINCT nullif(uid, '')) AS viewers"),
            expr("count(duration) AS timed_views"),
            expr("coalesce(sum(duration), 0) AS watch_seconds"),
            expr("try_divide(count_if(completed), count(duration)) AS completion_rate"),
        )
    )


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent views in each province, for capacity planning."""
    archive = read_table(spark, data_dir, "user_actions")
    valid_views = archive.filter(
        f"{IS_VIEW} AND {_HAS_VALID_PLAY_TIMES} AND start_video_time < end_video_time"
    )
    deltas = (
        load_region_index(spark, data_dir)
        .locate(
            deduplicate_actions(valid_views, "ip", "start_video_time", "end_video_time")
        )
        .selectExpr(
            "province",
            "stack(2, start_video_time, 1, end_video_time, -1) AS (moment, change)",
        )
        .groupBy("province", "moment")
        .agg(expr("sum(change) AS change"))
        .withColumn(BLOCK, expr(f"moment DIV {HOUR_SECONDS}"))
    )
    return (
        with_running_aggregates(
            deltas, ["province"], "moment", playing=(F.sum, "change")
        )
        .groupBy("province")
        .agg(
            expr("max(struct(playing, -moment AS earliness)) AS peak"),
            # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
            expr(
                "sum(if(playing = 0, moment, 0) - if(playing = change, moment, 0)) AS busy_seconds"
            ),
        )
        .selectExpr(
            "province",
            "peak.playing AS peak_views",
            "-peak.earliness AS peak_time",
            "busy_seconds",
        )
    )


def order_video_attribution(
    spark: SparkSession, data_dir: str, *, lookback_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Attribute each order to the last video its user watched within the lookback window.

    To avoid a range join between orders and views, time is split into lookback-sized buckets. An
    order's window spans the start of its own bucket and the end of the previous one. Both parts
    are computed from running aggregates over views pre-aggregated by user and second.
    """
    archive = read_table(spark, data_dir, "user_actions").filter(IS_USER)
    orders = deduplicate_actions(archive.filter(IS_ORDER), "uid", "event_time")
    views_per_second = (
        deduplicate_actions(archive.filter(IS_VIEW), "uid", "event_time", "video_id")
        .groupBy("uid", expr("event_time AS moment"))
        .agg(expr("count(*) AS views"), expr("max_by(video_id, action_id) AS video_id"))
        .selectExpr("uid", "moment", "views", "struct(moment, video_id) AS viewed")
    )
    # Probe the running aggregates at each order's event time and one second before its lookback window starts.
    bucket_seconds = lookback_seconds + 1
    probes = (
        orders.select("uid", "event_time")
        .distinct()
        .selectExpr(
            "uid",
            "event_time",
            f"explode(array(event_time, event_time - {bucket_seconds})) AS moment",
        )
    )
    bucket_window = Window.partitionBy("uid", expr(f"floor(moment / {bucket_seconds})"))
    running_window = bucket_window.orderBy("moment")
    full_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_order_bucket = expr("moment = event_time")
    running_views = zeroifnull(F.sum("views").over(running_window))
    attributions = (
        views_per_second.unionByName(probes, allowMissingColumns=True)
        .select(
            "uid",
            "event_time",
            when(is_order_bucket, running_views)
            .otherwise(F.sum("views").over(full_window) - running_views)
            .alias("views"),
            when(is_order_bucket, F.max("viewed").over(running_window))
            .otherwise(F.max("viewed").over(full_window))
            .alias("viewed"),
        )
        .filter("event_time IS NOT NULL")
        .groupBy("uid", "event_time")
        .agg(
            expr("sum(views) AS views"),
            expr("if(sum(views) > 0, max(viewed), NULL) AS credited"),
        )
    )
    return join_lookup(
        orders, materialize(attributions, "credits"), ["uid", "event_time"], "left"
    ).selectExpr(
        "action_id",
        "uid",
        "event_time",
        "credited.video_id",
        "event_time - credited.moment AS seconds_before",
        "views",
    )


def video_rank(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank videos by PageRank over the transitions between consecutive views."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    views = build_user_timelines(
        read_table(spark, data_dir, "user_actions").filter(IS_VIEW), "video_id"
    )
    transitions = materialize(
        with_previous_action(views, "video_id")
        .groupBy(
            expr("nullif(previous.video_id, video_id) AS source"),
            expr("video_id AS target"),
        )
        .agg(expr("count(*) AS moves")),
        "moves",
    )
    videos = transitions.groupBy(expr("target AS node")).agg(
        expr("sum(if(source IS NULL, 0, moves)) AS in_weight")
    )
    links = with_group_totals(
        transitions.filter("source IS NOT NULL"),
        "source",
        "target",
        leaving=(F.sum, "moves"),
    )
    edges = links.select(
        "source", "target", (damping * expr("moves / leaving")).alias("weight")
    )
    # Teleportation is uniform, including from dangling nodes, so it only scales the result.
    ranks = solve_fixed_point(edges, videos.selectExpr("node", "1D AS value"))
    total_rank = ranks.selectExpr("sum(value)").first()[0]
    score = col("value") / lit(total_rank).cast("double")
    return videos.join(ranks, "node").select(
        expr("node AS video_id"), "in_weight", score.alias("score")
    )
