"""Jobs that analyze user journeys: checkout funnels, conversion and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product, try_divide

from memberflow.functions.time import DEFAULT_ZONE, HOUR_SECONDS, event_day
from memberflow.operators.archive import (
    ACTION_ORDER,
    IS_ORDER,
    IS_PAGE_VISIT,
    IS_USER,
    IS_VIEW,
    SESSION_GAP_SECONDS,
    filter_valid_times,
    build_user_timelines,
    with_previous_action,
)
from memberflow.operators.joins import join_lookup
from memberflow.operators.ordering import collapse_runs
from memberflow.operators.propagation import solve_fixed_point
from memberflow.operators.spans import with_followed_flag
from memberflow.schemas import ORDER_EVENT
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

_CONTINUES_SESSION = (
    f"(event_time - previous.event_time <= {SESSION_GAP_SECONDS}) IS TRUE"
)


def checkout_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 1800,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Count users per day and channel at each funnel stage: any activity, order-page visit and payment.

    A payment counts if it occurs at most `within_seconds` after a page visit, on any day or channel.
    """
    actions = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_USER
    )
    actions = actions.fillna("", ["channel"]).withColumn(
        "dt", event_day("event_time", zone)
    )
    group_keys = ["dt", "channel", "uid"]
    visits = actions.filter(IS_PAGE_VISIT).select(*group_keys, "event_time").distinct()
    visit_outcomes = with_followed_flag(
        visits, actions.filter(IS_ORDER), "uid", "event_time", within_seconds
    )
    return (
        actions.select(*group_keys)
        .unionByName(
            visit_outcomes.select(*group_keys, "followed"), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(expr("bool_or(followed) AS paid"))
        .groupBy("dt", "channel")
        .agg(
            expr("count(*) AS active_users"),
            expr("count(paid) AS page_users"),
            expr("count_if(paid) AS paid_users"),
        )
        .withColumn("conversion", try_divide("paid_users", "page_users"))
    )


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hours from a user's first order-page visit to payment, per channel.

    `paid_share` is the Kaplan-Meier estimate. Users who have not paid yet are right-censored
    at their latest action.
    """
    actions = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_USER
    )
    first_visit_expr = f"min(struct(event_time, action_id, channel)) FILTER (WHERE {IS_PAGE_VISIT}) AS visit"
    visitors = materialize(
        actions.groupBy("uid")
        .agg(expr(first_visit_expr), expr("max(event_time) AS last_seen"))
        .filter("visit IS NOT NULL")
        .selectExpr(
            "uid",
            "coalesce(visit.channel, '') AS channel",
            "visit.event_time AS started",
            "last_seen",
        ),
        "visitors",
    )
    payments = (
        join_lookup(
            actions.filter(IS_ORDER),
            visitors.select("uid", "started"),
            ["uid"],
            "inner",
        )
        .filter("event_time >= started")
        .groupBy("uid")
        .agg(expr("min(event_time) AS paid_at"))
    )
    # Each window partition has at most one row per hour of the valid time range, regardless of user count.
    channel_window = Window.partitionBy("channel")
    return (
        visitors.join(payments, "uid", "left")
        .groupBy(
            "channel",
            expr(
                f"(coalesce(paid_at, last_seen) - started) DIV {HOUR_SECONDS} AS hours"
            ),
        )
        .agg(
            expr("count(paid_at) AS paid"), expr("count_if(paid_at IS NULL) AS unpaid")
        )
        .withColumn(
            "waiting",
            expr("sum(paid + unpaid)").over(channel_window.orderBy(desc("hours"))),
        )
        .withColumn(
            "paid_share",
            1
            - product(expr("1 - paid / waiting")).over(channel_window.orderBy("hours")),
        )
        .select("channel", "hours", "waiting", "paid", "unpaid", "paid_share")
    )


def paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences of up to three steps that lead to a payment within one session.

    Consecutive actions with the same event key count as one step.
    """
    timeline = build_user_timelines(
        read_table(spark, data_dir, "user_actions").filter("event_key != ''"),
        "event_key",
    )
    steps = (
        with_previous_action(timeline, "event_key", "event_time")
        .withColumn(
            "came_from", expr(f"if({_CONTINUES_SESSION}, previous.event_key, NULL)")
        )
        .filter("came_from IS DISTINCT FROM event_key")
        .drop("previous")
    )
    # `came_from` is the previous step, or null at the start of a session, which stops the lookback.
    return (
        with_previous_action(steps, "came_from", depth=2)
        .filter(IS_ORDER)
        .withColumn(
            "second_last", expr("if(came_from IS NULL, NULL, previous.came_from)")
        )
        .withColumn(
            "third_last", expr("if(second_last IS NULL, NULL, previous2.came_from)")
        )
        .groupBy(
            expr(
                "concat_ws('>', third_last, second_last, came_from, event_key) AS path"
            )
        )
        .agg(expr("count(*) AS occurrences"), expr("count(DISTINCT uid) AS users"))
    )


def order_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a payment from each event type and each video.

    Sessions are modeled as an absorbing Markov chain that ends at a payment or when the user leaves.
    """
    archive = read_table(spark, data_dir, "user_actions").filter("event_key != ''")
    steps = archive.withColumn(
        "step", expr(f"if({IS_VIEW}, concat(event_key, ':', video_id), event_key)")
    )
    transitions = materialize(
        with_previous_action(build_user_timelines(steps, "step"), "step", "event_time")
        .groupBy(
            expr(f"if({_CONTINUES_SESSION}, previous.step, NULL) AS came_from"), "step"
        )
        .agg(expr("count(*) AS moves")),
        "moves",
    )
    states = transitions.groupBy(expr("step AS node")).agg(
        expr("sum(moves) AS actions"),
        expr("sum(if(came_from = step, 0, moves)) AS departures"),
    )
    # Probability propagates backwards along transitions. Self-loops do not affect the result, so
    # drop them to avoid the slow convergence caused by long runs of a repeated step.
    edges = (
        transitions.filter(f"came_from != step AND came_from != '{ORDER_EVENT}'")
        .join(states, expr("came_from = node"))
        .selectExpr(
            "step AS source", "came_from AS target", "moves / departures AS weight"
        )
    )
    probabilities = solve_fixed_point(
        edges, states.selectExpr("node", f"if(node = '{ORDER_EVENT}', 1D, 0D) AS value")
    )
    return states.join(probabilities, "node").selectExpr(
        "node AS step", "actions", "least(value, 1D) AS probability"
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Group paying users into cohorts by first order week, and count active and paying users per week."""
    actions = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        IS_USER
    )
    user_weeks = (
        actions.withColumn("dt", event_day("event_time", zone))
        .groupBy("uid", expr("date_sub(dt, weekday(dt)) AS week"))
        .agg(expr(f"count_if({IS_ORDER}) > 0 AS paid"))
    )
    return (
        user_weeks.withColumn(
            "cohort_week",
            expr("min(if(paid, week, NULL))").over(Window.partitionBy("uid")),
        )
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week, cohort_week) DIV 7 AS int) AS week_no"),
        )
        .agg(expr("count(*) AS active_users"), expr("count_if(paid) AS paying_users"))
        # The whole cohort is active in its first week, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", expr("active_users / cohort_size"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "paying_users",
            "retention",
        )
    )


def user_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's level and member flag. The latest period is open-ended."""
    status_cols = ["level", "is_vip"]
    timeline = build_user_timelines(
        read_table(spark, data_dir, "user_actions").dropna(subset=status_cols),
        *status_cols,
    )
    return collapse_runs(timeline, "uid", ACTION_ORDER, status_cols).selectExpr(
        "uid",
        "run_no AS period_no",
        *status_cols,
        "run_start AS valid_from",
        "next_start AS valid_to",
        "run_rows AS actions",
    )
