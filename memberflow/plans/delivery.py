"""Jobs that monitor event delivery: late arrivals, duplicates and data drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from memberflow.functions.text import join_fields
from memberflow.functions.time import DEFAULT_ZONE, event_day, local_day
from memberflow.operators.archive import IS_ORDER, count_actions, filter_valid_times
from memberflow.operators.cleansing import clean_events
from memberflow.operators.joins import join_lookup
from memberflow.schemas import EVENT_FIELDS
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

_MONITORED_FIELDS = ("event_key", "os", "channel", "net_config", "version", "province")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_repeats(
    spark: SparkSession, data_dir: str, *, at_least: int = 3
) -> DataFrame:
    """Find events sent `at_least` or more times across the whole log, to detect retry storms."""
    output_cols = ["uid", "event_key", "event_time", "version"]
    # Fields never contain tabs, so concatenating the rest is lossless and reduces shuffle size.
    other_fields = join_fields(
        *(name for name in EVENT_FIELDS if name not in output_cols)
    )
    return (
        clean_events(read_table(spark, data_dir, "behavior_log"))
        .groupBy(*output_cols, other_fields.alias("others"))
        .agg(
            expr("count(*) AS cnt"),
            expr("min(arrival_ts) AS first_arrival"),
            expr("max(arrival_ts) AS last_arrival"),
        )
        .filter(col("cnt") >= at_least)
        .drop("others")
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Measure how many days late events and orders arrive, to choose the allowed lateness for totals.

    `cumulative_share` is the fraction of an arrival day's events that were at most `days_late` days late.
    """
    day_window = Window.partitionBy("arrival_dt")
    return (
        clean_events(read_table(spark, data_dir, "behavior_log"))
        .withColumn("arrival_dt", local_day(col("arrival_ts"), zone))
        .groupBy(
            "arrival_dt",
            datediff("arrival_dt", event_day("event_time", zone)).alias("days_late"),
        )
        .agg(expr("count(*) AS events"), expr(f"count_if({IS_ORDER}) AS orders"))
        .withColumn(
            "cumulative_share",
            F.sum("events").over(day_window.orderBy("days_late"))
            / F.sum("events").over(day_window),
        )
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of delivery delay per day and network type."""
    delay_expr = "unix_seconds(arrival_ts) - event_time"
    return (
        clean_events(read_table(spark, data_dir, "behavior_log"))
        .groupBy(local_day(col("arrival_ts"), zone).alias("arrival_dt"), "net_config")
        .agg(
            expr("count(*) AS events"),
            expr(
                f"percentile_approx({delay_expr}, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS delays"
            ),
        )
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50",
            "delays[1] AS p95",
            "delays[2] AS p99",
        )
    )


def feed_drift(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Compare each field's daily distribution with the archive to detect drift that passes validation.

    A renamed event appears as one new and one missing value. `distance` is the total variation
    distance between the daily and archive distributions, or null if the archive is empty.
    """
    region_index = load_region_index(spark, data_dir)
    stack_args = ", ".join(
        f"'{name}', coalesce({name}, '')" for name in _MONITORED_FIELDS
    )
    unpivot_expr = f"stack({len(_MONITORED_FIELDS)}, {stack_args}) AS (field, value)"

    archive_events = region_index.locate(
        filter_valid_times(read_table(spark, data_dir, "user_actions"))
    )
    baseline = materialize(
        count_actions(
            archive_events.selectExpr("action_id", unpivot_expr), "field", "value"
        ),
        "baseline",
    )
    baseline_totals = baseline.groupBy("field").agg(
        expr("count(*) AS known"), expr("sum(actions) AS all_actions")
    )

    log_events = region_index.locate(
        clean_events(read_table(spark, data_dir, "behavior_log"))
    )
    unpivoted = log_events.select(
        local_day(col("arrival_ts"), zone).alias("arrival_dt"), expr(unpivot_expr)
    )
    group_keys = ["arrival_dt", "field"]
    daily_counts = materialize(
        unpivoted.groupBy(*group_keys, "value").agg(expr("count(*) AS n")), "daily"
    )
    totals = (
        daily_counts.groupBy(*group_keys)
        .agg(expr("sum(n) AS events"))
        .join(baseline_totals, "field", "left")
    )

    # Share increases and decreases cancel out, so the increases sum to half the total absolute difference.
    share_increase = "greatest(n / events - coalesce(actions, 0) / all_actions, 0)"
    return (
        join_lookup(
            daily_counts.join(baseline, ["field", "value"], "left"),
            totals,
            group_keys,
            "inner",
        )
        .groupBy(*group_keys, "events")
        .agg(
            expr("count_if(actions IS NULL) AS new_values"),
            expr("sum(if(actions IS NULL, n, 0)) AS new_events"),
            expr("coalesce(max(known), 0) - count(actions) AS missing_values"),
            expr(
                f"if(max(known) > 0, least(sum({share_increase}), 1), NULL) AS distance"
            ),
        )
    )
