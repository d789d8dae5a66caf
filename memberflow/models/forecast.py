"""Forecast next week's orders per province."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, datediff, expr, get, lit

from memberflow.functions.time import DEFAULT_ZONE, day_start_epoch_seconds
from memberflow.operators.archive import IS_ORDER, deduplicate_actions
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

_WEEK = 7

# Lower bound on the forecast as a fraction of mean weekly volume, however volatile the history is.
_RECURRING_SHARE = 0.75


def estimate_weekday_baseline(daily_orders: np.ndarray) -> np.ndarray:
    """Estimate the expected orders per weekday from a matrix with one row per past week.

    A trimmed mean over the middle third of each weekday's counts excludes promotions and outages.
    """
    num_weeks = len(daily_orders)
    trimmed_mean = np.sort(daily_orders, axis=0)[
        num_weeks // 3 : num_weeks - num_weeks // 3
    ].mean(axis=0)
    weekly_volume = max(
        trimmed_mean.sum(), _RECURRING_SHARE * daily_orders.sum() / num_weeks
    )
    smoothed = trimmed_mean + 1
    return weekly_volume * smoothed / smoothed.sum()


def regional_order_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 4, 22),
    history_weeks: int = 7,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Forecast each province's orders for the week starting on `first_day`, alongside the prior week's actuals.

    Most provinces have too few orders to estimate their own weekly seasonality, so it is estimated
    from the pooled data and scaled by each province's share of historical orders.
    """
    history_start = first_day - timedelta(weeks=history_weeks)
    in_history = col("event_time").between(
        day_start_epoch_seconds(history_start, zone),
        day_start_epoch_seconds(first_day, zone) - 1,
    )
    orders = deduplicate_actions(
        read_table(spark, data_dir, "user_actions").filter(IS_ORDER).filter(in_history),
        "event_time",
        "ip",
    )
    counts = load_region_index(spark, data_dir).daily_counts(orders, zone)
    history = materialize(
        counts.withColumn("day_no", datediff("dt", lit(history_start))), "daily-orders"
    )

    daily_totals = np.zeros(history_weeks * _WEEK)
    for day_no, total in history.groupBy("day_no").sum("cnt").collect():
        daily_totals[day_no] = total
    weekday_factors = estimate_weekday_baseline(
        daily_totals.reshape(history_weeks, _WEEK)
    ) / max(daily_totals.sum(), 1)

    last_week = (
        expr(f"sum(if(day_no = {day_no}, cnt, 0))")
        for day_no in range(len(daily_totals))[-_WEEK:]
    )
    return (
        history.groupBy("province")
        .agg(expr("sum(cnt) AS past_orders"), array(*last_week).alias("week"))
        .selectExpr("province", "past_orders", "posexplode(week) AS (ahead, last_week)")
        .select(
            "province",
            date_add(lit(first_day), "ahead").alias("dt"),
            "last_week",
            (col("past_orders") * get(lit(weekday_factors.tolist()), "ahead")).alias(
                "forecast"
            ),
        )
    )
