"""Unsupervised anomaly detection for accounts.

Active accounts naturally have more IP addresses and resends, so each signal is regressed on
account activity on a log-log scale, and only positive residuals contribute to the score.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from memberflow.operators.archive import IS_PAGE_VISIT, IS_USER, deduplicate_actions
from memberflow.operators.cleansing import clean_events
from memberflow.operators.geo import RegionIndex
from memberflow.schemas import PAGE_VISIT_EVENT
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

SIGNALS = ["page_burst", "resends", "addresses", "regions", "devices"]

_BURST_SECONDS = 20

# Lower bound on the residual standard deviation, so that a near-constant signal does not
# give an extreme score to a small deviation such as a second device.
_MIN_SPREAD = 0.25


def _compute_account_signals(
    log: DataFrame, archive: DataFrame, regions: RegionIndex
) -> DataFrame:
    """Return one row per user with the `SIGNALS` and the count of distinct `events` in the log and archive."""
    columns = ["uid", "event_time", "event_key", "ip", "os"]

    def union_events(archived: DataFrame, live: DataFrame) -> DataFrame:
        return (
            deduplicate_actions(archived, *columns)
            .drop("action_id")
            .unionByName(live.select(*columns))
            .filter(IS_USER)
        )

    ip_device_counts = (
        union_events(archive, clean_events(log))
        .groupBy("uid", "ip", expr("lower(trim(os)) AS device"))
        .agg(
            expr("count(*) AS sent"),
            expr("count(DISTINCT event_time, coalesce(event_key, '')) AS events"),
        )
    )
    user_stats = (
        regions.resolve(ip_device_counts)
        .groupBy("uid")
        .agg(
            expr("sum(events) AS events"),
            expr("sum(sent - events) AS resends"),
            expr("count(DISTINCT ip_num) AS addresses"),
            expr("count(DISTINCT region) AS regions"),
            expr("count(DISTINCT device) AS devices"),
        )
    )
    bursts = (
        union_events(archive.filter(IS_PAGE_VISIT), clean_events(log, PAGE_VISIT_EVENT))
        .groupBy("uid", expr(f"event_time DIV {_BURST_SECONDS}"))
        .agg(expr("count(*) AS visits"))
        .groupBy("uid")
        .agg(expr("max(visits) AS page_burst"))
    )
    return (
        user_stats.join(bursts, "uid", "left")
        .fillna(0)
        .select("uid", "events", *SIGNALS)
    )


def _score_accounts(accounts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Fit a regression per signal on the `baseline` accounts, and score all accounts by their residuals."""
    stats = baseline.selectExpr(
        *(
            f"""struct(coalesce(regr_slope(log1p({name}), ln(events)), 0) AS slope,
                       coalesce(avg(log1p({name})), 0) AS mean,
                       coalesce(var_pop(log1p({name})), 0) AS variance) AS {name}"""
            for name in SIGNALS
        ),
        "coalesce(avg(ln(events)), 0) AS activity_mean",
        "coalesce(var_pop(ln(events)), 0) AS activity_variance",
    ).first()

    def build_residual_expr(name: str) -> str:
        slope, mean, variance = stats[name]
        residual_std = math.sqrt(
            max(variance - slope**2 * stats.activity_variance, _MIN_SPREAD**2)
        )
        expected = f"{mean}D + {slope}D * (ln(events) - {stats.activity_mean}D)"
        return f"struct(greatest((log1p({name}) - ({expected})) / {residual_std}D, 0) AS size, '{name}' AS name)"

    return accounts.selectExpr(
        "*", f"array({', '.join(map(build_residual_expr, SIGNALS))}) AS excesses"
    ).selectExpr(
        "* EXCEPT (excesses)",
        "sqrt(aggregate(excesses, 0D, (total, excess) -> total + excess.size * excess.size)) AS score",
        "if(array_max(excesses).size > 0, array_max(excesses).name, NULL) AS main_signal",
    )


def abnormal_account_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Compute an anomaly score per account from page bursts, resends, IP addresses, regions and devices.

    The score is in standard deviations, and `main_signal` names the largest contributor. The model
    is refitted without the accounts flagged by the first fit, so that abusive accounts do not
    inflate the baseline.
    """
    log, archive = (
        read_table(spark, data_dir, name) for name in ("behavior_log", "user_actions")
    )
    accounts = materialize(
        _compute_account_signals(log, archive, load_region_index(spark, data_dir)),
        "accounts",
    )
    is_abnormal = col("score") >= threshold
    inliers = _score_accounts(accounts, accounts).filter(~is_abnormal)
    return _score_accounts(accounts, inliers).withColumn("is_abnormal", is_abnormal)
