"""Personalised video recommendations.

The model is matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008), fitted on
every user's full history. Recent views get more weight, because users take one course at a time.
"""

import math
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from memberflow.functions.time import DAY_SECONDS, DEFAULT_ZONE, day_start_epoch_seconds
from memberflow.operators.archive import IS_USER, IS_VIEW, filter_valid_times
from memberflow.operators.inner_products import top_k_inner_products
from memberflow.operators.joins import join_lookup
from memberflow.operators.ordering import (
    BLOCK,
    split_skewed_keys,
    with_running_aggregates,
)
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

# Extra confidence of a new view over no view (the ALS alpha), and the age at which it is halved.
_CONFIDENCE = 10
_HALF_WEIGHT_SECONDS = 7 * DAY_SECONDS

_VIEWS_PER_BLOCK = 1_000_000


def _index_users(interactions: DataFrame) -> DataFrame:
    """Assign a dense integer index to each uid."""
    users = interactions.select("uid").distinct()
    hashed = users.selectExpr(
        "*",
        "shiftrightunsigned(xxhash64(uid), 1) AS lot",
        f"shiftright(lot, 49) AS {BLOCK}",
    )
    return with_running_aggregates(hashed, [], "lot", user_no=(F.sum, lit(1))).select(
        "uid", "user_no"
    )


def _rank_videos_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank videos by viewer count, as `chart_place`. The long tail of ties is split into blocks to avoid skew."""
    viewer_counts = split_skewed_keys(
        interactions.groupBy("video_id").agg(expr("count(*) AS viewers")),
        "viewers",
        ["video_id"],
    )
    blocked = viewer_counts.withColumn(
        BLOCK, expr(f"coalesce({BLOCK}, 0) - shiftleft(viewers, 20)")
    )
    return with_running_aggregates(
        blocked, [], "video_id", chart_place=(F.sum, lit(1))
    ).select("video_id", "chart_place")


def _recommend_top_videos(ratings: DataFrame, count: int, factors: int) -> DataFrame:
    """Return each user's top `count` unrated videos as (user_no, chart_place, place)."""
    num_blocks = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(ratings.count() / _VIEWS_PER_BLOCK),
    )
    als = ALS(
        userCol="user_no",
        itemCol="chart_place",
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        rank=factors,
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).setMaxIter(8).fit(ratings)

    user_factors = model.userFactors.toDF("seeker", "features")
    item_factors = model.itemFactors.toDF("item", "features")
    rated_pairs = ratings.selectExpr(
        "int(user_no) AS seeker", "int(chart_place) AS item"
    )
    return top_k_inner_products(user_factors, item_factors, rated_pairs, count).toDF(
        "user_no", "chart_place", "place"
    )


def video_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 4, 15),
    count: int = 10,
    factors: int = 12,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Recommend `count` unwatched videos per user, ranked best first, based on views before the cutoff day.

    The top-k search is exact over the full catalogue. A video is pruned only if it cannot be in the top k.
    """
    cutoff_seconds = day_start_epoch_seconds(cutoff, zone)
    views = filter_valid_times(read_table(spark, data_dir, "user_actions")).filter(
        f"{IS_VIEW} AND {IS_USER} AND event_time < {cutoff_seconds}"
    )
    rating = expr(
        f"1 / (1 + ({cutoff_seconds} - max(event_time)) / {_HALF_WEIGHT_SECONDS}) AS rating"
    )
    interactions = materialize(views.groupBy("uid", "video_id").agg(rating), "seen")
    if interactions.isEmpty():
        return interactions.selectExpr("uid", "1 AS place", "video_id")

    user_index = materialize(_index_users(interactions), "users")
    video_ranks = materialize(_rank_videos_by_popularity(interactions), "chart")
    indexed = join_lookup(
        join_lookup(interactions, user_index, ["uid"], "inner"),
        video_ranks,
        ["video_id"],
        "inner",
    )
    ratings = materialize(indexed.select("user_no", "chart_place", "rating"), "ratings")

    top_videos = _recommend_top_videos(ratings, count, factors)
    recommendations = top_videos.join(user_index, "user_no").selectExpr(
        "uid", "place", "CAST(chart_place AS bigint)"
    )
    return join_lookup(
        materialize(recommendations, "chosen"), video_ranks, ["chart_place"], "inner"
    ).drop("chart_place")
