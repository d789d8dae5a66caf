"""Behavioural user segmentation with k-means.

A single k-means run often converges to a poor local optimum, and each restart on the full data
takes many passes. Users are therefore aggregated into a coarse grid of bounded size. The best of
many restarts on that grid gives the initial centres, which Spark then refines on the full data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr

from memberflow.operators.archive import IS_USER, deduplicate_actions
from memberflow.schemas import (
    BROWSE_EVENT,
    PAGE_VISIT_EVENT,
    QUIZ_EVENT,
    VIDEO_VIEW_EVENT,
)
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize

SHARES = {
    "watch_share": VIDEO_VIEW_EVENT,
    "quiz_share": QUIZ_EVENT,
    "browse_share": BROWSE_EVENT,
    "checkout_share": PAGE_VISIT_EVENT,
}

# The four shares sum to at most 1, so a grid at this resolution has at most 20,475 non-empty cells.
_GRID_STEPS = 24
_RESTARTS = 32
_MIN_IMPROVEMENT = 0.001


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once on the grid with k-means++ initialisation, and return the cost and centres."""
    rng = np.random.default_rng(seed)

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = cells[:0], weights
    while len(centres) < count and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * compute_squared_distances(centres).min(axis=1)

    prev_cost = np.inf
    while True:
        distances = compute_squared_distances(centres)
        cost = weights @ distances.min(axis=1)
        labels = distances.argmin(axis=1)
        if cost >= prev_cost * (1 - _MIN_IMPROVEMENT):
            return cost, centres
        for segment in np.unique(labels):
            centres[segment] = np.average(
                cells, axis=0, weights=weights * (labels == segment)
            )
        prev_cost = cost


def _choose_initial_centres(points: DataFrame, count: int) -> list[list[float]]:
    grid = points.groupBy(
        *(expr(f"floor({name} * {_GRID_STEPS})") for name in SHARES)
    ).agg(expr("count(*) AS users"), array(*map(avg, SHARES)).alias("mean"))
    rows = sorted(grid.collect())
    if not rows:
        return [[0.0] * len(SHARES)]
    cells = np.array([row.mean for row in rows])
    weights = np.array([row.users for row in rows], float)
    runs = (
        _run_weighted_kmeans(cells, weights, count, seed) for seed in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1].tolist()


def _assign_nearest_centre(
    points: DataFrame, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centre's index as `segment`, and the squared `distance` to it."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(SHARES, centre)
        )
        for centre in centres
    )
    return points.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS segment",
        "array_min(distances) AS distance",
    )


def cluster(points: DataFrame, count: int) -> DataFrame:
    """Cluster rows on the `SHARES` columns and add `segment`. No segment is empty, given enough distinct points."""
    centres = _choose_initial_centres(points, count)
    prev_cost = np.inf
    while True:
        assigned = _assign_nearest_centre(points, centres)
        summary = assigned.groupBy("segment").agg(
            array(*map(avg, SHARES)).alias("mean"),
            expr("sum(distance) AS cost"),
            F.max(array("distance", *SHARES)).alias("farthest"),
            expr(" OR ".join(f"min({name}) < max({name})" for name in SHARES)).alias(
                "is_mixed"
            ),
        )
        segments = sorted(summary.collect())
        centres = [row.mean for row in segments]
        cost = sum(row.cost for row in segments)
        farthest_points = [row.farthest for row in segments if row.is_mixed]
        if len(segments) < count and farthest_points:
            centres.append(max(farthest_points)[1:])
        elif not segments or cost >= prev_cost * (1 - _MIN_IMPROVEMENT):
            return assigned.drop("distance")
        prev_cost = cost


def user_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Cluster users into segments by their shares of video, quiz, browsing and checkout activity."""
    activity = deduplicate_actions(
        read_table(spark, data_dir, "user_actions").filter(IS_USER), "uid", "event_key"
    )
    points = activity.groupBy("uid").agg(
        *(
            expr(f"count_if(event_key = '{key}') / count(*) AS {name}")
            for name, key in SHARES.items()
        )
    )
    return cluster(materialize(points, "user-shares"), segments)
