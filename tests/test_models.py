"""Tests for ML jobs: accuracy on held-out weeks, future data leakage, and degenerate training data."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrameWriter

from memberflow.definitions import with_shared_ctes
from memberflow.functions.time import day_start_epoch_seconds
from memberflow.models.anomalies import abnormal_account_scores
from memberflow.models.forecast import (
    regional_order_forecast,
    estimate_weekday_baseline,
)
from memberflow.models.propensity import purchase_propensity
from memberflow.models.recommendations import video_recommendations
from memberflow.models.segments import SHARES, user_segments
from tests.support import (
    DAY,
    MIDNIGHT,
    make_archive_rows,
    make_log_line,
    make_messages,
    get_executed_plan,
    collect_sorted,
    run_sql,
    sql_rows,
)
from tests.test_inner_products import brute_force_top_k

CUTOFF = day_start_epoch_seconds(date(2024, 4, 15))
IN_NEXT_FORTNIGHT = f"event_time >= {CUTOFF} AND event_time < {CUTOFF + 14 * DAY}"


def _area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _within_cluster_sum_of_squares(points: np.ndarray, segments: np.ndarray) -> float:
    return sum(
        points[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in set(segments)
    )


def test_propensity_auc_beats_page_visit_baseline(spark, large_sample_dir):
    query = f"""SELECT uid, count(*) FILTER (event_key = 'enterOrderPage' AND event_time < {CUTOFF}),
                        count(*) FILTER (event_key = 'completeOrder' AND {IN_NEXT_FORTNIGHT}) > 0
                    FROM actions WHERE uid != '' GROUP BY uid HAVING min(event_time) < {CUTOFF}"""
    *expected, labels = zip(*sql_rows(large_sample_dir, with_shared_ctes(query)))
    uids, visits, scores = zip(
        *collect_sorted(purchase_propensity(spark, large_sample_dir))
    )
    assert [uids, visits] == expected
    assert _area_under_curve(scores, labels) > _area_under_curve(visits, labels) + 0.03
    assert np.mean(labels) / 2 < np.mean(scores) < np.mean(labels) * 2


@pytest.mark.parametrize("days_ago", [1, 30], ids=["no examples", "no payers"])
def test_propensity_is_valid_probability_with_degenerate_training_data(
    spark, make_tables, days_ago
):
    history = make_archive_rows(
        {"event_key": "openApp", "event_time": CUTOFF - days_ago * DAY}
    )
    [(_, _, score)] = collect_sorted(
        purchase_propensity(spark, make_tables(user_actions=history))
    )
    assert 0 <= score <= 1


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    query = "SELECT province, dt, count(*) FROM actions WHERE event_key = 'completeOrder' GROUP BY ALL"
    order_counts = Counter(
        {row[:2]: row[2] for row in sql_rows(large_sample_dir, with_shared_ctes(query))}
    )
    rows = collect_sorted(regional_order_forecast(spark, large_sample_dir))

    provinces = {
        province
        for province, day in order_counts
        if date(2024, 3, 4) <= day <= date(2024, 4, 21)
    }
    assert [row[:3] for row in rows] == [
        (province, date(2024, 4, day), order_counts[province, date(2024, 4, day - 7)])
        for province, day in product(sorted(provinces), range(22, 29))
    ]
    naive_error, forecast_error = (
        sum(abs(row[column] - order_counts[row[:2]]) for row in rows)
        for column in (2, 3)
    )
    assert forecast_error < 0.9 * naive_error


def test_weekday_baseline_is_robust_to_spikes_but_retains_sparse_volume():
    history = np.full((7, 7), 100.0)
    history[3, 2] = 900
    assert estimate_weekday_baseline(history) == pytest.approx([100] * 7)
    assert estimate_weekday_baseline(history - 100).sum() > 800 / 7 / 2


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted(user_segments(spark, data_dir))
    share_exprs = ", ".join(
        f"count(*) FILTER (event_key = '{key}') / count(*)" for key in SHARES.values()
    )
    query = f"SELECT uid, {share_exprs} FROM actions WHERE uid != '' GROUP BY uid"
    assert [row[:5] for row in rows] == sql_rows(data_dir, with_shared_ctes(query))

    points = np.array([row[1:5] for row in rows])
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(100):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(25):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    points[assignments == segment].mean(axis=0)
                    for segment in set(assignments)
                ]
            )
        costs.append(_within_cluster_sum_of_squares(points, assignments))
    segments = np.array([row[5] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    assert _within_cluster_sum_of_squares(points, segments) <= 1.03 * min(costs)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_segmentation_groups_identical_users_and_separates_near_duplicates(
    spark, make_tables, distinct
):
    events_by_uid = {
        f"{prefix}{n}": ["watchVideo"] + ["openApp"] * (100 + n)
        for prefix in "ab"
        for n in range(distinct)
    }
    history = make_archive_rows(
        *(
            {"uid": uid, "event_key": key}
            for uid, keys in events_by_uid.items()
            for key in keys
        )
    )
    segment_by_uid = {
        row[0]: row[5]
        for row in collect_sorted(
            user_segments(spark, make_tables(user_actions=history))
        )
    }
    assert all(
        segment_by_uid[f"a{n}"] == segment_by_uid[f"b{n}"] for n in range(distinct)
    )
    assert len(set(segment_by_uid.values())) == distinct


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_recommendations_are_complete_unseen_and_no_worse_than_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)

    def get_watched_videos(condition):
        query = f"""SELECT uid, list(DISTINCT video_id) FROM actions
                        WHERE uid != '' AND event_key = 'watchVideo' AND video_id IS NOT NULL AND {condition}
                        GROUP BY uid"""
        return {
            uid: set(videos)
            for uid, videos in sql_rows(data_dir, with_shared_ctes(query))
        }

    seen = get_watched_videos(f"event_time < {CUTOFF}")
    holdout = get_watched_videos(IN_NEXT_FORTNIGHT)
    recommendations = defaultdict(list)
    viewer_counts = Counter(video for videos in seen.values() for video in videos)
    popular_videos = sorted(
        viewer_counts, key=lambda video: (-viewer_counts[video], video)
    )
    baseline = {
        uid: [video for video in popular_videos if video not in seen[uid]][:10]
        for uid in seen
    }

    for uid, rank, video in collect_sorted(video_recommendations(spark, data_dir)):
        assert (
            video in viewer_counts
            and video not in seen[uid]
            and video not in recommendations[uid]
        )
        recommendations[uid].append(video)
        assert rank == len(recommendations[uid])
    assert all(len(recommendations[uid]) == len(baseline[uid]) for uid in seen)

    def count_hits(videos_by_uid):
        return sum(
            not videos.isdisjoint(videos_by_uid.get(uid, ()))
            for uid, videos in holdout.items()
        )

    assert (
        count_hits(recommendations)
        >= (1.5 if len(viewer_counts) > 10 else 1) * count_hits(baseline)
        > 0
    )


def test_recommendations_learn_course_affinity_when_all_users_share_a_video(
    spark, make_tables
):
    # Each user watches video 0, then three of the 20 videos in one of ten courses; a fourth is held out.
    rng = random.Random(3)
    lessons_by_uid = {
        f"u{user}": rng.sample(range(1 + user % 10, 201, 10), 4) for user in range(1000)
    }
    views = [
        {
            "uid": uid,
            "event_key": "watchVideo",
            "video_id": video,
            "event_time": CUTOFF - DAY + step,
        }
        for uid, lessons in lessons_by_uid.items()
        for step, video in enumerate([0, *lessons[:3]])
    ]
    recommendations = collect_sorted(
        video_recommendations(
            spark, make_tables(user_actions=make_archive_rows(*views))
        )
    )
    popular_videos = [
        video for video, _ in Counter(view["video_id"] for view in views).most_common()
    ]
    baseline_hits = sum(
        lessons[3]
        in [video for video in popular_videos[1:] if video not in lessons[:3]][:10]
        for lessons in lessons_by_uid.values()
    )
    assert (
        sum(video == lessons_by_uid[uid][3] for uid, _, video in recommendations)
        > 5 * baseline_hits
        > 0
    )


def test_recommendations_match_als_top_k_without_cross_join(
    spark, make_tables, monkeypatch
):
    original_fit = ALS.fit
    original_write = DataFrameWriter.parquet
    captured = {}
    plans = []

    def spy_fit(estimator, ratings_df):
        captured.update(ratings=ratings_df, model=original_fit(estimator, ratings_df))
        return captured["model"]

    def spy_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(ALS, "fit", spy_fit)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    rng = random.Random(4)
    seen = sorted(
        {
            (f"u{user}", int(400 ** rng.random()))
            for user in range(200)
            for _ in range(8)
        }
    )
    base_view = {"event_key": "watchVideo", "event_time": CUTOFF - DAY}
    views = [{**base_view, "uid": uid, "video_id": video} for uid, video in seen]
    recommendations = collect_sorted(
        video_recommendations(
            spark, make_tables(user_actions=make_archive_rows(*views))
        )
    )
    assert plans and not [
        plan for plan in plans if "CartesianProduct" in plan or "Cross" in plan
    ]

    user_factors = dict(collect_sorted(captured["model"].userFactors))
    item_factors = dict(collect_sorted(captured["model"].itemFactors))
    expected_top_k = brute_force_top_k(
        user_factors,
        item_factors,
        {row[:2] for row in collect_sorted(captured["ratings"])},
        10,
    )
    viewer_counts = Counter(video for _, video in seen)
    popular_videos = sorted(
        viewer_counts, key=lambda video: (-viewer_counts[video], video)
    )
    assert Counter(row[1:] for row in recommendations) == Counter(
        (rank, popular_videos[item - 1]) for _, item, rank in expected_top_k
    )


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (purchase_propensity, CUTOFF),
        (video_recommendations, CUTOFF),
        (regional_order_forecast, CUTOFF + 7 * DAY),
    ],
)
def test_no_future_data_leakage(spark, sample_dir, make_tables, job, cutoff):
    pre_cutoff_dir = make_tables(
        user_actions=run_sql(
            sample_dir, f"FROM user_actions WHERE event_time < {cutoff}"
        ).to_pylist(),
        ip_ranges=run_sql(sample_dir, "FROM ip_ranges").to_pylist(),
    )
    assert collect_sorted(job(spark, pre_cutoff_dir)) == collect_sorted(
        job(spark, sample_dir)
    )


def test_flags_injected_anomalies_with_expected_main_signal(spark, make_tables):
    def make_normal_events(uid, num_events):
        return [
            {"uid": uid, "event_time": MIDNIGHT + 60 * n, "ip": f"10.0.0.{n // 15}"}
            for n in range(num_events)
        ]

    history = [
        row for i in range(200) for row in make_normal_events(f"user{i}", 3 + i % 40)
    ]
    history += (
        make_normal_events("diligent", 90)
        + make_normal_events("burster", 10)
        + make_normal_events("resender", 10) * 12
    )
    history += [
        {**row, "ip": f"10.0.9.{n}"}
        for n, row in enumerate(make_normal_events("roamer", 20))
    ]
    history += [
        {**row, "os": f"os{n}"} for n, row in enumerate(make_normal_events("farm", 20))
    ]
    history += [
        {"uid": None},
        {"uid": ""},
        {"uid": "sparse", "ip": None, "os": None, "event_key": None},
    ]
    messages = make_messages(
        *(
            make_log_line(
                uid="burster", event_key="enterOrderPage", event_time=MIDNIGHT + n
            )
            for n in range(15)
        )
    )

    scores_df = abnormal_account_scores(
        spark,
        make_tables(user_actions=make_archive_rows(*history), behavior_log=messages),
    )
    assert scores_df.where("score >= 0").count() == 206
    assert dict(
        collect_sorted(scores_df.where("is_abnormal").select("uid", "main_signal"))
    ) == {
        "burster": "page_burst",
        "resender": "resends",
        "roamer": "addresses",
        "farm": "devices",
    }
