"""Tests for operator correctness and load distribution on skewed data, where one hot key has a third of the rows."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, length, lit, spark_partition_id

from memberflow.operators.archive import count_actions
from memberflow.operators.cooldown import apply_cooldown
from memberflow.operators.joins import fits_broadcast, join_lookup, with_group_totals
from memberflow.operators.ordering import (
    collapse_runs,
    split_skewed_keys,
    with_previous,
    with_running_aggregates,
)
from memberflow.operators.spans import find_consecutive_runs, with_followed_flag
from tests.support import changed_settings, make_df, collect_sorted

SORT_COLUMNS = ["time", "id"]


@pytest.fixture(params=[1, 1000], ids=["all at once", "over time"])
def events(request):
    """Return sorted (key, time, id, value) rows."""
    rng = random.Random(5)
    keys = ("hot" if i % 3 == 0 else f"user{rng.randrange(300)}" for i in range(6000))
    return sorted(
        (key, rng.randrange(request.param), i, rng.choice("aaaab"))
        for i, key in enumerate(keys)
    )


@pytest.fixture
def blocks(spark, events):
    return split_skewed_keys(
        make_df(
            spark, events, key="string", time="bigint", id="bigint", value="string"
        ),
        "key",
        SORT_COLUMNS,
    )


def _group_by_key(events):
    return ((key, list(rows)) for key, rows in groupby(events, key=lambda row: row[0]))


def test_splits_only_hot_key_and_bounds_block_size(blocks, events):
    block_sizes = blocks.groupBy("key", "block").count().collect()
    assert {row.key for row in block_sizes if row.block is not None} == {"hot"}
    assert max(row["count"] for row in block_sizes) < len(events) / 16


def test_high_shuffle_partition_count_yields_thousands_of_ordered_blocks(spark):
    df = spark.range(400_000).selectExpr("'hot' AS key", "id DIV 1000 AS time", "id")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1024"}):
        blocks_df = split_skewed_keys(df, "key", SORT_COLUMNS)
    id_ranges = collect_sorted(blocks_df.groupBy("block").agg(F.min("id"), F.max("id")))
    assert len(id_ranges) > 8000
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(id_ranges)
    )


def test_finds_previous_rows_across_blocks(blocks, events):
    expected = [
        (row[2], *(rows[index - lag][2] if index >= lag else None for lag in (1, 3)))
        for _, rows in _group_by_key(events)
        for index, row in enumerate(rows)
    ]
    result_df = with_previous(blocks, ["key"], SORT_COLUMNS, ["id"], depth=3)
    assert collect_sorted(
        result_df.selectExpr("id", "previous.id AS one", "previous3.id AS three")
    ) == sorted(expected)


def test_finds_previous_rows_across_blocks_smaller_than_lag_depth(spark):
    df = spark.range(12).selectExpr("id", "CAST(log2(id + 1) AS int) AS block")
    result_df = with_previous(df, [], ["id"], ["id"], depth=3).selectExpr(
        "id", "previous3.id AS three"
    )
    assert collect_sorted(result_df) == [
        (i, i - 3 if i >= 3 else None) for i in range(12)
    ]


def test_runs_continue_across_blocks(blocks, events):
    expected = []
    for key, rows in _group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[3])]
        for run_no, run in enumerate(runs, 1):
            next_start = runs[run_no][0][1] if run_no < len(runs) else None
            expected.append((key, run_no, run[0][3], run[0][1], next_start, len(run)))
    assert (
        collect_sorted(collapse_runs(blocks, "key", SORT_COLUMNS, ["value"]))
        == expected
    )


def test_single_run_can_span_many_blocks(blocks, events):
    runs_df = collapse_runs(
        blocks.withColumn("value", length("value")), "key", SORT_COLUMNS, ["value"]
    )
    assert collect_sorted(runs_df.select("key", "run_no", "run_rows")) == [
        (key, 1, len(rows)) for key, rows in _group_by_key(events)
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_accumulate_across_blocks(spark, backwards):
    values = [(i * 37) % 11 - 5 for i in range(200)]
    df = make_df(
        spark, list(enumerate(values)), at="bigint", value="bigint"
    ).selectExpr("*", "at DIV 7 AS block")
    result_df = with_running_aggregates(
        df, [], "at", backwards=backwards, total=(F.sum, "value"), low=(F.min, "value")
    )
    step = -1 if backwards else 1
    expected = zip(
        range(200)[::step], accumulate(values[::step]), accumulate(values[::step], min)
    )
    assert collect_sorted(result_df.select("at", "total", "low")) == sorted(expected)


def test_broadcast_threshold_is_measured_in_bytes(spark, setting):
    setting("spark.memberflow.broadcastBytes", "10000")
    assert fits_broadcast(spark.range(100).selectExpr("CAST(id AS string) AS name"))
    assert not fits_broadcast(spark.range(100).selectExpr("repeat('x', 200) AS name"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_shuffle_lookup_join_distributes_identical_rows_across_partitions(
    spark, no_broadcasts, setting, how
):
    setting("spark.sql.adaptive.enabled", "false")
    hot_key = "1" if how == "left_anti" else "0"
    df = spark.range(0, 9000, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(expr(f"key = {hot_key}")).alias("hot_rows")
    )
    assert max(row.hot_rows for row in partition_counts_df.collect()) < 1000


def test_count_actions_deduplicates_ids_across_full_bigint_range(spark):
    action_ids = [*range(-70, 70), -(2**63), 2**63 - 1, 2**32, *[63] * 500]
    df = make_df(
        spark,
        [(action_id, action_id % 2) for action_id in action_ids],
        action_id="bigint",
        parity="int",
    )
    assert collect_sorted(count_actions(df, "parity")) == [(0, 72), (1, 71)]


def test_adds_group_totals_to_every_row(spark):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result_df = with_group_totals(
        df, "key", "id", size=(F.sum, lit(1)), top=(F.max, "id")
    )
    expected = [(i, 1, i) if i % 3 else (i, 300, 897) for i in range(900)]
    assert collect_sorted(result_df.select("id", "size", "top")) == expected


def test_merges_consecutive_positions_across_blocks(spark):
    rng = random.Random(2)
    positions = [
        position
        for position in range(-40, 400)
        if 100 < position < 160 or rng.random() < 0.7
    ]
    runs = [
        list(run)
        for is_present, run in groupby(range(-40, 400), key=positions.__contains__)
        if is_present
    ]
    points_df = make_df(
        spark,
        [("k", position, 1) for position in positions],
        key="string",
        at="bigint",
        size="bigint",
    )
    result_df = find_consecutive_runs(points_df, "key", "at", ["size"], block_size=8)
    assert collect_sorted(result_df) == [
        ("k", run[0], run[-1], len(run)) for run in runs
    ]


@pytest.mark.parametrize("horizon", [0, 1, 10])
def test_lookahead_window_bounds_are_inclusive(spark, horizon):
    order_times = [-15, 0, 1, 29, 30, 55, 80]
    df = spark.range(-30, 90).selectExpr("'k' AS key", "id AS at")
    orders_df = make_df(
        spark,
        [("k", time) for time in order_times] + [("other", 42)],
        key="string",
        at="bigint",
    )
    expected = [
        (
            "k",
            event_time,
            any(0 <= time - event_time <= horizon for time in order_times),
        )
        for event_time in range(-30, 90)
    ]
    assert (
        collect_sorted(with_followed_flag(df, orders_df, "key", "at", horizon))
        == expected
    )


def test_cooldown_matches_sequential_reference(spark):
    rng = random.Random(4)
    alert_rates = {"always": 1.0, "often": 0.5, "seldom": 0.002, "paused": 0.1}
    alerts = [
        (uid, slot)
        for uid, rate in alert_rates.items()
        for slot in range(9000)
        if rng.random() < rate
    ]
    state, expected = {"paused": (300, 6)}, []
    for uid, slot in alerts:
        last_slot, notification_count = state.get(uid, (-720, 0))
        if slot - last_slot >= 720:
            state[uid] = slot, notification_count + 1
            expected.append((uid, slot, notification_count + 1))

    cooldown_state_df = make_df(
        spark, [("paused", 300, 6)], uid="string", last_slot="bigint", notices="bigint"
    )
    notifications_df = apply_cooldown(
        make_df(spark, alerts, uid="string", slot="bigint"), cooldown_state_df, 720
    )
    assert collect_sorted(notifications_df) == sorted(expected)
