"""Test consumer lag for multiple consumers against per-consumer message counts."""

import random

import pytest

from memberflow.operators import offsets
from memberflow.plans.offsets import consumer_lag
from tests.support import (
    MIDNIGHT,
    NO_BROADCAST_CONF,
    assert_matches_sql_definition,
    changed_settings,
    make_log_line,
    make_message,
)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_aggregated_log_size_is_bounded_by_offset_buckets_plus_consumers(
    spark, make_tables, monkeypatch, settings
):
    materialized_dfs = []
    original_materialize = offsets.materialize

    def spy_materialize(df, label):
        materialized_dfs.append(original_materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(offsets, "materialize", spy_materialize)

    # Eight offset buckets with gaps. Committed offsets fall before, within and after the buckets,
    # on bucket boundaries, and at equal or adjacent positions.
    message_offsets = sorted(random.Random(1).sample(range(10, 2040), 1500))
    committed_offsets = [
        0,
        10,
        11,
        12,
        255,
        256,
        257,
        600,
        600,
        900,
        1100,
        1300,
        1600,
        message_offsets[-1],
        message_offsets[-1] + 1,
        5000,
    ]
    data_dir = make_tables(
        behavior_log=[
            make_message(make_log_line(), offset, MIDNIGHT + offset // 3)
            for offset in message_offsets
        ],
        offset_ledger=[
            {
                "consumer": f"reader{index}",
                "topic": "app_log",
                "partition_id": 0,
                "next_offset": next_offset,
            }
            for index, next_offset in enumerate(committed_offsets)
        ],
    )
    with changed_settings(spark, settings):
        assert assert_matches_sql_definition(
            consumer_lag(spark, data_dir), consumer_lag, data_dir
        ) == len(committed_offsets)
    (buckets_df,) = materialized_dfs
    assert buckets_df.count() <= 8 + len(set(committed_offsets))
