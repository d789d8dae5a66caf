"""Tests that jobs sharing a single read of the log produce the same tables as when run separately."""

import shutil
from dataclasses import replace

import pytest
from memberflow.schemas import LEDGER_SCHEMA
from memberflow.sources.ledger import Subscription, select_for_subscriptions
from memberflow.sources.streams import FileLog
from memberflow.sources.tables import read_table
from memberflow.streaming.live import take_over_service
from tests.support import (
    MIDNIGHT,
    assert_matches_sql_definition,
    make_df,
    make_log_line,
    make_message,
    get_executed_plan,
    collect_sorted,
)


def mixed_log() -> list[dict]:
    # The malformed lines are made up for the test.
    malformed_lines = [
        None,
        "",
        "junk",
        make_log_line(phone="123"),
        make_log_line(event_time="never"),
    ]
    visit = make_log_line(event_key="enterOrderPage")
    view = make_log_line(event_key="startVideo")
    payloads = [
        view,
        visit,
        make_log_line(),
        view,
        visit,
        visit,
        visit,
        *malformed_lines,
        make_log_line(),
        make_log_line(uid=""),
        view,
    ]
    return [
        make_message(payload, offset, MIDNIGHT + offset / 4, partition, topic)
        for topic, partition in [
            ("app_log", 0),
            ("app_log", 1),
            ("web_log", 0),
            ("old_log", 0),
        ]
        for offset, payload in enumerate(payloads)
    ]


def ledger(*extra_rows: tuple) -> list[dict]:
    rows = [
        ("orders", "app_log", 0, 3),
        ("orders", "old_log", 0, 11),
        ("activity", "app_log", 0, 1),
        ("activity", "web_log", 0, 99),
        ("alerts", "app_log", 0, 4),
        ("alerts", "app_log", 1, 5),
    ]
    return [dict(zip(LEDGER_SCHEMA, row)) for row in (*rows, *extra_rows)]


def test_takeover_opens_one_stream_for_counters_and_one_for_alerts(
    spark, make_tables, monkeypatch
):
    opened_sources = []
    original_stream = FileLog.stream

    def spy_stream(source, *args):
        opened_sources.append(source)
        return original_stream(source, *args)

    monkeypatch.setattr(FileLog, "stream", spy_stream)
    data_dir = make_tables(behavior_log=mixed_log(), offset_ledger=ledger())
    assert (
        assert_matches_sql_definition(
            take_over_service(spark, data_dir), take_over_service, data_dir
        )
        > 0
    )
    assert len(opened_sources) == 2


def test_offset_pushdown_skips_messages_consumed_by_all_subscriptions(
    spark, make_tables, setting
):
    def make_subscription(*offsets):
        return Subscription(
            make_df(
                spark,
                [
                    ("c", "app_log", *partition_offset)
                    for partition_offset in enumerate(offsets)
                ],
                **LEDGER_SCHEMA
            )
        )

    setting("spark.sql.maxMetadataStringLength", "1000")
    log_df = read_table(spark, make_tables(behavior_log=mixed_log()), "behavior_log")
    selected_df = select_for_subscriptions(
        log_df, {"early": make_subscription(13, 14), "late": make_subscription(14, 15)}
    )
    assert "GreaterThanOrEqual(msg_offset,13)" in get_executed_plan(selected_df)
    flagged_rows = collect_sorted(
        selected_df.select("partition_id", "msg_offset", "early", "late")
    )
    assert flagged_rows == [(0, 13, 1, 0), (0, 14, 1, 1), (1, 14, 1, 0)]
