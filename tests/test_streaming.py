"""Tests for streaming job guarantees: offset tracking, quarantine, bounded state and graceful shutdown."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from memberflow.errors import StateConflictError
from memberflow.plans.recovery import recover_rejects
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import LEDGER
from memberflow.sources.lookups import make_member_reader
from memberflow.streaming.aggregates import stream_running_count, stream_sliding_window
from memberflow.streaming.alerts import (
    OPEN_SLOTS,
    repeat_checkout_alerts,
    repeat_checkout_alerts_per_user,
)
from memberflow.streaming.checkouts import PENDING, stream_abandoned_checkouts
from memberflow.streaming.consumer import QUARANTINE
from memberflow.streaming.immediate import IMMEDIATE_ALERTS, ImmediateAlerts
from memberflow.streaming.replay import Run, replay
from memberflow.streaming.resends import RECENT_PAYLOADS, stream_drop_resends
from memberflow.streaming.sessions import stream_user_sessions
from memberflow.streaming.totals import (
    daily_events_by_region,
    daily_new_members_by_region,
    daily_new_members_by_region_per_day,
    daily_orders_by_region_recent,
    stream_orders_closing_days,
)
from tests.support import (
    DAY,
    MIDNIGHT,
    SOUTH_IP,
    add_rows,
    assert_matches_sql_definition,
    make_log_line,
    make_message,
    make_messages,
    collect_sorted,
)

MAY_DAY = date(2024, 5, 1)
PAGE_VISIT_LINE = make_log_line(event_key="enterOrderPage")


@pytest.fixture
def run(tmp_path):
    return Run(state=str(tmp_path / "state"), output=str(tmp_path / "tables"))


@pytest.fixture
def stored(spark, run):
    return lambda table, *columns: collect_sorted(
        ParquetStore(spark, run.output).read(table).select(*columns or "*")
    )


def _window_starts(alerts_df, uid="u1"):
    return [
        start.timestamp()
        for alert_uid, start, _, _ in collect_sorted(alerts_df)
        if alert_uid == uid
    ]


def test_repeat_checkout_alerts_fire_for_expected_windows(spark, make_tables):
    arrivals = {
        "same": [100, 101, 102],
        "spread": [100, 101, 107],
        "slow": [100, 101, 120],
        "member": [100] * 3,
    }
    visits = [
        (make_log_line(uid=uid, event_key="enterOrderPage"), ts)
        for uid, times in arrivals.items()
        for ts in times
    ]
    visits += [
        (make_log_line(uid="varied", event_key="enterOrderPage", event_time=ts), ts)
        for ts in (100, 101, 107)
    ]
    log = [
        make_message(line, 0, ts, partition)
        for partition, (line, ts) in enumerate(visits)
    ]
    data_dir = make_tables(
        behavior_log=log, vip_users=[{"uid": "member"}, {"uid": None}]
    )

    expected = {
        "same": [85, 90, 95, 100],
        "spread": [90, 95, 100],
        "slow": [],
        "member": [],
    }
    for job, expected_varied in [
        (repeat_checkout_alerts, []),
        (repeat_checkout_alerts_per_user, [90, 95, 100]),
    ]:
        alerts_df = job(spark, data_dir)
        assert {
            uid: _window_starts(alerts_df, uid) for uid in [*arrivals, "varied"]
        } == {**expected, "varied": expected_varied}


def test_offsets_and_rejects_are_committed_with_totals(spark, make_tables, run, stored):
    log = [
        *make_messages(
            make_log_line(), make_log_line(), make_log_line(phone="123"), None
        ),
        make_message(make_log_line(), 0, partition=2),
    ]
    ledger = [
        {
            "consumer": "activity",
            "topic": "app_log",
            "partition_id": partition,
            "next_offset": offset,
        }
        for partition, offset in [(0, 1), (1, 50)]
    ]
    result = daily_events_by_region(
        spark, make_tables(behavior_log=log, offset_ledger=ledger), run
    )
    assert collect_sorted(result) == [(MAY_DAY, "North", 1)]
    assert stored(QUARANTINE) == [
        ("app_log", 0, 2, "short_phone"),
        ("app_log", 0, 3, "field_count"),
    ]
    assert stored(LEDGER) == [
        ("activity", "app_log", 0, 4),
        ("activity", "app_log", 1, 50),
    ]


def test_new_consumer_reads_subscribed_topics_and_creates_ledger_rows(
    spark, make_tables, run, stored
):
    log = [
        make_message(make_log_line(uid=topic), 7, topic=topic)
        for topic in ("a", "b", "c")
    ]
    result = daily_new_members_by_region(
        spark, make_tables(behavior_log=log), run, consumer="fresh", topics="a, c"
    )
    assert collect_sorted(result) == [(MAY_DAY, "North", 2)]
    assert stored(LEDGER) == [("fresh", "a", 0, 8), ("fresh", "c", 0, 8)]


def test_recent_totals_expire_without_new_orders(spark, make_tables, run, stored):
    data_dir = make_tables(
        behavior_log=make_messages(
            make_log_line(level="x"), make_log_line(event_time="soon")
        )
    )
    assert collect_sorted(daily_orders_by_region_recent(spark, data_dir, run)) == [
        (MAY_DAY, "North", 1)
    ]
    add_rows(
        data_dir, "behavior_log", [make_message("not an order", 2, MIDNIGHT + 2 * DAY)]
    )
    assert collect_sorted(daily_orders_by_region_recent(spark, data_dir, run)) == []
    assert stored(QUARANTINE) == [("app_log", 0, 1, "bad_number")]


def test_late_arriving_earlier_order_reassigns_member_region(spark, make_tables, run):
    data_dir = make_tables(
        behavior_log=make_messages(make_log_line(event_time=MIDNIGHT + 60))
    )
    assert collect_sorted(
        daily_new_members_by_region_per_day(spark, data_dir, run)
    ) == [(MAY_DAY, "North", 1)]
    add_rows(
        data_dir,
        "behavior_log",
        [make_message(make_log_line(ip=SOUTH_IP), 1, MIDNIGHT + 6 * DAY)],
    )
    assert collect_sorted(
        daily_new_members_by_region_per_day(spark, data_dir, run)
    ) == [(MAY_DAY, "South", 1)]


def test_late_event_merges_two_stored_sessions(spark, make_tables, run):
    data_dir = make_tables(
        behavior_log=make_messages(
            *(make_log_line(event_time=ts) for ts in (1000, 4600, 9000))
        )
    )
    assert stream_user_sessions(spark, data_dir, run).count() == 3
    add_rows(
        data_dir,
        "behavior_log",
        [
            make_message(make_log_line(event_time=2800), 3),
            make_message(make_log_line(event_time=900), 4),
        ],
    )
    sessions_df = stream_user_sessions(spark, data_dir, run)
    assert collect_sorted(sessions_df) == [
        ("u1", 900, 4600, 4, 0, 4),
        ("u1", 9000, 9000, 1, 0, 1),
    ]


def test_order_matches_pending_visit_after_restart(spark, make_tables, run, stored):
    visits = [
        make_message(PAGE_VISIT_LINE, 0, 0),
        make_message(make_log_line(uid="u2", event_key="enterOrderPage"), 1, 0),
        make_message("", 2, 800),
    ]
    data_dir = make_tables(behavior_log=visits)
    assert stream_abandoned_checkouts(spark, data_dir, run).isEmpty()
    add_rows(
        data_dir,
        "behavior_log",
        [
            make_message(make_log_line(), 3, 900),
            make_message(make_log_line(uid="u2"), 4, 901),
            make_message("", 5, 9000),
        ],
    )
    assert collect_sorted(
        stream_abandoned_checkouts(spark, data_dir, run).select("uid")
    ) == [("u2",)]
    assert stored(PENDING) == []


def test_deduplication_state_survives_restart_then_expires(
    spark, make_tables, run, stored
):
    data_dir = make_tables(
        behavior_log=[
            make_message("a", 0, 0),
            make_message("a", 1, 600),
            make_message("b", 2, 1100),
        ]
    )
    stream_drop_resends(spark, data_dir, run)
    assert stored(RECENT_PAYLOADS, "last_copy") == [(600_000_000,), (1_100_000_000,)]
    add_rows(
        data_dir,
        "behavior_log",
        [
            make_message("a", 3, 1200),
            make_message("a", 4, 1801),
            make_message("c", 5, 9000),
        ],
    )
    assert collect_sorted(
        stream_drop_resends(spark, data_dir, run).select("msg_offset")
    ) == [(0,), (2,), (4,)]
    assert stored(RECENT_PAYLOADS, "last_copy") == [(9_000_000_000,)]


def test_offsets_advance_past_nulls_and_duplicates_but_not_in_idle_partitions(
    spark, make_tables, run, stored
):
    null_timestamp_message = {**make_message("b", 4, partition=2), "arrival_ts": None}
    null_position_messages = [
        make_message("c", None, 3, partition=3),
        make_message("d", 5, 4, partition=None),
    ]
    log = [
        *[make_message("a", 0, 0)] * 2,
        make_message("", 1, 1),
        make_message(None, 7, 2, partition=1),
        null_timestamp_message,
        *null_position_messages,
    ]
    data_dir = make_tables(behavior_log=log)
    stream_drop_resends(spark, data_dir, run)
    add_rows(data_dir, "behavior_log", [make_message("", 2, 5)])
    deduplicated_df = stream_drop_resends(spark, data_dir, replace(run, final=True))
    assert collect_sorted(deduplicated_df.select("partition_id", "msg_offset")) == [
        (None, 5),
        (0, 0),
        (0, 1),
        (3, None),
    ]
    assert stored(LEDGER, "partition_id", "next_offset") == [
        (None, 6),
        (0, 3),
        (1, 8),
        (2, 5),
        (3, None),
    ]


def test_stalled_partition_delays_window_close_and_state_eviction(
    spark, make_tables, run, stored
):
    data_dir = make_tables(
        behavior_log=[
            make_message(PAGE_VISIT_LINE, 0, 100),
            make_message("ahead", 0, 1000, partition=1),
        ]
    )
    repeat_checkout_alerts(spark, data_dir, run)
    add_rows(data_dir, "behavior_log", [make_message("far ahead", 1, DAY, partition=1)])
    repeat_checkout_alerts(spark, data_dir, run)
    assert stored(OPEN_SLOTS, "slot", "visits") == [(20, 1)]
    add_rows(
        data_dir,
        "behavior_log",
        [
            make_message(PAGE_VISIT_LINE, 1, 101),
            make_message(PAGE_VISIT_LINE, 2, 102),
            make_message("", 3, DAY),
        ],
    )
    assert _window_starts(repeat_checkout_alerts(spark, data_dir, run)) == [
        85,
        90,
        95,
        100,
    ]
    assert stored(OPEN_SLOTS) == []


@pytest.mark.parametrize(("ordered", "alerts"), [(False, 0), (True, 4)])
def test_idle_assigned_partition_blocks_alerts_unless_files_are_ordered(
    spark, make_tables, run, ordered, alerts
):
    ledger = [
        {"consumer": "alerts", "topic": "app_log", "partition_id": n, "next_offset": 0}
        for n in range(2)
    ]
    log = [
        *make_messages(PAGE_VISIT_LINE, PAGE_VISIT_LINE, PAGE_VISIT_LINE),
        make_message("", 3, MIDNIGHT + DAY),
    ]
    data_dir = make_tables(behavior_log=log, offset_ledger=ledger)
    assert (
        repeat_checkout_alerts(
            spark, data_dir, replace(run, files_in_order=ordered)
        ).count()
        == alerts
    )


def test_late_order_retracts_abandoned_checkout(spark, make_tables, run, stored):
    data_dir = make_tables(
        behavior_log=[
            make_message(PAGE_VISIT_LINE, n, ts)
            for n, ts in enumerate([0, 5000, 9000, DAY])
        ]
    )
    assert collect_sorted(
        stream_abandoned_checkouts(spark, data_dir, run).select("msg_offset")
    ) == [(0,), (1,), (2,)]
    add_rows(
        data_dir,
        "behavior_log",
        [make_message(make_log_line(), 0, 5900, topic="web_log")],
    )
    assert collect_sorted(
        stream_abandoned_checkouts(spark, data_dir, run).select("msg_offset")
    ) == [(0,)]
    add_rows(
        data_dir,
        "behavior_log",
        [make_message(make_log_line(uid="u2"), 1, DAY, topic="web_log")],
    )
    assert collect_sorted(
        stream_abandoned_checkouts(spark, data_dir, run).select("msg_offset")
    ) == [(0,), (2,)]
    assert (
        stored(QUARANTINE) == []
        and stored(PENDING, "arrived") == [(DAY * 1_000_000,)] * 2
    )


def test_new_partitions_are_read_after_state_loss_unless_partitions_were_assigned(
    spark, make_tables, run
):
    ledger = [
        {
            "consumer": "activity",
            "topic": "app_log",
            "partition_id": 0,
            "next_offset": 0,
        }
    ]
    data_dir = make_tables(
        behavior_log=make_messages(make_log_line()), offset_ledger=ledger
    )
    assigned_run = replace(run, output=f"{run.output}-assigned")
    stream_orders_closing_days(spark, data_dir, run.afresh())
    daily_events_by_region(spark, data_dir, assigned_run.afresh())
    add_rows(
        data_dir,
        "behavior_log",
        [
            make_message(make_log_line(), 1),
            make_message(make_log_line(), 0, partition=1),
        ],
    )
    assert stream_orders_closing_days(spark, data_dir, run.afresh()).first().cnt == 3
    assert (
        daily_events_by_region(spark, data_dir, assigned_run.afresh()).first().cnt == 2
    )


def test_immediate_alert_is_updated_by_earlier_visit_from_lagging_partition(
    spark, make_tables, run
):
    log = [make_message(PAGE_VISIT_LINE, n, 101 + n) for n in range(3)] + [
        make_message("", 0, 50, partition=1)
    ]
    data_dir = make_tables(behavior_log=log)
    job = ImmediateAlerts(make_member_reader(spark, data_dir))
    assert collect_sorted(
        replay(spark, data_dir, job, run).read(IMMEDIATE_ALERTS).select("msg_offset")
    ) == [(2,)]
    add_rows(
        data_dir, "behavior_log", [make_message(PAGE_VISIT_LINE, 1, 90, partition=1)]
    )
    assert collect_sorted(
        replay(spark, data_dir, job, run).read(IMMEDIATE_ALERTS).select("msg_offset")
    ) == [(1,)]


def test_reject_recovery_from_job_quarantine_is_idempotent(
    spark, make_tables, run, stored
):
    data_dir = make_tables(
        behavior_log=make_messages(make_log_line(), make_log_line(level=" 1"), "junk")
    )
    daily_events_by_region(spark, data_dir, run)
    for source_dir in (data_dir, data_dir, make_tables()):
        result = recover_rejects(spark, source_dir, run.output)
        assert collect_sorted(result.select("msg_offset", "remaining_reason")) == [
            (1, None),
            (2, "field_count"),
        ]
    assert stored(QUARANTINE) == [("app_log", 0, 2, "field_count")]


def test_running_job_refreshes_member_lookup(spark, make_tables, run):
    visits = [
        make_log_line(uid=uid, event_key="enterOrderPage")
        for uid in ("u1", "u2")
        for _ in range(3)
    ]
    data_dir = make_tables(behavior_log=make_messages(*visits))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(run.state, "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not alerts_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        alerts_future = pool.submit(
            repeat_checkout_alerts, spark, data_dir, replace(run, every_seconds=1)
        )
        try:
            wait_for_batch(0)
            add_rows(data_dir, "vip_users", [{"uid": "u2"}])
            add_rows(
                data_dir,
                "behavior_log",
                [make_message(make_log_line(), 6, MIDNIGHT + 60)],
            )
            wait_for_batch(1)
        finally:
            run.stop.set()
    assert collect_sorted(alerts_future.result().select("uid").distinct()) == [("u1",)]


def test_strict_mode_does_not_commit_invalid_batch(spark, make_tables, run, stored):
    with pytest.raises(StreamingQueryException, match="field_count"):
        daily_events_by_region(
            spark,
            make_tables(behavior_log=make_messages(make_log_line(), "junk")),
            replace(run, strict=True),
        )
    assert stored(LEDGER) == []


def test_checkpoint_must_match_output_tables(spark, make_tables, run):
    data_dir = make_tables(behavior_log=make_messages(make_log_line()))
    with pytest.raises(ValueError, match="saved state"):
        daily_events_by_region(spark, data_dir, replace(run, state=""))
    daily_events_by_region(spark, data_dir, run)
    with pytest.raises(StateConflictError):
        daily_events_by_region(
            spark, data_dir, replace(run, output=f"{run.output}-other")
        )
    daily_events_by_region(spark, data_dir, replace(run, state=f"{run.state}-newer"))
    with pytest.raises(StateConflictError):
        daily_events_by_region(spark, data_dir, run)


def test_restart_allows_only_state_compatible_config_changes(spark, make_tables, run):
    data_dir = make_tables(behavior_log=make_messages(PAGE_VISIT_LINE))
    repeat_checkout_alerts(spark, data_dir, run)
    with pytest.raises(StateConflictError, match="per='user'"):
        repeat_checkout_alerts_per_user(spark, data_dir, run)
    with pytest.raises(StateConflictError, match="someone_else"):
        repeat_checkout_alerts(
            spark,
            data_dir,
            replace(run, state=f"{run.state}-new"),
            consumer="someone_else",
        )
    assert (
        repeat_checkout_alerts(
            spark, data_dir, replace(run, final=True), threshold=1
        ).count()
        == 4
    )


def test_aggregate_with_missing_checkpoint_does_not_overwrite_totals(
    spark, make_tables, run
):
    data_dir = make_tables(behavior_log=make_messages(make_log_line()))
    stream_running_count(spark, data_dir, run)
    with pytest.raises(StateConflictError):
        stream_running_count(spark, data_dir, replace(run, state=f"{run.state}-new"))


def test_evicted_windows_remain_in_output_table(spark, make_tables, run):
    data_dir = make_tables(
        behavior_log=[
            make_message(make_log_line(), 0, 100),
            make_message(make_log_line(), 1, DAY),
        ]
    )
    stream_sliding_window(spark, data_dir, run, forget_after="1 minute")
    add_rows(data_dir, "behavior_log", [make_message(PAGE_VISIT_LINE, 2, DAY + 7)])
    result = stream_sliding_window(spark, data_dir, run, forget_after="1 minute")
    assert_matches_sql_definition(result, stream_sliding_window, data_dir)
