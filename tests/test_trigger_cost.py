"""Tests that micro-batch read cost scales with batch size rather than accumulated history."""

import pytest

from memberflow.operators.membership import prefilter_members
from memberflow.plans.offsets import source_from_offsets
from memberflow.sinks.jdbc_store import JdbcConfig
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.streaming.replay import Run
from memberflow.streaming.resends import RECENT_PAYLOADS, stream_drop_resends
from memberflow.streaming.sessions import SESSIONS, stream_user_sessions
from tests.support import (
    DAY,
    MIDNIGHT,
    add_rows,
    changed_settings,
    make_df,
    make_log_line,
    make_message,
    make_messages,
    get_executed_plan,
    collect_sorted,
)


def count_scanned_rows(spark, df) -> int:
    """Execute a DataFrame and return the total number of rows output by its scan nodes."""
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (executed_df := df.select("*")).collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (stream_user_sessions, SESSIONS),
        (stream_drop_resends, RECENT_PAYLOADS),
    ],
)
def test_scanned_state_rows_stay_constant_as_history_grows_100x(
    spark, make_tables, tmp_path, monkeypatch, job, state
):
    state_reads, original_read = [], ParquetStore.read

    def recording_read(store, table, *filters):
        df = original_read(store, table, *filters)
        if table == state:
            state_reads.append(df)
        return df

    monkeypatch.setattr(ParquetStore, "read", recording_read)

    def make_orders(first_offset, count, ts):
        return [
            make_message(
                make_log_line(uid=f"u{n}", event_time=ts), first_offset + n, ts
            )
            for n in range(count)
        ]

    def count_state_rows_read(history_size):
        run = Run(
            str(tmp_path / f"state{history_size}"),
            str(tmp_path / f"tables{history_size}"),
        )
        data_dir = make_tables(
            behavior_log=make_orders(0, history_size, MIDNIGHT - 30 * DAY)
        )
        for batch in (
            make_orders(10_000, 5, MIDNIGHT),
            make_orders(20_000, 5, MIDNIGHT + 1),
        ):
            job(spark, data_dir, run)
            add_rows(data_dir, "behavior_log", batch)
        state_reads.clear()
        result = job(spark, data_dir, run)
        return sum(
            count_scanned_rows(spark, df) for df in state_reads if df is not result
        )

    assert count_state_rows_read(20) == count_state_rows_read(2000) == 5


def test_offset_and_progress_commits_do_not_rescan_batch(
    spark, make_tables, monkeypatch
):
    scanned_rows = {}
    original_commit = ParquetStore.commit

    def recording_commit(store, changes, **metadata):
        scanned_rows.update(
            {
                change.table.name: count_scanned_rows(
                    change.rows.sparkSession, change.rows
                )
                for change in changes
            }
        )
        original_commit(store, changes, **metadata)

    monkeypatch.setattr(ParquetStore, "commit", recording_commit)
    log = [
        make_message(make_log_line(uid=f"u{n}"), n, partition=n % 2) for n in range(100)
    ]
    assert stream_drop_resends(spark, make_tables(behavior_log=log)).count() == 100
    assert (scanned_rows["offset_ledger"], scanned_rows["partition_progress"]) == (2, 2)


def test_log_scan_pushes_down_topic_and_min_offset_filters(spark, make_tables, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    ledger = [
        {
            "consumer": "orders",
            "topic": "app_log",
            "partition_id": n,
            "next_offset": 70 + n,
        }
        for n in range(2)
    ]
    plan = get_executed_plan(
        source_from_offsets(spark, make_tables(offset_ledger=ledger))
    )
    assert (
        "EqualTo(topic,app_log)" in plan and "GreaterThanOrEqual(msg_offset,70)" in plan
    )


def test_prefilter_members_pushes_down_candidate_filter_to_jdbc(spark, tmp_path):
    jdbc_config = JdbcConfig(f"jdbc:derby:memory:{tmp_path};create=true")
    members_df = make_df(spark, [("a",), ("o'b",), ("c",)], uid="string")
    members_df.write.jdbc(
        jdbc_config.url,
        "members",
        properties={"createTableColumnTypes": "uid VARCHAR(9)"},
    )
    matched_df = prefilter_members(
        make_df(spark, [("o'b",), ("x",)], uid="string"),
        jdbc_config.read(spark, "members"),
    )
    assert (collect_sorted(matched_df), count_scanned_rows(spark, matched_df)) == (
        [("o'b",)],
        1,
    )


@pytest.mark.parametrize("uids", [[], [None], ["", "a\\", "${a}", "用户", None]])
def test_prefilter_members_matches_exactly_with_special_characters(spark, uids):
    members_df = make_df(
        spark, [(uid,) for uid in ("", "a", "a\\", "${a}", "用户", None)], uid="string"
    )
    matched_df = prefilter_members(
        make_df(spark, [(uid,) for uid in uids], uid="string"), members_df
    )
    assert collect_sorted(matched_df) == sorted(
        (uid,) for uid in uids if uid is not None
    )
