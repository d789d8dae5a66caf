"""Tests for the live deployment that run without a Kafka broker or a database server."""

import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import partial
from threading import Event

import pytest

from memberflow.cli import build_parser, build_live_deployment
from memberflow.schemas import LEDGER_SCHEMA, MESSAGE_SCHEMA, TOTALS_SCHEMA
from memberflow.sinks.jdbc_store import JdbcConfig, JdbcStore
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sources.ledger import Subscription, parse_topics
from memberflow.sources.lookups import make_member_reader
from memberflow.sources.streams import FileLog, KafkaLog, from_kafka_records
from memberflow.streaming.alerts import ALERTS
from memberflow.streaming.live import Deployment
from memberflow.streaming.publications import read_latest_publication
from tests.support import (
    DAY,
    MIDNIGHT,
    make_df,
    to_utc_datetime,
    make_log_line,
    make_message,
    make_messages,
    collect_sorted,
)

MAY_DAY = date(2024, 5, 1)


def make_visit_burst(uid="u1"):
    return [make_log_line(uid=uid, event_key="enterOrderPage")] * 3


def make_deployment(spark, data_dir, tmp_path, open_store, **settings):
    source = FileLog(f"{data_dir}/behavior_log.parquet")
    member_reader = make_member_reader(spark, data_dir)
    return Deployment(
        spark,
        data_dir,
        source,
        open_store,
        member_reader,
        str(tmp_path / "state"),
        **settings,
    )


def test_assigns_only_partitions_with_stored_offsets(spark):
    rows = [("web_log", 0, 5), ("app_log", 3, 2**40), ("app_log", 1, 0)]
    offsets_df = make_df(
        spark, rows, topic="string", partition_id="bigint", next_offset="bigint"
    )
    options = KafkaLog("broker.invalid:9092").reader_options(
        Subscription(offsets_df, ["ignored"])
    )
    assert "subscribe" not in options
    assert json.loads(options["assign"]) == {"app_log": [1, 3], "web_log": [0]}
    assert json.loads(options["startingOffsets"]) == {
        "app_log": {"1": 0, "3": 2**40},
        "web_log": {"0": 5},
    }


def test_subscribes_from_earliest_without_stored_offsets():
    source = KafkaLog(
        "broker.invalid:9092",
        messages_per_trigger=1000,
        options={"minPartitions": "64"},
    )
    assert source.reader_options(Subscription(topics=parse_topics("b, a,,b"))) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    with pytest.raises(ValueError):
        parse_topics(" , ")


def test_stale_offsets_follow_configured_policy(spark):
    rows = [("app_log", 0, 5), ("old_log", 0, 3)]
    subscription = Subscription(
        make_df(
            spark, rows, topic="string", partition_id="bigint", next_offset="bigint"
        )
    )
    source = KafkaLog("broker.invalid:9092")
    assert "failOnDataLoss" not in source.reader_options(subscription)
    options = replace(
        source, stale_offsets="skip", retired_topics=["old_log"]
    ).reader_options(subscription)
    assert (options["failOnDataLoss"], json.loads(options["assign"])) == (
        "false",
        {"app_log": [0]},
    )
    assert "assign" not in source.reader_options(replace(subscription, assigned=False))
    assert (
        source.retained_options(["app_log"], 5_000_999)["startingTimestamp"] == "5000"
    )


def test_converts_kafka_records_to_message_schema(spark):
    columns = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    result_df = from_kafka_records(
        make_df(
            spark,
            [(b"k", b"v", "t", 1, 2, to_utc_datetime(3))],
            **columns,
            timestamp="timestamp",
        )
    )
    assert dict(result_df.dtypes) == MESSAGE_SCHEMA
    assert collect_sorted(result_df) == [("t", 1, 2, to_utc_datetime(3), "k", b"v")]


def test_reads_credentials_from_environment(spark, monkeypatch):
    # These credentials are made up for the test.
    monkeypatch.setenv("MEMBERFLOW_DB_PASSWORD", "opensesame")
    monkeypatch.setenv("MEMBERFLOW_KAFKA_JAAS", "opensesame")
    argv = [
        "live",
        "--data",
        "d",
        "--state",
        "s",
        "--brokers",
        "b",
        "--jdbc-url",
        "u",
        "--jdbc-option",
        "a=b=c",
    ]
    deployment = build_live_deployment(spark, build_parser().parse_args(argv))
    assert deployment.source.options == {"kafka.sasl.jaas.config": "opensesame"}
    assert deployment.open_store.args[1].options == {
        "a": "b=c",
        "password": "opensesame",
    }
    assert "opensesame" not in repr(deployment)


def test_emits_burst_alerts_and_publishes_aged_totals_while_stream_is_idle(
    spark, make_tables, tmp_path
):
    def open_store(job):
        return ParquetStore(spark, str(tmp_path / job))

    def wait_for_rows(read_fn):
        deadline = time.monotonic() + 180
        while read_fn().isEmpty():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    data_dir, now, stop_event = (
        make_tables(behavior_log=make_messages(*make_visit_burst(), make_log_line())),
        MIDNIGHT + 30,
        Event(),
    )
    deployment = make_deployment(
        spark,
        data_dir,
        tmp_path,
        open_store,
        jobs=["orders", "alerts"],
        clock=lambda: now,
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(deployment.run, stop_event)
        try:
            wait_for_rows(lambda: open_store("alerts").read(ALERTS))
            wait_for_rows(lambda: deployment.order_totals("recent"))
            assert (
                open_store("alerts").read(ALERTS).count() == 4
                and deployment.order_totals("aged").isEmpty()
            )
            now = MIDNIGHT + 2 * DAY
            wait_for_rows(lambda: read_latest_publication(open_store("orders"), "aged"))
        finally:
            stop_event.set()
    future.result()
    assert collect_sorted(deployment.order_totals("aged")) == [(MAY_DAY, "North", 1)]


def test_database_takeover_is_idempotent_and_keeps_edge_case_uids_distinct(
    spark, make_tables, tmp_path
):
    uids = ["u", "U", "u ", "x" * 300]
    payloads = [
        make_log_line(),
        *(make_log_line(uid=uid) for uid in uids),
        *(visit for uid in uids for visit in make_visit_burst(uid)),
    ]
    data_dir = make_tables(
        behavior_log=[
            make_message(payload, 10 + n) for n, payload in enumerate(payloads)
        ]
    )
    open_store = partial(
        JdbcStore, spark, JdbcConfig(f"jdbc:derby:memory:{tmp_path};create=true")
    )
    deployment = make_deployment(
        spark, data_dir, tmp_path, open_store, clock=lambda: MIDNIGHT
    )

    offsets = [
        ("orders", "app_log", 11),
        ("orders", "gone", 1),
        ("alerts", "app_log", 9),
        ("activity", "app_log", 99),
    ]
    legacy_dfs = (
        make_df(spark, [(MAY_DAY, "North", 100)], **TOTALS_SCHEMA),
        make_df(spark, [("old",)], uid="string"),
        make_df(
            spark,
            [(job, topic, 0, offset) for job, topic, offset in offsets],
            **LEDGER_SCHEMA,
        ),
    )
    deployment.take_over(*legacy_dfs)
    deployment.run(Event(), on_trigger=False, final=True)
    stale_offsets = collect_sorted(
        deployment.take_over(*legacy_dfs).select("consumer", "problem")
    )

    assert stale_offsets == [
        ("activity", "ahead"),
        ("alerts", "expired"),
        ("orders", "no_messages"),
    ]
    totals = collect_sorted(
        deployment.report().filter("job != 'alerts'").select("job", "cnt")
    )
    assert totals == [("new_members", 5), ("orders_recent", 104)]
    alert_counts = Counter(
        row.uid for row in open_store("alerts").read(ALERTS).collect()
    )
    assert alert_counts == {"old": 1, **dict.fromkeys(uids, 4)}
