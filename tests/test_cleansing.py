"""Test validation and scrubbing. The malformed log lines are synthetic."""

from datetime import date

import pytest

from memberflow.errors import DataQualityError
from memberflow.operators.cleansing import clean_events, parse_messages, raw_orders
from memberflow.plans.cleansing import (
    cleanse_events,
    export_scrubbed_lines,
    quarantine_rejects,
    scrub_archive,
)
from memberflow.plans.delivery import count_repeats
from memberflow.sinks.files import write_lines
from memberflow.sources.tables import read_table
from tests.support import (
    make_archive_rows,
    make_log_line,
    make_messages,
    get_executed_plan,
    collect_sorted,
)

# Payload, reject reason, first bad field, and whether it still counts as an order.
CASES = [
    (make_log_line(), None, None, True),
    (make_log_line() + "\t\t", None, None, True),
    (make_log_line(uid="", phone=""), None, None, True),
    (make_log_line(level="+3", event_time=0), None, None, True),
    (make_log_line(event_key="CompleteOrder"), None, None, False),
    (make_log_line(event_key="view", user_name="completeOrder"), None, None, False),
    (None, "field_count", None, False),
    ("", "field_count", None, False),
    (make_log_line(event_time=""), "field_count", None, False),
    (make_log_line() + "\tmore", "field_count", None, False),
    (make_log_line(phone="12345", level="x"), "short_phone", "phone", True),
    (make_log_line(level="2147483648", video_id="x"), "bad_number", "level", True),
    (make_log_line(end_video_time=2**63), "bad_number", "end_video_time", True),
    (make_log_line(event_time=4_102_444_800), "bad_number", "event_time", False),
    (make_log_line() + "\n", "bad_number", "event_time", False),
]


def test_reports_first_reject_reason_per_message(spark, make_tables):
    log_df = read_table(
        spark,
        make_tables(behavior_log=make_messages(*(case[0] for case in CASES))),
        "behavior_log",
    )
    validation_results = collect_sorted(
        parse_messages(log_df).select("msg_offset", "reject_reason", "bad_field")
    )
    assert validation_results == [
        (offset, reason, field) for offset, (_, reason, field, _) in enumerate(CASES)
    ]
    assert collect_sorted(raw_orders(log_df).select("msg_offset")) == [
        (offset,) for offset, case in enumerate(CASES) if case[3]
    ]


def test_plan_splits_line_once_and_reads_only_payload_column(spark, sample_dir):
    plan = get_executed_plan(
        clean_events(read_table(spark, sample_dir, "behavior_log"), "takeQuiz").select(
            "uid"
        )
    )
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<payload:binary>" in plan


def test_cleansing_accounts_for_every_message_and_writes_no_unmasked_phone(
    spark, make_tables, tmp_path
):
    output_dir = tmp_path / "out"
    events_df = cleanse_events(
        spark,
        make_tables(behavior_log=make_messages(*(case[0] for case in CASES))),
        str(output_dir),
    )
    quarantined_rows = spark.read.parquet(
        str(output_dir / "outcome=quarantined")
    ).collect()

    non_null_columns = {
        name
        for row in quarantined_rows
        for name, value in row.asDict().items()
        if value is not None
    }
    assert non_null_columns == {
        "topic",
        "partition_id",
        "msg_offset",
        "arrival_ts",
        "dt",
        "reject_reason",
    }
    assert events_df.count() + len(quarantined_rows) == len(CASES)
    assert sorted(
        partition_dir.name for partition_dir in output_dir.glob("outcome=accepted/*")
    ) == ["dt=1970-01-01", "dt=2024-05-01"]
    assert "23812345678" not in str(collect_sorted(spark.read.parquet(str(output_dir))))


def test_job_fails_if_output_path_exists(spark, make_tables, tmp_path):
    existing_dir = tmp_path / "precious"
    existing_dir.mkdir()
    (existing_dir / "keep.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        quarantine_rejects(spark, make_tables(), str(existing_dir))
    assert (existing_dir / "keep.txt").exists()


def test_strict_mode_fails_on_any_reject(spark, make_tables):
    assert quarantine_rejects(
        spark, make_tables(behavior_log=make_messages(make_log_line())), strict=True
    ).isEmpty()
    with pytest.raises(DataQualityError, match="1 of 2 messages"):
        quarantine_rejects(
            spark,
            make_tables(behavior_log=make_messages(make_log_line(), "junk")),
            strict=True,
        )


def test_export_preserves_raw_field_format_and_is_idempotent(
    spark, make_tables, tmp_path
):
    messages = make_messages(
        make_log_line(uid="\ufeffu2"),
        make_log_line(user_name='"a\nb\r\\', level="+01") + "\t",
        make_log_line(os="i\nos"),
        "junk",
    )
    exported_rows = collect_sorted(
        export_scrubbed_lines(
            spark, make_tables(behavior_log=messages), str(tmp_path / "out")
        )
    )

    expected_lines = [
        make_log_line(user_name='"ab\r\\', level="+01", phone="238xxxx5678"),
        make_log_line(uid="\ufeffu2", phone="238xxxx5678"),
    ]
    assert exported_rows == [(date(2024, 5, 1), line) for line in expected_lines]

    def read_output_lines(outcome):
        part_files = tmp_path.glob(f"out/outcome={outcome}/dt=2024-05-01/part-*")
        return sorted(
            b"".join(part_file.read_bytes() for part_file in part_files)
            .decode()
            .split("\n")
        )

    assert read_output_lines("accepted") == ["", *expected_lines]
    assert read_output_lines("quarantined") == [
        "",
        "app_log\t0\t2\tline_feed",
        "app_log\t0\t3\tfield_count",
    ]
    assert (
        collect_sorted(
            export_scrubbed_lines(
                spark, make_tables(behavior_log=make_messages(*expected_lines))
            )
        )
        == exported_rows
    )


def test_export_without_output_dir_is_read_back_lazily(spark, make_tables, monkeypatch):
    sc = spark.sparkContext

    def write_and_set_job_group(*args):
        write_result = write_lines(*args)
        sc.setLocalProperty("spark.jobGroup.id", "after the export")
        return write_result

    monkeypatch.setattr(
        "memberflow.plans.cleansing.write_lines", write_and_set_job_group
    )
    try:
        exported_df = export_scrubbed_lines(
            spark, make_tables(behavior_log=make_messages(make_log_line(), "junk"))
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert exported_df.count() == 1
    assert sc.statusTracker().getJobIdsForGroup("after the export") == []


def test_export_fails_on_malformed_line_with_or_without_output_dir(
    spark, make_tables, tmp_path, monkeypatch
):
    def write_malformed_lines(lines_df, *args):
        # Simulate corruption by appending an extra field.
        return write_lines(
            lines_df.selectExpr("* EXCEPT (line)", r"concat(line, '\tx') AS line"),
            *args,
        )

    monkeypatch.setattr("memberflow.plans.cleansing.write_lines", write_malformed_lines)
    data_dir = make_tables(behavior_log=make_messages(make_log_line()))
    with pytest.raises(DataQualityError, match="1 lines in .* do not have 17 fields"):
        export_scrubbed_lines(spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(Exception, match="do not have 17 fields"):
        export_scrubbed_lines(spark, data_dir).count()


@pytest.mark.parametrize("uids", [[], ["u1", "u1", ""], ["\ufeffu2"]])
def test_export_excludes_null_and_empty_messages_and_keeps_duplicates(
    spark, make_tables, uids
):
    messages = make_messages(None, "", *(make_log_line(uid=uid) for uid in uids))
    expected = sorted(
        (date(2024, 5, 1), make_log_line(uid=uid, phone="238xxxx5678"))
        for uid in uids * 2
    )
    assert (
        collect_sorted(
            export_scrubbed_lines(spark, make_tables(behavior_log=messages * 2))
        )
        == expected
    )


def test_scrub_archive_preserves_other_columns(spark, make_tables, tmp_path):
    rows = make_archive_rows({"user_name": "a\nb", "event_time": -1, "level": None})
    scrub_archive(spark, make_tables(user_actions=rows * 2), str(tmp_path / "out"))
    output_rows = [
        row.asDict() for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ]
    assert output_rows == [
        {**rows[0], "user_name": "ab", "phone": "238xxxx5678", "phone_status": "masked"}
    ]


def test_duplicates_are_detected_after_cleansing(spark, make_tables):
    messages = make_messages(
        make_log_line(level="+1"),
        make_log_line(phone="23800005678"),
        make_log_line(user_name="al\nice"),
        make_log_line(os="IOS"),
    )
    assert [
        row.cnt
        for row in count_repeats(spark, make_tables(behavior_log=messages)).collect()
    ] == [3]
