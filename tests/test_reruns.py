"""Tests that batch jobs are idempotent when rerun against existing output."""

from datetime import date

import pytest

from memberflow.plans.alerts import sink_append_alerts
from memberflow.plans.members import merge_new_members
from memberflow.plans.offsets import sink_commit_offsets
from memberflow.plans.reports import regional_daily_report
from memberflow.plans.totals import (
    daily_orders_by_region_all,
    filter_by_day_age,
    sink_upsert_counts,
)
from tests.support import (
    DAY,
    MIDNIGHT,
    SOUTH_IP,
    assert_matches_sql_definition,
    make_log_line,
    make_messages,
    collect_sorted,
)


@pytest.mark.parametrize(
    "job",
    [
        sink_commit_offsets,
        sink_upsert_counts,
        sink_append_alerts,
        merge_new_members,
        regional_daily_report,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path / "out"))
    assert_matches_sql_definition(
        job(spark, awkward_dir, str(tmp_path / "out")), job, awkward_dir
    )


def test_appends_alerts_for_new_delivery_id(spark, make_tables, tmp_path):
    visit_burst = make_messages(*[make_log_line(event_key="enterOrderPage")] * 3)
    data_dir = make_tables(behavior_log=visit_burst, unpaid_alerts=[{"uid": "u1"}])
    assert collect_sorted(
        sink_append_alerts(spark, data_dir, str(tmp_path / "out"))
    ) == [("u1", 1, 5)]
    assert collect_sorted(
        sink_append_alerts(spark, data_dir, str(tmp_path / "out"), delivery=1)
    ) == [("u1", 1, 9)]


def test_backfill_overwrites_only_affected_dates(spark, make_tables, tmp_path):
    output_path = str(tmp_path / "out")
    two_day_dir = make_tables(
        behavior_log=make_messages(
            make_log_line(), make_log_line(), make_log_line(event_time=MIDNIGHT + DAY)
        )
    )
    daily_orders_by_region_all(spark, two_day_dir, output_path)
    result_df = daily_orders_by_region_all(
        spark,
        make_tables(behavior_log=make_messages(make_log_line(ip=SOUTH_IP))),
        output_path,
    )
    assert collect_sorted(result_df) == [
        (date(2024, 5, 1), "South", 1),
        (date(2024, 5, 2), "North", 1),
    ]


def test_union_of_aged_and_recent_days_equals_all_totals(spark, awkward_dir):
    aged_rows, recent_rows = (
        collect_sorted(filter_by_day_age(spark, awkward_dir, keep=age_group))
        for age_group in ("aged", "recent")
    )
    assert aged_rows and recent_rows
    assert aged_rows + recent_rows == collect_sorted(
        daily_orders_by_region_all(spark, awkward_dir)
    )


def test_backfill_uses_given_time_zone(spark, make_tables):
    result_df = daily_orders_by_region_all(
        spark, make_tables(behavior_log=make_messages(make_log_line())), zone="UTC"
    )
    assert collect_sorted(result_df) == [(date(2024, 4, 30), "North", 1)]
