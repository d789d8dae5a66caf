"""Test approximate jobs against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from memberflow.definitions import with_shared_ctes
from memberflow.functions.sketches import distinct_estimate, distinct_sketch
from memberflow.operators.bloom import build_bloom_filter, with_might_contain
from memberflow.operators.frequent import frequent_values
from memberflow.plans.delivery import approx_delay_quantiles
from memberflow.plans.geo import approx_heavy_addresses
from memberflow.plans.members import approx_member_screen
from memberflow.plans.reports import approx_rolling_users
from memberflow.streaming.aggregates import approx_active_users
from tests.support import DAY, MIDNIGHT, make_archive_rows, collect_sorted, sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _query_exact_rows(data_dir, query):
    return sql_rows(data_dir, with_shared_ctes(query))


def test_active_user_counts_are_exact_within_sketch_capacity(spark, data_dir):
    query = "SELECT dt, province, count(*), count(DISTINCT uid) FROM clean_events WHERE uid != '' GROUP BY ALL"
    assert collect_sorted(approx_active_users(spark, data_dir)) == _query_exact_rows(
        data_dir, query
    )


def test_rolling_user_counts_are_exact_within_sketch_capacity(spark, data_dir):
    query = """
        WITH seen AS (SELECT DISTINCT dt, province, uid FROM actions WHERE uid != '')
        SELECT days.dt, province, count(DISTINCT uid) FILTER (seen.dt = days.dt),
            count(DISTINCT uid) FILTER (days.dt - seen.dt < 7), count(DISTINCT uid)
        FROM (SELECT DISTINCT dt, province FROM seen) AS days JOIN seen USING (province)
        WHERE days.dt - seen.dt BETWEEN 0 AND 27 GROUP BY ALL"""
    assert collect_sorted(approx_rolling_users(spark, data_dir)) == _query_exact_rows(
        data_dir, query
    )


def test_rolling_windows_are_computed_from_stored_sketches(
    spark, make_tables, tmp_path
):
    output_dir = str(tmp_path / "sketches")
    approx_rolling_users(
        spark,
        make_tables(user_actions=make_archive_rows({"uid": "a"}, {"uid": "b"})),
        output_dir,
    )
    next_week_rows = make_archive_rows(
        *({"uid": uid, "event_time": MIDNIGHT + 7 * DAY} for uid in "bc")
    )
    result_df = approx_rolling_users(
        spark, make_tables(user_actions=next_week_rows), output_dir
    )
    assert collect_sorted(result_df) == [
        (date(2024, 5, 1), "North", 2, 2, 2),
        (date(2024, 5, 8), "North", 2, 2, 3),
    ]


def test_high_cardinality_sketch_is_size_bounded_accurate_and_ignores_duplicates(spark):
    def estimate_distinct_users(num_rows, num_partitions):
        sketch = distinct_sketch("uid")
        users_df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "CAST(id % 300000 AS string) AS uid"
        )
        return users_df.select(
            distinct_estimate(sketch).alias("users"), sketch.alias("sketch")
        ).first()

    without_duplicates = estimate_distinct_users(300_000, 1)
    with_duplicates = estimate_distinct_users(700_000, 7)
    assert (
        without_duplicates.users
        == with_duplicates.users
        == pytest.approx(300_000, rel=0.04)
    )
    assert len(with_duplicates.sketch) < 66_000


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = """SELECT arrival_dt, net_config, list_sort(list(epoch_us(arrival_ts) // 1000000 - event_time))
                   FROM clean_events GROUP BY ALL"""
    estimates = collect_sorted(approx_delay_quantiles(spark, data_dir))
    for row, (day, network, delays) in zip(
        estimates, _query_exact_rows(data_dir, query), strict=True
    ):
        assert row[:3] == (day, network, len(delays))
        for quantile, delay in zip((0.5, 0.95, 0.99), row[3:]):
            assert delay in delays
            assert bisect_left(delays, delay) <= (quantile + 0.005) * len(delays) + 1
            assert bisect_right(delays, delay) >= (quantile - 0.005) * len(delays) - 1


def test_finds_all_heavy_hitter_ips(spark, data_dir):
    exact_rows = _query_exact_rows(
        data_dir,
        "SELECT ip_num, province, count(*) FROM clean_events WHERE ip_num >= 0 GROUP BY ALL",
    )
    total = sum(count for _, _, count in exact_rows)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(approx_heavy_addresses(spark, data_dir))
    }
    for address, province, count in exact_rows:
        estimate = estimates.pop((address, province), None)
        if estimate is None:
            assert count < 0.002 * total
        else:
            assert count >= 0.001 * total and abs(estimate - count) <= 0.001 * total
    assert not estimates


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 1 THEN -1 WHEN id % 1100 = 2 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END AS value"
    df = spark.range(0, 600_000, 1, 16).selectExpr(value_expr)
    exact_rows = collect_sorted(df.filter("value IN (-1, -3)").groupBy("value").count())
    estimates = collect_sorted(
        frequent_values(df, "value", 0.002).select("value", "occurrences")
    )
    assert estimates == [
        (value, pytest.approx(count, abs=300)) for value, count in exact_rows
    ]


def test_member_screen_has_no_false_negatives_and_bounded_size(
    spark, data_dir, tmp_path
):
    query = """SELECT uid, count(*), uid IN (FROM members) FROM clean_events
                   WHERE event_key = 'enterOrderPage' GROUP BY uid"""
    exact_rows = _query_exact_rows(data_dir, query)
    approx_rows = collect_sorted(
        approx_member_screen(spark, data_dir, str(tmp_path / "out"))
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(
        approx_row[2]
        for approx_row, exact_row in zip(approx_rows, exact_rows)
        if exact_row[2]
    )
    false_positive_flags = [
        approx_row[2]
        for approx_row, exact_row in zip(approx_rows, exact_rows)
        if not exact_row[2]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3

    [(member_row_count,)] = sql_rows(data_dir, "SELECT count(*) FROM vip_users")
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out").rglob("*") if file.is_file()
    )
    assert stored_bytes <= 4 * member_row_count + 1024


def test_bloom_filter_false_positive_rate_is_about_one_percent(spark):
    users_df = spark.range(200_000).selectExpr(
        "CAST(id AS string) AS uid", "id < 100000 AS is_member"
    )
    flagged_df = with_might_contain(
        users_df,
        "uid",
        build_bloom_filter(users_df.filter("is_member"), "uid"),
        "maybe",
    )
    positive_counts = dict(
        flagged_df.filter("maybe").groupBy("is_member").count().collect()
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 1200
