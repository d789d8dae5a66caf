"""Test IP geolocation and updates to the IP range lookup table."""

import random
from itertools import groupby

import pytest

from memberflow.errors import DataQualityError
from memberflow.plans.dictionary import merge_ip_updates
from memberflow.plans.geo import geo_enrich, geo_enrich_strict
from tests.support import (
    NOWHERE_IP,
    make_archive_rows,
    make_log_line,
    make_messages,
    get_executed_plan,
    collect_sorted,
)


def _make_ip_ranges(*rows):
    return [dict(zip(("ip_start", "ip_end", "region"), row)) for row in rows]


def test_ip_range_bounds_are_inclusive(spark, make_tables):
    ips = ["9.255.255.255", "10.0.0.0", "10.0.255.255", "10.1.0.0", "10.2.0.0", None]
    enriched_df = geo_enrich(
        spark, make_tables(user_actions=make_archive_rows(*({"ip": ip} for ip in ips)))
    )
    assert [row[-1] for row in collect_sorted(enriched_df)] == [
        "未知",
        "North",
        "North",
        "South",
        "未知",
        "未知",
    ]


def test_lookup_uses_broadcast_hash_join_without_shuffling_events(spark, sample_dir):
    plan = get_executed_plan(geo_enrich(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
    assert "ReadSchema: struct<action_id:bigint,ip:string>" in plan


@pytest.mark.parametrize("second", [(90_000, 99_000), (50_000, 50_000), (0, 10)])
def test_rejects_overlapping_ip_ranges(spark, make_tables, second):
    with pytest.raises(DataQualityError, match="overlap"):
        geo_enrich(
            spark,
            make_tables(ip_ranges=_make_ip_ranges((10, 90_000, "A"), (*second, "B"))),
        )


def test_strict_lookup_quarantines_or_fails_on_unmatched_ips(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(
        behavior_log=make_messages(
            make_log_line(), make_log_line(ip=NOWHERE_IP), make_log_line(ip="::1")
        )
    )
    geo_enrich_strict(spark, data_dir, str(tmp_path / "out"))

    def read_partition(outcome):
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/out/outcome={outcome}").select(
                "region", "reject_reason"
            )
        )

    assert read_partition("accepted") == [("North", None)]
    assert read_partition("quarantined") == [(None, "bad_address"), (None, "no_range")]
    with pytest.raises(DataQualityError, match="cannot be located"):
        geo_enrich_strict(spark, data_dir, str(tmp_path / "never"), fail_on_miss=True)
    assert not (tmp_path / "never").exists()


def test_merge_matches_per_address_upserts_and_is_idempotent(
    spark, make_tables, tmp_path
):
    rng, first_address = random.Random(3), 2**20 - 150
    base_ranges = [
        (
            first_address + offset,
            first_address + offset + rng.choice([5, 9]),
            rng.choice("AB"),
        )
        for offset in range(0, 400, 10)
    ]
    starts = [first_address + rng.randrange(400) for _ in range(60)]
    updates = [
        (start, start + rng.choice([0, 1, 7, 33]), rng.choice(["A", "B", ""]))
        for start in starts
    ]

    region_by_address = {
        address: region
        for start, end, region in base_ranges + updates
        for address in range(start, end + 1)
    }
    contiguous_runs = (
        list(run)
        for _, run in groupby(
            range(first_address, first_address + 500), key=region_by_address.get
        )
    )
    expected = [
        (run[0], run[-1], region_by_address[run[0]])
        for run in contiguous_runs
        if run[0] in region_by_address
    ]

    update_rows = [
        {"update_id": update_id, **row}
        for update_id, row in enumerate(_make_ip_ranges(*updates, (9, 1, "A")))
    ]
    initial_data_dir = make_tables(
        ip_ranges=_make_ip_ranges(*base_ranges), ip_range_updates=update_rows
    )
    assert (
        collect_sorted(merge_ip_updates(spark, initial_data_dir, str(tmp_path / "out")))
        == expected
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        (60, 9, 1, "A", "reversed")
    ]

    rerun_data_dir = make_tables(
        ip_ranges=_make_ip_ranges(*expected), ip_range_updates=update_rows
    )
    assert collect_sorted(merge_ip_updates(spark, rerun_data_dir)) == expected
