"""Validation and merging of possibly overlapping IP ranges, without pairwise comparison.

The address space is split into 4,096 blocks, so a global window needs only a few thousand rows
in a single task, regardless of the number of ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, shiftright

from memberflow.functions.addresses import ADDRESS_BITS, LAST_ADDRESS
from memberflow.operators.geo import RegionIndex
from memberflow.operators.ordering import BLOCK, with_previous, with_running_aggregates
from memberflow.workspace import materialize

_BLOCK_BITS = 20


def _with_block(points: DataFrame) -> DataFrame:
    return points.withColumn(BLOCK, shiftright("point", _BLOCK_BITS))


def range_invalid_reason() -> Column:
    """Return the reason a range is invalid (`incomplete`, `out_of_bounds` or `reversed`), or null if valid."""
    return expr(
        f"""CASE WHEN ip_start IS NULL OR ip_end IS NULL OR region IS NULL THEN 'incomplete'
                 WHEN least(ip_start, ip_end) < 0 THEN 'out_of_bounds'
                 WHEN greatest(ip_start, ip_end) > {LAST_ADDRESS} THEN 'out_of_bounds'
                 WHEN ip_start > ip_end THEN 'reversed'
            END"""
    )


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(isnull(range_invalid_reason()))


def overlap_counts(
    updates: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """For each update_id, count the other ranges with the same `group_cols` values that overlap it.

    A sweep line counts the ranges that start at or before its end, then subtracts those that end
    before its start and the range itself.
    """
    endpoints = updates.selectExpr(
        "update_id",
        *group_cols,
        """stack(3, ip_start, 1, 0, 'start', ip_end, 0, 0, 'end', ip_end + 1, 0, 1, 'past')
           AS (point, starts, ends, mark)""",
    )
    keys = [*group_cols, "point"]
    point_counts = endpoints.groupBy(*keys).agg(
        expr("sum(starts) AS starts"), expr("sum(ends) AS ends")
    )
    running_counts = with_running_aggregates(
        _with_block(point_counts),
        group_cols,
        "point",
        started=(F.sum, "starts"),
        ended=(F.sum, "ends"),
    )
    return (
        endpoints.join(running_counts.select(*keys, "started", "ended"), keys)
        .groupBy("update_id")
        .agg(
            expr(
                f"sum(CASE mark WHEN 'end' THEN started WHEN 'start' THEN -ended END) - 1 AS {output_col}"
            )
        )
    )


def _boundaries(ranges: DataFrame) -> DataFrame:
    """Return the distinct addresses at which the set of covering ranges changes."""
    return ranges.selectExpr("explode(array(ip_start, ip_end + 1)) AS point").distinct()


def _change_points_to_ranges(change_points: DataFrame) -> DataFrame:
    """Convert (point, region) rows, each marking a region's start, into ranges. A null region marks a gap."""
    return (
        with_previous(_with_block(change_points), [], ["point"], ["point", "region"])
        .filter("previous.region IS NOT NULL")
        .selectExpr(
            "previous.point AS ip_start",
            "point - 1 AS ip_end",
            "previous.region AS region",
        )
    )


def resolve_overlaps_by_latest(updates: DataFrame) -> DataFrame:
    """Flatten valid updates into non-overlapping ranges, giving precedence to the highest update_id.

    Every range is a union of at most 62 CIDR blocks and every address belongs to exactly 33,
    so joining on CIDR block scales linearly however deeply the ranges are nested.
    """
    host_bits_expr = f"explode(sequence(0, {ADDRESS_BITS})) AS bits"
    networks = (
        updates.selectExpr("*", host_bits_expr)
        .selectExpr(
            "update_id",
            "region",
            "bits",
            "shiftright(ip_start - 1, bits) + 1 AS lowest",
            "shiftright(ip_end + 1, bits) - 1 AS highest",
        )
        .filter("lowest <= highest")
        .withColumn("network", expr("explode(array(lowest, highest))"))
        .groupBy("bits", "network")
        .agg(expr("max(struct(update_id, region)) AS newest"))
    )
    change_points = (
        _boundaries(updates)
        .selectExpr("point", host_bits_expr)
        .withColumn("network", expr("shiftright(point, bits)"))
        .join(networks, ["bits", "network"], "left")
        .groupBy("point")
        .agg(expr("max(newest).region AS region"))
    )
    return materialize(_change_points_to_ranges(change_points), "corrections")


def overlay_ranges(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply `overrides` on top of the `base` ranges and merge adjacent ranges with the same region."""
    probes = _boundaries(base.unionByName(overrides)).selectExpr(
        "point", "explode(array(point - 1, point)) AS address"
    )
    probes = RegionIndex(overrides).match(
        RegionIndex(base).match(probes, "address", "old"), "address", "new"
    )
    change_points = (
        probes.groupBy("point")
        .agg(
            expr(
                "max(coalesce(new, old)) FILTER (WHERE address < point) AS region_before"
            ),
            expr("max(coalesce(new, old)) FILTER (WHERE address = point) AS region"),
        )
        .filter("region IS DISTINCT FROM region_before")
    )
    return _change_points_to_ranges(change_points.select("point", "region"))
