"""Jobs that maintain the IP range lookup table: validating and merging updates, and reporting their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from memberflow.functions.time import DEFAULT_ZONE
from memberflow.operators.archive import IS_ORDER, deduplicate_actions
from memberflow.operators.geo import RegionIndex
from memberflow.operators.ranges import (
    resolve_overlaps_by_latest,
    overlap_counts,
    overlay_ranges,
    range_invalid_reason,
    filter_valid_ranges,
)
from memberflow.sinks.files import write_table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path


def validate_ip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a batch of IP range updates for invalid rows and overlaps that would cause double counting.

    A valid update is a `conflict` if it overlaps an update for another region, `redundant` if it
    only overlaps updates for the same region, and `ok` otherwise.
    """
    updates = read_table(spark, data_dir, "ip_range_updates")
    valid_updates = filter_valid_ranges(updates)
    overlap_status = expr(
        "CASE WHEN overlap_cnt > agreeing THEN 'conflict' WHEN overlap_cnt > 0 THEN 'redundant' ELSE 'ok' END"
    )
    return (
        updates.join(
            overlap_counts(valid_updates, [], "overlap_cnt"), "update_id", "left"
        )
        .join(
            overlap_counts(valid_updates, ["region"], "agreeing"), "update_id", "left"
        )
        .select(
            "update_id",
            coalesce(range_invalid_reason(), overlap_status).alias("status"),
            "overlap_cnt",
        )
    )


def merge_ip_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge updates into the IP range table, resolving overlaps in favor of the latest update.

    Writes the new table to `<output>/ip_ranges.parquet` and invalid updates to `<output>/quarantine`.
    """
    output = output or new_temp_path(spark, "dictionary")
    updates = read_table(spark, data_dir, "ip_range_updates")
    write_table(
        updates.withColumn("defect", range_invalid_reason()).filter(
            "defect IS NOT NULL"
        ),
        f"{output}/quarantine",
    )
    merged = overlay_ranges(
        read_table(spark, data_dir, "ip_ranges"),
        resolve_overlaps_by_latest(filter_valid_ranges(updates)),
    )
    return write_table(merged, f"{output}/ip_ranges.parquet")


def restate_orders_after_ip_updates(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count the archived orders that the IP range updates reassign to a different province."""
    update_index = RegionIndex(
        resolve_overlaps_by_latest(
            filter_valid_ranges(read_table(spark, data_dir, "ip_range_updates"))
        )
    )
    orders = deduplicate_actions(
        read_table(spark, data_dir, "user_actions").filter(IS_ORDER), "event_time", "ip"
    )
    geolocated = (
        load_region_index(spark, data_dir)
        .place(orders, zone)
        .withColumnRenamed("province", "old_province")
    )
    return (
        update_index.match(geolocated, "ip_num", "new_province")
        .filter("new_province != old_province")
        .groupBy("dt", "old_province", "new_province")
        .agg(expr("count(*) AS orders"))
    )
