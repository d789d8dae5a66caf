"""Shared lookups from the data directory: IP ranges, the member table and the latest arrival time."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from memberflow.operators.geo import RegionIndex
from memberflow.sources.tables import read_table


def load_region_index(spark: SparkSession, data_dir: str) -> RegionIndex:
    return RegionIndex(read_table(spark, data_dir, "ip_ranges"))


def make_member_reader(spark: SparkSession, data_dir: str) -> Callable[[], DataFrame]:
    """Return a function that reloads the member table on each call, picking up new files."""
    return partial(read_table, spark, data_dir, "vip_users")


def get_latest_arrival(spark: SparkSession, data_dir: str) -> Column:
    """Return the log's latest arrival time, used in place of the current time to make reruns deterministic."""
    micros = (
        read_table(spark, data_dir, "behavior_log")
        .selectExpr("unix_micros(max(arrival_ts))")
        .first()[0]
    )
    return timestamp_micros(lit(micros).cast("bigint"))
