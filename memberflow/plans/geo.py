"""Jobs that geolocate events by IP address and report failed or misleading lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftright, try_divide

from memberflow.errors import DataQualityError
from memberflow.functions.addresses import ip_number, network_label
from memberflow.operators.archive import IS_ORDER, IS_USER, deduplicate_actions
from memberflow.operators.cleansing import IS_REJECTED, clean_events, with_outcome
from memberflow.operators.frequent import frequent_values
from memberflow.operators.geo import RegionIndex, require_disjoint
from memberflow.operators.joins import join_lookup
from memberflow.schemas import POSITION_SCHEMA, UNKNOWN_REGION
from memberflow.sinks.files import write_table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import materialize, new_temp_path


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every archived event the region of its address, marking those that cannot be located."""
    ranges = read_table(spark, data_dir, "ip_ranges")
    require_disjoint(ranges)
    return RegionIndex(ranges).locate(
        read_table(spark, data_dir, "user_actions").select("action_id", "ip"), "region"
    )


def geo_enrich_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    fail_on_miss: bool = False,
) -> DataFrame:
    """Accept clean events whose IP address matches a known range, and quarantine unmatched ones.

    Writes `<output>/outcome=accepted` and `<output>/outcome=quarantined` in one pass. The reject
    reason is `bad_address` or `no_range`. With `fail_on_miss`, a lookup miss fails the job before
    anything is written.
    """
    events = clean_events(read_table(spark, data_dir, "behavior_log"))
    validated = (
        load_region_index(spark, data_dir)
        .resolve(events)
        .selectExpr(
            *POSITION_SCHEMA,
            "ip",
            "region",
            "CASE WHEN ip_num IS NULL THEN 'bad_address' WHEN region IS NULL THEN 'no_range' END AS reject_reason",
        )
    )
    if (
        fail_on_miss
        and (unmatched_row := validated.filter(IS_REJECTED).first()) is not None
    ):
        raise DataQualityError(f"an event cannot be located: {unmatched_row.asDict()}")
    return write_table(
        with_outcome(validated), output or new_temp_path(spark, "located"), ["outcome"]
    ).drop("outcome")


def unresolved_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and orders per /24 network for addresses missing from the IP range table."""
    events = clean_events(read_table(spark, data_dir, "behavior_log"))
    return (
        load_region_index(spark, data_dir)
        .resolve(events)
        .filter("ip_num IS NOT NULL AND region IS NULL")
        .groupBy(shiftright("ip_num", 8).alias("network"))
        .agg(
            expr("count(*) AS events"),
            expr(f"count_if({IS_ORDER}) AS orders"),
            expr("count(DISTINCT ip_num) AS addresses"),
            expr("count(DISTINCT nullif(uid, '')) AS users"),
        )
        .withColumn("network", network_label(col("network")))
    )


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter IP addresses, such as gateways and schools, that can skew a province's totals.

    Includes every address with at least `share` of all events, and none with less than `share / 2`.
    """
    events = clean_events(read_table(spark, data_dir, "behavior_log"))
    heavy_hitters = frequent_values(
        events.select(ip_number(col("ip")).alias("ip_num")), "ip_num", share
    )
    geolocated = load_region_index(spark, data_dir).match(
        heavy_hitters, "ip_num", "province"
    )
    return geolocated.fillna(UNKNOWN_REGION, ["province"]).selectExpr(
        "ip_num", "province", "occurrences AS events"
    )


def infer_network_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a province for each /24 network missing from the IP range table, from its users' other events.

    A user's home region has most of their geolocated events across the log and the archive. Each
    user of a network casts one vote for their home region. Ties are broken by ascending region name.
    """
    log_events = clean_events(read_table(spark, data_dir, "behavior_log")).select(
        "uid", "ip"
    )
    archive_events = deduplicate_actions(
        read_table(spark, data_dir, "user_actions"), "uid", "ip"
    ).drop("action_id")
    user_location_counts = materialize(
        load_region_index(spark, data_dir)
        .resolve(log_events.union(archive_events).filter(IS_USER))
        .filter("ip_num IS NOT NULL")
        .groupBy(
            "uid",
            "region",
            expr("if(region IS NULL, ip_num - ip_num % 256, NULL) AS network_start"),
        )
        .agg(expr("count(*) AS events")),
        "sightings",
    )
    geolocated = user_location_counts.filter("region IS NOT NULL")
    home_regions = geolocated.groupBy("uid").agg(
        expr("min(struct(-events, region)).region AS home")
    )
    return (
        join_lookup(
            user_location_counts.filter("region IS NULL"), home_regions, ["uid"], "left"
        )
        .groupBy("network_start", "home")
        .agg(expr("count(*) AS users"), expr("count(home) AS votes"))
        .groupBy("network_start")
        .agg(
            expr("sum(users) AS users"),
            expr("sum(votes) AS voters"),
            expr("min(struct(-votes, home)).home AS province"),
            expr("max(votes) AS votes"),
        )
        .withColumn("share", try_divide("votes", "voters"))
    )
