"""Jobs that expose each log processing stage as a table, for debugging why a message was counted or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from memberflow.functions.text import decode_line, join_fields
from memberflow.functions.time import DEFAULT_ZONE, event_day, local_day
from memberflow.operators.cleansing import (
    FIELD_COUNT,
    clean_events,
    parse_messages,
    raw_field,
    raw_orders,
    split_messages,
)
from memberflow.schemas import (
    DAY_PROVINCE_KEY,
    EVENT_FIELDS,
    ORDER_EVENT,
    POSITION_SCHEMA,
)
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table

_IS_COMPLETE = f"field_count = {FIELD_COUNT}"


def _read_decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log").withColumn(
        "line", decode_line(col("payload"))
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its payload decoded as text. Phone numbers are not masked."""
    return _read_decoded_log(spark, data_dir).drop("payload")


def split_join_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's field count and its line without trailing empty fields. Phone numbers are not masked."""
    split_log = split_messages(read_table(spark, data_dir, "behavior_log"))
    return split_log.select(
        *POSITION_SCHEMA, "field_count", join_fields("fields").alias("line")
    )


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that have exactly 17 fields. Phone numbers are not masked."""
    return (
        split_messages(_read_decoded_log(spark, data_dir))
        .filter(_IS_COMPLETE)
        .select(*POSITION_SCHEMA, "line")
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed fields and reject reason of every 17-field line. Invalid values become null."""
    parsed = parse_messages(read_table(spark, data_dir, "behavior_log"))
    return parsed.filter(_IS_COMPLETE).selectExpr(
        *POSITION_SCHEMA, *EVENT_FIELDS, "reject_reason"
    )


def masked_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the masked phone number of every 17-field line, or null if it is too short to mask."""
    parsed = parse_messages(read_table(spark, data_dir, "behavior_log"))
    return parsed.filter(_IS_COMPLETE).select(*POSITION_SCHEMA, "uid", "phone")


def repaired_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired user name of every 17-field line and the number of line feeds removed."""
    parsed = parse_messages(read_table(spark, data_dir, "behavior_log"))
    removed_count = length(raw_field("user_name")) - length("user_name")
    return parsed.filter(_IS_COMPLETE).select(
        *POSITION_SCHEMA, "uid", "user_name", removed_count.alias("line_feeds")
    )


def filter_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages counted as orders, with a reject reason for any that would fail full validation."""
    orders = raw_orders(read_table(spark, data_dir, "behavior_log"))
    return orders.select(
        *POSITION_SCHEMA, "arrival_ts", "uid", "ip", "event_time", "reject_reason"
    )


def filter_event_key(
    spark: SparkSession, data_dir: str, *, event_key: str = ORDER_EVENT
) -> DataFrame:
    """Return the clean events that match `event_key` exactly."""
    events = clean_events(read_table(spark, data_dir, "behavior_log"), event_key)
    return events.selectExpr(*POSITION_SCHEMA, "arrival_ts", *EVENT_FIELDS)


def event_days(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the local event day and arrival day of each clean event."""
    return clean_events(read_table(spark, data_dir, "behavior_log")).select(
        *POSITION_SCHEMA,
        "event_time",
        event_day("event_time", zone).alias("dt"),
        local_day(col("arrival_ts"), zone).alias("arrival_dt"),
    )


def project_day_region(
    spark: SparkSession, data_dir: str, *, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return the day and province under which each order is aggregated."""
    orders = raw_orders(read_table(spark, data_dir, "behavior_log"))
    return (
        load_region_index(spark, data_dir)
        .place(orders, zone)
        .select(*POSITION_SCHEMA, *DAY_PROVINCE_KEY)
    )
