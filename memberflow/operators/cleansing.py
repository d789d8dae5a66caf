"""Parse raw messages into typed, scrubbed events, with a reject reason for each invalid message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from memberflow.functions.text import (
    decode_line,
    drop_trailing_separators,
    fingerprint,
    is_short_phone,
    join_fields,
    mask_phone,
    repair_user_name,
    split_fields,
    parse_integer,
)
from memberflow.functions.time import is_valid_time
from memberflow.operators.projection import evaluate_once
from memberflow.schemas import EVENT_FIELDS, ORDER_EVENT

FIELD_COUNT = len(EVENT_FIELDS)
NUMBER_FIELDS = {
    name: dtype for name, dtype in EVENT_FIELDS.items() if dtype != "string"
}

# Predicates on the output of `parse_messages`.
IS_CLEAN = "reject_reason IS NULL"
IS_REJECTED = "reject_reason IS NOT NULL"
HAS_ORDER_SHAPE = f"field_count = {FIELD_COUNT} AND event_key = '{ORDER_EVENT}'"
IS_RAW_ORDER = f"{HAS_ORDER_SHAPE} AND event_time IS NOT NULL"

# Predicate on the output of `with_outcome`.
IS_ACCEPTED = "outcome = 'accepted'"


def payload_contains(event_key: str) -> Column:
    """Return a cheap pre-filter on the raw payload that passes every message of the given event type."""
    return col("payload").cast("string").contains(event_key)


def split_messages(messages: DataFrame) -> DataFrame:
    """Replace the payload with `fields`, an array of its raw values, and `field_count`."""
    lines = messages.withColumn("payload", decode_line(col("payload")))
    lines = lines.withColumn("payload", drop_trailing_separators(col("payload")))
    split = evaluate_once(lines, fields=split_fields(col("payload")))
    return split.selectExpr("* EXCEPT (payload)", "size(fields) AS field_count")


def raw_field(name: str) -> Column:
    """Return a field's raw value from a split message, or null if the line has too few fields."""
    return expr(f"get(fields, {list(EVENT_FIELDS).index(name)})")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed and scrubbed fields, `reject_reason` and `bad_field`, without dropping any messages.

    The reason is the first failed check: `field_count` unless there are exactly 17 fields,
    `short_phone` if the phone cannot be masked, `bad_number` if a number does not parse, overflows
    its type or is an invalid event time. It is null for a clean event.
    """
    numeric_columns = {
        name: parse_integer(raw_field(name), dtype)
        for name, dtype in NUMBER_FIELDS.items()
    }
    typed = evaluate_once(split_messages(messages), **numeric_columns)
    event_time = col("event_time")
    scrubbed = typed.withColumns(
        {
            **{
                name: raw_field(name)
                for name in EVENT_FIELDS
                if name not in NUMBER_FIELDS
            },
            "user_name": repair_user_name(raw_field("user_name")),
            "phone": mask_phone(raw_field("phone")),
            "event_time": when(is_valid_time(event_time), event_time),
            "_short_phone": is_short_phone(raw_field("phone")),
        }
    )
    any_bad_number = " OR ".join(f"{name} IS NULL" for name in NUMBER_FIELDS)
    first_bad_number = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in NUMBER_FIELDS
    )
    return scrubbed.selectExpr(
        "* EXCEPT (_short_phone)",
        f"""CASE WHEN field_count != {FIELD_COUNT} THEN 'field_count'
                 WHEN _short_phone THEN 'short_phone'
                 WHEN {any_bad_number} THEN 'bad_number'
            END AS reject_reason""",
        f"""CASE WHEN field_count != {FIELD_COUNT} THEN NULL
                 WHEN _short_phone THEN 'phone'
                 {first_bad_number}
            END AS bad_field""",
    )


def clean_events(messages: DataFrame, event_key: str | None = None) -> DataFrame:
    """Return the parsed messages that pass validation, optionally filtered to one event type."""
    if event_key is None:
        return parse_messages(messages).filter(IS_CLEAN)
    return clean_events(messages.filter(payload_contains(event_key))).filter(
        col("event_key") == event_key
    )


def raw_orders(messages: DataFrame) -> DataFrame:
    """Return orders with 17 fields and a valid event time. A payment counts even if its other fields are invalid."""
    return parse_messages(messages.filter(payload_contains(ORDER_EVENT))).filter(
        IS_RAW_ORDER
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add `outcome`, so that a single write can partition rows into accepted and quarantined tables."""
    return parsed.withColumn(
        "outcome", expr(f"if({IS_CLEAN}, 'accepted', 'quarantined')")
    )


def record_fingerprint() -> Column:
    """Return a hash of all 17 fields of a clean event, for identifying exact duplicates."""
    return fingerprint(join_fields(*EVENT_FIELDS))
