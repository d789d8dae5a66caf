"""Recovery of quarantined messages whose formatting errors can be repaired unambiguously."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, rtrim, trim, when

from memberflow.functions.text import decode_line, is_short_phone, join_fields
from memberflow.functions.time import DEFAULT_ZONE
from memberflow.operators.cleansing import (
    FIELD_COUNT,
    IS_CLEAN,
    IS_REJECTED,
    NUMBER_FIELDS,
    parse_messages,
    raw_field,
    split_messages,
)
from memberflow.operators.geo import RegionIndex
from memberflow.operators.joins import join_lookup
from memberflow.schemas import DAY_PROVINCE_KEY, EVENT_FIELDS, POSITION_SCHEMA
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import WorkingTable, new_temp_path

_REJECT_SCHEMA = {**POSITION_SCHEMA, "reject_reason": "string"}

# A streaming job's quarantine table, extended with the reject reason that remains after repair.
REVIEWED_QUARANTINE = Table(
    "quarantine", {**_REJECT_SCHEMA, "remaining_reason": "string"}
)
RECOVERED_EVENTS = Table(
    "recovered_events",
    {**_REJECT_SCHEMA, **EVENT_FIELDS, "dt": "date", "province": "string"},
)


def repair_messages(messages: DataFrame) -> DataFrame:
    """Repair recoverable formatting errors in each payload without imputing values.

    Trailing whitespace is stripped. If the field count is correct, numeric fields are also trimmed,
    too-short phone numbers are cleared, and 13-digit millisecond event times are truncated to seconds.
    """

    def repair_field(name: str) -> Column:
        value = trim(raw_field(name)) if name in NUMBER_FIELDS else raw_field(name)
        if name == "phone":
            return when(is_short_phone(value), "").otherwise(value)
        return (
            regexp_replace(value, r"\A([0-9]{10})[0-9]{3}\z", "$1")
            if name == "event_time"
            else value
        )

    tokenized = split_messages(
        messages.withColumn(
            "payload", rtrim(decode_line(col("payload")), lit(" \t\r\n"))
        )
    )
    line = when(
        col("field_count") == FIELD_COUNT, join_fields(*map(repair_field, EVENT_FIELDS))
    )
    return tokenized.withColumn(
        "payload", line.otherwise(join_fields("fields")).cast("binary")
    ).select(*messages.columns)


def recover_quarantine(
    store: Store, log: DataFrame, regions: RegionIndex, zone: str = DEFAULT_ZONE
) -> None:
    """Move quarantined messages that are valid after repair to the recovered events table in one commit.

    Messages that have expired from the log stay in quarantine.
    """
    quarantine = store.read(REVIEWED_QUARANTINE)
    rejects = quarantine.selectExpr(*POSITION_SCHEMA, "reject_reason AS first_reason")
    parsed = regions.place(
        parse_messages(
            repair_messages(join_lookup(log, rejects, list(POSITION_SCHEMA), "inner"))
        ),
        zone,
    )
    event_exprs = (
        f"if({IS_CLEAN}, {name}, NULL) AS {name}"
        for name in (*EVENT_FIELDS, *DAY_PROVINCE_KEY)
    )
    staging_table = WorkingTable(log.sparkSession, "repaired")
    reprocessed = staging_table.write(
        parsed.selectExpr(
            *POSITION_SCHEMA,
            *event_exprs,
            "reject_reason AS remaining_reason",
            "first_reason AS reject_reason",
        )
    )
    expired = quarantine.join(
        reprocessed, list(POSITION_SCHEMA), "left_anti"
    ).selectExpr(*_REJECT_SCHEMA, "reject_reason AS remaining")
    unrecovered = REVIEWED_QUARANTINE.conform(
        reprocessed.filter("remaining_reason IS NOT NULL")
    ).union(expired)
    recovered = reprocessed.filter("remaining_reason IS NULL")
    store.commit(
        [
            TableChange(RECOVERED_EVENTS, recovered),
            TableChange(REVIEWED_QUARANTINE, unrecovered, replace=True),
        ]
    )
    staging_table.remove()


def recover_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Reprocess quarantined messages, recovering events that have repairable formatting errors.

    `output` may point to a stopped streaming job's tables. In a new directory, the quarantine is first
    seeded with all rejects from the log. Recovered messages have a null `remaining_reason`.
    """
    log = read_table(spark, data_dir, "behavior_log")
    store = ParquetStore(spark, output or new_temp_path(spark, "recovery"))
    rejects = (
        parse_messages(log)
        .filter(IS_REJECTED)
        .withColumn("remaining_reason", col("reject_reason"))
    )
    store.seed(TableChange(REVIEWED_QUARANTINE, rejects))
    recover_quarantine(store, log, load_region_index(spark, data_dir), zone)

    events = store.read(RECOVERED_EVENTS).select(
        *_REJECT_SCHEMA, "uid", "phone", "event_key", "event_time", *DAY_PROVINCE_KEY
    )
    return store.read(REVIEWED_QUARANTINE).unionByName(events, allowMissingColumns=True)
