"""Jobs that validate and mask the raw log and the archive to produce tables that are safe to share."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)

from memberflow.errors import DataQualityError
from memberflow.functions.text import (
    FIELD_SEPARATOR,
    MASKABLE_LENGTH,
    is_short_phone,
    join_fields,
    mask_phone,
    repair_user_name,
)
from memberflow.functions.time import DEFAULT_ZONE, event_day
from memberflow.operators.cleansing import (
    FIELD_COUNT,
    IS_ACCEPTED,
    IS_CLEAN,
    IS_REJECTED,
    parse_messages,
    raw_field,
    with_outcome,
)
from memberflow.operators.projection import evaluate_once
from memberflow.schemas import EVENT_FIELDS, POSITION_SCHEMA
from memberflow.sinks.files import write_lines, write_table
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.workspace import new_temp_path

_PARTITION_COLUMNS = ["outcome", "dt"]


def _with_outcome_and_day(parsed: DataFrame, zone: str) -> DataFrame:
    epoch_seconds = expr(f"if({IS_CLEAN}, event_time, unix_seconds(arrival_ts))")
    return with_outcome(parsed).withColumn("dt", event_day(epoch_seconds, zone))


def cleanse_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Parse the log into a typed event table with masked phone numbers, repaired names, day and region.

    Writes two day-partitioned tables in one pass. Valid events go to `<output>/outcome=accepted`.
    All other messages go to `<output>/outcome=quarantined` by arrival day, with their position and
    reject reason. Their content is omitted because it may contain an unmasked phone number.
    """
    parsed = parse_messages(read_table(spark, data_dir, "behavior_log"))
    enriched = load_region_index(spark, data_dir).locate(
        _with_outcome_and_day(parsed, zone), "region"
    )
    content_exprs = (
        f"if({IS_CLEAN}, {name}, NULL) AS {name}" for name in (*EVENT_FIELDS, "region")
    )
    redacted = enriched.selectExpr(
        *POSITION_SCHEMA,
        "arrival_ts",
        *content_exprs,
        "reject_reason",
        *_PARTITION_COLUMNS,
    )
    written = write_table(
        redacted.hint("rebalance", *_PARTITION_COLUMNS),
        output or new_temp_path(spark, "cleansed"),
        _PARTITION_COLUMNS,
    )
    return written.filter(IS_ACCEPTED).selectExpr(
        *POSITION_SCHEMA, "arrival_ts", *EVENT_FIELDS, "dt", "region"
    )


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid messages with their reject reason and first invalid field, omitting content.

    Accepted and quarantined counts must reconcile with the log's row count. With `strict`, any
    rejected message fails the job, after the quarantine table has been written for debugging.
    """
    output = output or new_temp_path(spark, "quarantine")
    log = read_table(spark, data_dir, "behavior_log")
    observation = Observation()
    parsed = parse_messages(log).select(
        *POSITION_SCHEMA, "reject_reason", "field_count", "bad_field"
    )
    observed = parsed.observe(observation, expr(f"count_if({IS_CLEAN}) AS accepted"))
    quarantine = write_table(observed.filter(IS_REJECTED), output)

    accepted_count = observation.get["accepted"]
    rejected_count = quarantine.count()
    total_count = log.count()
    if accepted_count + rejected_count != total_count:
        raise DataQualityError(
            f"{accepted_count} accepted and {rejected_count} rejected of {total_count} messages"
        )
    if strict and rejected_count:
        raise DataQualityError(
            f"{rejected_count} of {total_count} messages were rejected; see {output}"
        )
    return quarantine


def export_scrubbed_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Export the log as tab-separated text with masked phone numbers and exactly one line per record.

    Other fields are preserved as received. Lines are partitioned by day under
    `<output>/outcome=accepted` and validated by reading them back. Rejected messages, and those
    with a line feed outside the user name, are recorded by position and reason under
    `<output>/outcome=quarantined`.

    Downstream consumers may read `output` directly, so it is validated before the job returns. If
    `output` is omitted, lines are only accessed through the result and are validated lazily on read.
    """
    output_dir = output or new_temp_path(spark, "export")
    fields = (
        name if name in ("user_name", "phone") else raw_field(name)
        for name in EVENT_FIELDS
    )
    scrubbed = evaluate_once(
        parse_messages(read_table(spark, data_dir, "behavior_log")),
        line=join_fields(*fields),
    )
    reject_reason = coalesce(
        "reject_reason", when(col("line").contains("\n"), "line_feed")
    )
    validated = _with_outcome_and_day(
        scrubbed.withColumn("reject_reason", reject_reason), zone
    )
    output_line = when(expr(IS_CLEAN), col("line")).otherwise(
        join_fields(*POSITION_SCHEMA, "reject_reason")
    )
    written = write_lines(
        validated.select(*_PARTITION_COLUMNS, output_line.alias("line")),
        output_dir,
        _PARTITION_COLUMNS,
    )

    exported = written.filter(IS_ACCEPTED)
    separator_count = octet_length("line") - octet_length(
        replace("line", lit(FIELD_SEPARATOR))
    )
    # Spark may reorder filters, so recheck the outcome to avoid flagging the shorter quarantined lines.
    is_malformed = expr(IS_ACCEPTED) & (separator_count != FIELD_COUNT - 1)
    error_message = f"lines in {output_dir} do not have {FIELD_COUNT} fields"
    if not output:
        exported = exported.filter(
            when(is_malformed, raise_error(error_message)).otherwise(True)
        )
    elif malformed_count := exported.filter(is_malformed).count():
        raise DataQualityError(f"{malformed_count} {error_message}")
    return exported.select("dt", "line")


def scrub_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the archive, masking phone numbers, stripping line feeds from names and deduplicating rows.

    The written table keeps all other columns. `phone_status` is `masked`, `absent`, or
    `short_phone` for a number that was too short to mask and was removed.
    """
    phone = col("phone")
    status = when(length(phone) >= MASKABLE_LENGTH, "masked").when(
        is_short_phone(phone), "short_phone"
    )
    scrubbed = read_table(spark, data_dir, "user_actions").withColumns(
        {
            "user_name": repair_user_name(col("user_name")),
            "phone": mask_phone(phone),
            "phone_status": status.otherwise("absent"),
        }
    )
    written = write_table(
        scrubbed.distinct(), output or new_temp_path(spark, "archive")
    )
    return written.select("action_id", "uid", "user_name", "phone", "phone_status")
