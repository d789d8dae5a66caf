"""Offset ranges, consumer lag and gap detection. Topic partitions may be skewed, so none is sorted in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, shiftright

from memberflow.operators.joins import join_lookup
from memberflow.operators.ordering import BLOCK, with_previous, with_running_aggregates
from memberflow.schemas import TOPIC_PARTITION_KEY, POSITION_SCHEMA
from memberflow.workspace import materialize

# The log is aggregated into pages of 256 offsets, which are sorted within blocks of 2**20 offsets.
_PAGE_BITS = 8
_BLOCK_BITS = 20


def offset_ranges(messages: DataFrame, *group_cols: str) -> DataFrame:
    """Return the half-open offset range and message count per group and topic partition."""
    return messages.groupBy(*group_cols, *TOPIC_PARTITION_KEY).agg(
        expr("min(msg_offset) AS from_offset"),
        expr("max(msg_offset) + 1 AS until_offset"),
        expr("count(*) AS messages"),
    )


def compute_offset_updates(
    messages: DataFrame, stored_offsets: DataFrame, consumer: str
) -> DataFrame:
    """Return the offset rows to upsert after a consumer at `stored_offsets` has read `messages`.

    Partitions without a stored offset get a new row, and offsets never decrease.
    """
    return (
        offset_ranges(messages)
        .join(
            stored_offsets.select(*TOPIC_PARTITION_KEY, "next_offset"),
            TOPIC_PARTITION_KEY,
            "left",
        )
        .filter("next_offset IS NULL OR until_offset > next_offset")
        .select(
            lit(consumer).alias("consumer"),
            *TOPIC_PARTITION_KEY,
            expr("until_offset AS next_offset"),
        )
    )


def stale_offsets(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the stored offsets that fall outside the retained log, with the reason in `problem`.

    The reason is `expired` (before the partition's first message), `ahead` (past its end) or `no_messages`.
    """
    problem = """CASE WHEN from_offset IS NULL THEN 'no_messages'
                      WHEN next_offset < from_offset THEN 'expired'
                      WHEN next_offset > until_offset THEN 'ahead'
                 END AS problem"""
    checked = offsets.join(
        offset_ranges(messages), TOPIC_PARTITION_KEY, "left"
    ).selectExpr(*offsets.columns, problem)
    return checked.filter("problem IS NOT NULL")


def _with_page(df: DataFrame, offset: str) -> DataFrame:
    return df.withColumn("page", shiftright(offset, _PAGE_BITS))


def _with_block(page_stats: DataFrame) -> DataFrame:
    return page_stats.withColumn(BLOCK, shiftright("first_offset", _BLOCK_BITS))


def _summarise_pages(
    messages: DataFrame, split_pages: DataFrame, part: str
) -> DataFrame:
    """Aggregate the log to one row per page, or one row per value of `part` for pages in `split_pages`.

    `part` is a SQL expression over a message and its matching `split_pages` row. Arrival time is non-decreasing
    within a partition, so the min and max timestamps belong to the first and last messages.
    """
    page_keys = [*TOPIC_PARTITION_KEY, "page"]
    paged = _with_page(messages.select(*POSITION_SCHEMA, "arrival_ts"), "msg_offset")
    return (
        join_lookup(paged, split_pages, page_keys, "left")
        .groupBy(*page_keys, expr(part).alias("part"))
        .agg(
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("min(arrival_ts) AS first_ts"),
            expr("max(arrival_ts) AS last_ts"),
            expr("count(*) AS messages"),
        )
        .drop("page", "part")
    )


def with_backlog(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Add consumer lag (`unread` and `oldest_unread_ts`) to rows of (topic, partition_id, next_offset).

    Also adds the partition's retained range as `from_offset` and `until_offset`, null if it is empty.

    Joining consumers to messages would duplicate the log for each consumer. Instead the log is
    aggregated into pages, split at consumer offsets, and one reverse running total covers all
    consumers. This produces at most one row per page plus one per distinct consumer offset.
    """
    markers = offsets.selectExpr(
        *TOPIC_PARTITION_KEY,
        "next_offset",
        "next_offset AS first_offset",
        "0L AS messages",
    ).distinct()
    split_points = collect_set("next_offset").alias("cuts")
    split_pages = (
        _with_page(offsets, "next_offset")
        .groupBy(*TOPIC_PARTITION_KEY, "page")
        .agg(split_points)
    )
    part_expr = "array_size(filter(cuts, cut -> cut <= msg_offset))"
    page_stats = materialize(
        _summarise_pages(messages, split_pages, part_expr), "pages"
    )
    retained = page_stats.groupBy(*TOPIC_PARTITION_KEY).agg(
        expr("min(first_offset) AS from_offset"),
        expr("max(last_offset) + 1 AS until_offset"),
    )
    backlog = with_running_aggregates(
        _with_block(page_stats.unionByName(markers, allowMissingColumns=True)),
        TOPIC_PARTITION_KEY,
        "first_offset",
        backwards=True,
        unread=(F.sum, "messages"),
        oldest_unread_ts=(F.min, "first_ts"),
    )
    join_keys = [*TOPIC_PARTITION_KEY, "next_offset"]
    return offsets.join(
        backlog.select(*join_keys, "unread", "oldest_unread_ts"), join_keys
    ).join(retained, TOPIC_PARTITION_KEY, "left")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the half-open offset ranges missing between consecutive messages of a partition.

    Gaps are rare, so only pages that contain one are processed at message level.
    """
    pages_with_gaps = (
        _with_page(messages, "msg_offset")
        .groupBy(*TOPIC_PARTITION_KEY, "page")
        .agg(expr("count(*) <= max(msg_offset) - min(msg_offset) AS has_hole"))
        .filter("has_hole")
    )
    part_expr = "if(has_hole, msg_offset, NULL)"
    page_stats = _with_block(
        _summarise_pages(messages, materialize(pages_with_gaps, "pages"), part_expr)
    )
    return (
        with_previous(
            page_stats,
            TOPIC_PARTITION_KEY,
            ["first_offset"],
            ["last_offset", "last_ts"],
        )
        .filter("first_offset > previous.last_offset + 1")
        .selectExpr(
            *TOPIC_PARTITION_KEY,
            "previous.last_offset + 1 AS from_offset",
            "first_offset AS until_offset",
            "first_offset - previous.last_offset - 1 AS missing",
            "previous.last_ts AS before_ts",
            "first_ts AS after_ts",
        )
    )
