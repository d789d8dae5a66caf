"""Stored consumer offsets, and filters that select a consumer's unread messages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from memberflow.operators.joins import join_lookup
from memberflow.schemas import TOPIC_PARTITION_KEY

# Consumer names under which the four core jobs store their offsets.
JOB_CONSUMERS = ("orders", "new_members", "activity", "alerts")

# Topics that a consumer subscribes to when it has no stored offsets.
DEFAULT_TOPICS = "app_log,web_log"

# Maximum number of topics to list in a pushdown filter.
_MAX_LISTED_TOPICS = 100


def parse_topics(topics: str) -> list[str]:
    """Parse a comma-separated list into sorted, distinct topic names."""
    names = sorted({name.strip() for name in topics.split(",")} - {""})
    if not names:
        raise ValueError("the topic list names no topic")
    return names


def get_stored_offsets(ledger: DataFrame, consumer: str) -> DataFrame:
    """Return a consumer's ledger rows, which hold the next offset to read for each partition."""
    return ledger.filter(col("consumer") == consumer)


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages from only the partitions in `offsets`, starting at each partition's next_offset."""
    return _filter_unread(
        messages.filter(_build_pushdown_filter(offsets)), offsets, "inner"
    )


def _filter_unread(messages: DataFrame, offsets: DataFrame, how: str) -> DataFrame:
    joined_df = join_lookup(
        messages,
        offsets.select(*TOPIC_PARTITION_KEY, "next_offset"),
        TOPIC_PARTITION_KEY,
        how,
    )
    return joined_df.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
        "next_offset"
    )


def _build_pushdown_filter(offsets: DataFrame) -> Column:
    """Build a predicate on topic and minimum offset, so the scan skips offsets consumed in all partitions."""
    min_offsets = (
        offsets.groupBy("topic").min("next_offset").take(_MAX_LISTED_TOPICS + 1)
    )
    if len(min_offsets) > _MAX_LISTED_TOPICS:
        return lit(True)
    topic_filters = (
        (col("topic") == topic) & (col("msg_offset") >= offset)
        for topic, offset in min_offsets
    )
    return reduce(or_, topic_filters, lit(False))


@dataclass(frozen=True)
class Subscription:
    """The messages to consume: only the partitions in `offsets` if given, else `topics`, else all topics.

    If `assigned` is False, the offsets only record progress in the listed partitions, and the
    topics' other partitions are read from the earliest offset.
    """

    offsets: DataFrame | None = None
    topics: Sequence[str] | None = None
    assigned: bool = True

    @property
    def is_fixed(self) -> bool:
        return self.offsets is not None and self.assigned

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to the subscribed messages."""
        if self.is_fixed:
            return filter_from_offsets(messages, self.offsets)
        if self.topics is not None:
            messages = messages.filter(col("topic").isin(*self.topics))
        return (
            messages
            if self.offsets is None
            else _filter_unread(messages, self.offsets, "left")
        )


def select_for_subscriptions(
    messages: DataFrame, subscriptions: Mapping[str, Subscription]
) -> DataFrame:
    """Return the messages that match any subscription, using a single join for all subscriptions.

    Each key names a new column that counts how many times that subscription's `select` returns the message.
    """
    predicates = []
    offsets = []
    offset_aggs = []
    match_counts = {}
    for name, subscription in subscriptions.items():
        if subscription.is_fixed:
            predicate = _build_pushdown_filter(subscription.offsets)
        else:
            predicate = (
                lit(True)
                if subscription.topics is None
                else col("topic").isin(*subscription.topics)
            )
        count_expr = "1"
        if subscription.offsets is not None:
            offsets.append(
                subscription.offsets.selectExpr(
                    *TOPIC_PARTITION_KEY, f"next_offset AS {name}_from", f"1 AS {name}"
                )
            )
            offset_aggs += [
                expr(f"min({name}_from) AS {name}_from"),
                expr(f"sum({name}) AS {name}"),
            ]
            default_count = 0 if subscription.is_fixed else 1
            count_expr = f"if({name}_from IS NULL OR msg_offset >= {name}_from, coalesce({name}, {default_count}), 0)"
        predicates.append(predicate)
        match_counts[name] = when(predicate, expr(count_expr)).otherwise(0)

    df = messages.filter(reduce(or_, predicates))
    if offsets:
        all_offsets = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), offsets
        )
        df = join_lookup(
            df,
            all_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(*offset_aggs),
            TOPIC_PARTITION_KEY,
            "left",
        )
    return (
        df.withColumns(match_counts)
        .filter(" OR ".join(f"{name} > 0" for name in match_counts))
        .select(*messages.columns, *match_counts)
    )
