"""Filter and deduplicate the event archive, which is typed but unvalidated and has duplicates from reloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from memberflow.functions.time import is_valid_time
from memberflow.operators.ordering import split_skewed_keys, with_previous
from memberflow.schemas import ORDER_EVENT, PAGE_VISIT_EVENT, VIDEO_VIEW_EVENT

# Predicates that apply to both archived actions and clean events.
IS_USER = "uid != ''"
IS_ORDER = f"event_key = '{ORDER_EVENT}'"
IS_PAGE_VISIT = f"event_key = '{PAGE_VISIT_EVENT}'"
IS_VIEW = f"event_key = '{VIDEO_VIEW_EVENT}' AND video_id IS NOT NULL"

ACTION_ORDER = ["event_time", "action_id"]

# Inactivity longer than this ends a user's session.
SESSION_GAP_SECONDS = 1800


def filter_valid_times(archive: DataFrame) -> DataFrame:
    """Return the rows with a valid event time. Duplicates are kept, so use this where they do not affect the result."""
    return archive.filter(is_valid_time(col("event_time")))


def deduplicate_actions(archive: DataFrame, *columns: str) -> DataFrame:
    """Return one row of action_id and `columns` per action with a valid event time.

    Rows with the same action_id are exact duplicates, so only the requested columns need to be shuffled.
    """
    return filter_valid_times(archive).select("action_id", *columns).distinct()


def count_actions(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact count of distinct action_ids per group, as `actions`.

    The loader assigns sequential ids, so with few groups, aggregating ids into 64-bit bitmaps
    shuffles far fewer rows than deduplicating first.
    """
    return (
        df.groupBy(*keys, expr("shiftright(action_id, 6)"))
        .agg(expr("bit_or(shiftleft(1L, CAST(action_id & 63 AS int))) AS marks"))
        .groupBy(*keys)
        .agg(expr("sum(bit_count(marks)) AS actions"))
    )


def build_user_timelines(archive: DataFrame, *columns: str) -> DataFrame:
    """Return the deduplicated actions of known users, with skewed uids split into blocks for ordered processing."""
    user_actions = (
        filter_valid_times(archive)
        .filter(IS_USER)
        .select("uid", *ACTION_ORDER, *columns)
    )
    return split_skewed_keys(user_actions, "uid", ACTION_ORDER).distinct()


def with_previous_action(
    timeline: DataFrame, *columns: str, depth: int = 1
) -> DataFrame:
    """Add the lagged `columns` of each user's preceding actions to the output of `build_user_timelines`."""
    return with_previous(timeline, ["uid"], ACTION_ORDER, columns, depth)
