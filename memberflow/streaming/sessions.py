"""Streaming job that groups each user's events into sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from memberflow.functions.time import DAY_SECONDS
from memberflow.operators.archive import (
    IS_ORDER,
    IS_PAGE_VISIT,
    IS_USER,
    SESSION_GAP_SECONDS,
)
from memberflow.operators.cleansing import IS_CLEAN, parse_messages
from memberflow.operators.joins import join_lookup
from memberflow.operators.spans import compute_covering_ranges, merge_spans
from memberflow.sinks.store import TableChange, Table
from memberflow.streaming.job import RECEIPT_COLUMNS, MicroBatch, LogJob
from memberflow.streaming.replay import Run, replay

_COUNT_COLUMNS = ["events", "page_visits", "orders"]

SESSIONS = Table(
    "sessions",
    {
        "uid": "string",
        "session_start": "bigint",
        "session_end": "bigint",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
    key=["uid", "session_start"],
    sorted_by="session_end",
)


@dataclass(frozen=True)
class Sessionizer(LogJob):
    """Merges each batch into the stored sessions of the affected users and days.

    Spark's session windows require a watermark and drop late data. Here, even an event that is
    a week late still extends its session or merges two sessions.
    """

    gap_seconds: int = SESSION_GAP_SECONDS

    measures = {
        "session_start": "min",
        "session_end": "max",
        "page_visits": "count_if",
        "orders": "count_if",
    }

    def prepare(self, messages: DataFrame) -> DataFrame:
        # A period is too short to contain a session gap, so a user's events in it form one partial session.
        return parse_messages(messages).selectExpr(
            *RECEIPT_COLUMNS,
            "uid",
            f"event_time DIV {self.gap_seconds + 1} AS period",
            "event_time AS session_start",
            "event_time AS session_end",
            f"{IS_PAGE_VISIT} AS page_visits",
            f"{IS_ORDER} AS orders",
        )

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        new_events = batch.rows.filter(f"{IS_USER} AND {IS_CLEAN}").withColumnRenamed(
            "messages", "events"
        )
        # After aggregating across partitions, even the most active user has only 48 partial sessions per day.
        partial_sessions = new_events.groupBy("uid", "period").agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
        )
        if not batch.store.holds(SESSIONS):
            return [TableChange(SESSIONS, self._merge(partial_sessions))]

        candidate_sessions = batch.store.read(SESSIONS, self._within_reach(new_events))
        stored_sessions = batch.cache(
            join_lookup(
                candidate_sessions,
                new_events.select("uid").distinct(),
                ["uid"],
                "left_semi",
            )
        )
        merged_sessions = self._merge(
            stored_sessions.unionByName(partial_sessions.drop("period"))
        )
        # A stored session whose key no longer appears was merged into another, and is deleted by
        # writing it with zero events. Sessions with no new events are not rewritten.
        previous_sessions = stored_sessions.selectExpr(
            *SESSIONS.key, "events AS stored_events", "session_end AS stored_end"
        )
        changed_sessions = (
            merged_sessions.join(previous_sessions, SESSIONS.key, "full")
            .withColumn("session_end", coalesce("session_end", "stored_end"))
            .fillna(0, _COUNT_COLUMNS)
            .filter("events IS DISTINCT FROM stored_events")
        )
        return [TableChange(SESSIONS, changed_sessions, floor=("events", 1))]

    def _within_reach(self, arrived: DataFrame) -> str:
        """Build a SQL predicate for the sessions that new events may extend. `session_end` never decreases."""
        gap = self.gap_seconds
        predicates = (
            f"(session_end >= {first_day * DAY_SECONDS - gap} AND session_start < {(last_day + 1) * DAY_SECONDS + 2 * gap})"
            for first_day, last_day in compute_covering_ranges(
                arrived, f"session_start DIV {DAY_SECONDS}"
            )
        )
        return " OR ".join(predicates) or "false"

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        return merge_spans(
            partial_sessions,
            ["uid"],
            "session_start",
            "session_end",
            self.gap_seconds,
            _COUNT_COLUMNS,
        )


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Maintain a table of user sessions with their event, order page visit and paid order counts."""
    return replay(spark, data_dir, Sessionizer(gap_seconds), run).read(SESSIONS)
