"""Jobs that alert on non-members who repeatedly open the order page without paying."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from memberflow.functions.time import HOUR_SECONDS
from memberflow.operators.archive import IS_PAGE_VISIT, IS_USER
from memberflow.operators.bursts import BurstRule
from memberflow.operators.cleansing import IS_CLEAN, parse_messages
from memberflow.operators.cooldown import apply_cooldown
from memberflow.operators.membership import (
    prefilter_members,
    with_membership,
    without_members,
)
from memberflow.sinks.store import TableChange, Table
from memberflow.sources.ledger import DEFAULT_TOPICS
from memberflow.sources.lookups import make_member_reader
from memberflow.streaming.job import RECEIPT_COLUMNS, MicroBatch, TimedJob
from memberflow.streaming.replay import Run, replay

ALERTS = Table(
    "alerts",
    {
        "uid": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "cnt": "bigint",
    },
)
NOTICES = Table(
    "notices",
    {
        "uid": "string",
        "window_end": "timestamp",
        "cnt": "bigint",
        "notice_no": "bigint",
    },
)

# Visit counts for the time slots that still belong to an open window.
OPEN_SLOTS = Table(
    "open_slots",
    {"uid": "string", "record": "string", "slot": "bigint", "visits": "bigint"},
)
COOLDOWNS = Table(
    "pauses", {"uid": "string", "last_slot": "bigint", "notices": "bigint"}, key=["uid"]
)


@dataclass(frozen=True)
class BurstAlerts(TimedJob):
    """Appends an alert for each burst of visits by a non-member once its window has closed.

    `members` is called for every batch, so new members are picked up without a restart.
    """

    members: Callable[[], DataFrame] = field(repr=False)
    rule: BurstRule = BurstRule()

    @property
    def lookback(self) -> int:
        return self.rule.window_micros

    def end_of_input(self, latest: int) -> int:
        return latest + self.rule.window_micros

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_visit = expr(IS_PAGE_VISIT)
        key_cols = (
            when(is_visit, column).alias(name)
            for name, column in self.rule.slot_keys().items()
        )
        return parse_messages(messages).select(*RECEIPT_COLUMNS, *key_cols)

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        prev_open_slot, first_open_slot = map(
            self.rule.first_open, (batch.clock.was_complete, batch.clock.complete)
        )
        visits = batch.rows.filter(f"uid IS NOT NULL AND {IS_CLEAN}")
        new_counts = OPEN_SLOTS.conform(visits.withColumnRenamed("messages", "visits"))
        state_update = batch.remember(OPEN_SLOTS, new_counts, ("slot", first_open_slot))
        if first_open_slot == prev_open_slot and not batch.clock.reopened:
            return [state_update]
        bursts = self.rule.bursts(batch.remembered(OPEN_SLOTS).unionByName(new_counts))
        closed_bursts = batch.cache(
            bursts.filter(f"slot >= {prev_open_slot} AND slot < {first_open_slot}")
        )
        return [
            state_update,
            *self.report(
                closed_bursts, prefilter_members(closed_bursts, self.members()), batch
            ),
        ]

    def report(
        self, bursts: DataFrame, members: DataFrame, batch: MicroBatch
    ) -> list[TableChange]:
        """Return the table changes for bursts whose windows have just closed."""
        return [
            _finalize_closed_windows(
                batch, ALERTS, self.rule.with_bounds(without_members(bursts, members))
            )
        ]


def _finalize_closed_windows(
    batch: MicroBatch, table: Table, df: DataFrame
) -> TableChange:
    return batch.conclude(table, df, ("window_end", batch.clock.was_complete + 1))


class PointInTimeAlerts(BurstAlerts):
    """Checks membership as of each window's end, so that a replay raises the same alerts."""

    def report(
        self, bursts: DataFrame, members: DataFrame, batch: MicroBatch
    ) -> list[TableChange]:
        flagged_bursts = with_membership(
            self.rule.with_bounds(bursts), members, at=col("window_end")
        )
        return [
            _finalize_closed_windows(
                batch, ALERTS, flagged_bursts.filter("NOT is_member")
            )
        ]


@dataclass(frozen=True)
class CooldownAlerts(BurstAlerts):
    """Rate-limits alerts per user: each alert sent starts a cooldown that suppresses further alerts."""

    pause_seconds: int = field(default=HOUR_SECONDS, repr=False)

    def __post_init__(self):
        if self.rule.per != "user" or self.pause_seconds < 1:
            raise ValueError(
                "a cooldown needs alerts per user and a pause of at least a second"
            )

    def report(
        self, bursts: DataFrame, members: DataFrame, batch: MicroBatch
    ) -> list[TableChange]:
        alerts = batch.cache(without_members(bursts.filter(IS_USER), members))
        is_reprocessing = batch.clock.reopened
        state = batch.store.read(COOLDOWNS)
        if is_reprocessing:
            valid_notices = batch.store.read(NOTICES).filter(
                f"unix_micros(window_end) <= {batch.clock.was_complete}"
            )
            slot_expr = f"unix_seconds(window_end) DIV {self.rule.slot_seconds} - {self.rule.slots} AS slot"
            state = _compute_cooldowns(
                valid_notices.selectExpr("uid", slot_expr, "notice_no")
            )

        sent_alerts = batch.cache(
            apply_cooldown(
                alerts, state, math.ceil(self.pause_seconds / self.rule.slot_seconds)
            )
        )
        cooldowns = _compute_cooldowns(sent_alerts)
        if is_reprocessing:
            cooldowns = cooldowns.unionByName(
                state.join(sent_alerts, "uid", "left_anti")
            )
        notices = sent_alerts.withColumn("window_end", self.rule.window_end("slot"))
        return [
            _finalize_closed_windows(batch, NOTICES, notices),
            TableChange(COOLDOWNS, cooldowns, replace=is_reprocessing),
        ]


def _compute_cooldowns(sent_alerts: DataFrame) -> DataFrame:
    return sent_alerts.groupBy("uid").agg(
        expr("max(slot) AS last_slot"), expr("max(notice_no) AS notices")
    )


def repeat_checkout_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "alerts",
    topics: str = DEFAULT_TOPICS,
    threshold: int = 3,
) -> DataFrame:
    """Alert on non-members who send an identical order-page event three times in 20 seconds.

    Windows slide every five seconds, so one burst may raise up to four alerts.
    """
    job = BurstAlerts(
        make_member_reader(spark, data_dir), BurstRule("record", threshold)
    )
    return replay(spark, data_dir, job, run, consumer, topics).read(ALERTS)


def repeat_checkout_alerts_per_user(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "alerts",
    topics: str = DEFAULT_TOPICS,
    threshold: int = 3,
) -> DataFrame:
    """Alert on non-members who open the order page three or more times in 20 seconds."""
    job = BurstAlerts(make_member_reader(spark, data_dir), BurstRule("user", threshold))
    return replay(spark, data_dir, job, run, consumer, topics).read(ALERTS)


def stream_alerts_live_membership(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, threshold: int = 3
) -> DataFrame:
    """Alert on bursts from users who were not members at the time, even if they have joined since."""
    job = PointInTimeAlerts(
        make_member_reader(spark, data_dir), BurstRule("user", threshold)
    )
    return replay(spark, data_dir, job, run).read(ALERTS)


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    threshold: int = 3,
    pause_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Emit at most one burst notice per non-member per hour, numbering each user's notices."""
    job = CooldownAlerts(
        make_member_reader(spark, data_dir), BurstRule("user", threshold), pause_seconds
    )
    return replay(spark, data_dir, job, run).read(NOTICES)
