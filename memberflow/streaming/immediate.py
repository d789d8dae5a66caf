"""Low-latency job that emits alerts without waiting for a window to close."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit, row_number, to_timestamp, when

from memberflow.operators.archive import IS_PAGE_VISIT
from memberflow.operators.bursts import BurstRule
from memberflow.operators.cleansing import IS_CLEAN, parse_messages
from memberflow.operators.membership import prefilter_members, without_members
from memberflow.schemas import POSITION_SCHEMA
from memberflow.sinks.store import TableChange, Table
from memberflow.sources.ledger import DEFAULT_TOPICS
from memberflow.sources.lookups import make_member_reader
from memberflow.streaming.job import RECEIPT_COLUMNS, MicroBatch, TimedJob
from memberflow.streaming.replay import Run, replay

_VISIT_SCHEMA = {**POSITION_SCHEMA, "uid": "string", "arrival_ts": "timestamp"}

# An alert is retracted by upserting it with `stands` = 0, which deletes the row.
IMMEDIATE_ALERTS = Table(
    "immediate_alerts", {**_VISIT_SCHEMA, "stands": "int"}, key=list(POSITION_SCHEMA)
)

# The first few visits per group and slot that could still form a burst with a new visit.
RECENT_VISITS = Table(
    "recent_visits", {**_VISIT_SCHEMA, "record": "string", "slot": "bigint"}
)

_SEEN_WHILE_IDLE = Table("seen_in_silence", POSITION_SCHEMA)


@dataclass(frozen=True)
class ImmediateAlerts(TimedJob):
    """Alerts on the visit that brings a non-member to the burst threshold, in the batch containing it.

    If a lagging partition later delivers an earlier visit, the alert is retracted and reissued for
    the visit that now reaches the threshold. The watermark only controls state eviction.
    """

    members: Callable[[], DataFrame] = field(repr=False)
    rule: BurstRule = BurstRule("record")

    kept_apart = "uid IS NOT NULL"

    @property
    def lookback(self) -> int:
        return self.rule.window_micros

    def prepare(self, messages: DataFrame) -> DataFrame:
        key_cols = (
            when(expr(IS_PAGE_VISIT), column).alias(name)
            for name, column in self.rule.slot_keys().items()
        )
        return parse_messages(messages).select(*RECEIPT_COLUMNS, *key_cols)

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        prev_watermark = batch.clock.was_complete
        stored_visits = batch.remembered(RECENT_VISITS)
        visits = batch.rows.filter(f"uid IS NOT NULL AND {IS_CLEAN}")
        new_visits = batch.cache(RECENT_VISITS.conform(self._numbered(visits, "slot")))

        previous = self._completing(stored_visits, prev_watermark)
        current = batch.cache(
            self._completing(stored_visits.unionByName(new_visits), prev_watermark)
        )
        new_alerts = without_members(
            current.join(previous, list(POSITION_SCHEMA), "left_anti"),
            prefilter_members(current, self.members()),
        )
        retractions = previous.join(current, list(POSITION_SCHEMA), "left_anti")
        alerts = new_alerts.selectExpr("*", "1 AS stands").unionByName(
            retractions.selectExpr("*", "0 AS stands")
        )
        return [
            replace(
                batch.conclude(
                    IMMEDIATE_ALERTS, alerts, ("arrival_ts", prev_watermark)
                ),
                floor=("stands", 1),
            ),
            batch.remember(
                RECENT_VISITS,
                new_visits,
                ("slot", self.rule.first_open(batch.clock.complete)),
            ),
        ]

    def _numbered(self, visits: DataFrame, period_col: str) -> DataFrame:
        """Rank visits by arrival within each group and period, and keep the first `threshold`.

        Spark drops the rest before the shuffle, which keeps the shuffle small during traffic spikes.
        """
        window = Window.partitionBy("uid", "record", period_col).orderBy(
            "arrival_ts", *POSITION_SCHEMA
        )
        return visits.withColumn("number", row_number().over(window)).filter(
            f"number <= {self.rule.threshold}"
        )

    def _completing(self, visits: DataFrame, since: int) -> DataFrame:
        """Return visits from `since` onward that exactly reach the threshold in the window ending with their slot."""
        exploded = visits.selectExpr(
            "*", f"explode(sequence(slot, slot + {self.rule.slots - 1})) AS last_slot"
        )
        return self._numbered(exploded, "last_slot").filter(
            f"number = {self.rule.threshold} AND slot = last_slot AND unix_micros(arrival_ts) >= {since}"
        )


def stream_immediate_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "alerts",
    topics: str = DEFAULT_TOPICS,
    silence_at: str = "2024-05-05T03:57:15Z",
) -> DataFrame:
    """Alert on a non-member as soon as the third identical order-page event is read.

    To show that alerts do not wait for later input, the feed pauses at arrival time `silence_at`
    before delivering the rest. `seen_in_silence` flags the alerts read back during the pause.
    """
    run = run or Run.throwaway(spark)
    job = ImmediateAlerts(make_member_reader(spark, data_dir))
    initial_run = replace(run.afresh(), every_seconds=None, final=False, clock=None)
    store = replay(
        spark, data_dir, job, initial_run, consumer, topics, before=silence_at
    )
    seen_alerts = store.read(IMMEDIATE_ALERTS).filter(
        col("arrival_ts") < to_timestamp(lit(silence_at))
    )
    store.commit([TableChange(_SEEN_WHILE_IDLE, seen_alerts, replace=True)])

    store = replay(spark, data_dir, job, run.afresh(), consumer, topics)
    seen_alerts = store.read(_SEEN_WHILE_IDLE).selectExpr("*", "true AS seen")
    alerts = store.read(IMMEDIATE_ALERTS).join(
        seen_alerts, list(POSITION_SCHEMA), "left"
    )
    return alerts.selectExpr(*_VISIT_SCHEMA, "seen IS NOT NULL AS seen_in_silence")
