"""Job that detects abandoned checkouts: order-page visits with no subsequent payment."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from memberflow.functions.time import MICROS_PER_SECOND
from memberflow.operators.archive import IS_ORDER, IS_PAGE_VISIT, IS_USER
from memberflow.operators.cleansing import IS_CLEAN, parse_messages
from memberflow.operators.membership import without_members
from memberflow.operators.spans import with_followed_flag
from memberflow.schemas import POSITION_SCHEMA
from memberflow.sinks.store import TableChange, Table
from memberflow.sources.lookups import make_member_reader
from memberflow.streaming.job import RECEIPT_COLUMNS, MicroBatch, TimedJob
from memberflow.streaming.replay import Run, replay

ABANDONED = Table(
    "abandoned",
    {
        **POSITION_SCHEMA,
        "uid": "string",
        "arrival_ts": "timestamp",
        "deadline": "timestamp",
    },
)

# Visits whose deadline has not passed, and the orders that may match them.
PENDING = Table(
    "pending_checkouts",
    {**POSITION_SCHEMA, "uid": "string", "arrived": "bigint", "is_order": "boolean"},
)

CHECKOUT_TIMEOUT_SECONDS = 15 * 60


@dataclass(frozen=True)
class AbandonedCheckouts(TimedJob):
    """Buffers each visit until its deadline has passed, then appends it if it has no matching order.

    At the end of the input, visits that have not timed out stay pending.
    """

    members: Callable[[], DataFrame] = field(repr=False)
    patience_seconds: int = CHECKOUT_TIMEOUT_SECONDS

    kept_apart = "uid IS NOT NULL"

    @property
    def lookback(self) -> int:
        return self.patience_seconds * MICROS_PER_SECOND

    def prepare(self, messages: DataFrame) -> DataFrame:
        is_checkout_event = f"{IS_USER} AND ({IS_PAGE_VISIT} OR {IS_ORDER})"
        job_cols = (
            f"if({is_checkout_event}, uid, NULL) AS uid",
            f"{IS_ORDER} AS is_order",
        )
        return parse_messages(messages).selectExpr(*RECEIPT_COLUMNS, *job_cols)

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        timeout_micros = self.lookback
        expiry_cutoff = batch.clock.complete - timeout_micros
        events = batch.rows.filter(f"uid IS NOT NULL AND {IS_CLEAN}").withColumn(
            "arrived", unix_micros("arrival_ts")
        )
        all_events = batch.remembered(PENDING).unionByName(PENDING.conform(events))

        expired = all_events.filter(f"NOT is_order AND arrived < {expiry_cutoff}")
        flagged = with_followed_flag(
            expired,
            all_events.filter("is_order"),
            "uid",
            "arrived",
            timeout_micros,
            crowded=True,
        )
        abandoned = without_members(
            flagged.filter("NOT followed"), self.members()
        ).selectExpr(
            "*",
            "timestamp_micros(arrived) AS arrival_ts",
            f"timestamp_micros(arrived + {timeout_micros}) AS deadline",
        )
        return [
            batch.conclude(
                ABANDONED, abandoned, ("deadline", batch.clock.was_complete)
            ),
            batch.remember(PENDING, events, ("arrived", expiry_cutoff)),
        ]


def stream_abandoned_checkouts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    patience_seconds: int = CHECKOUT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Report order-page visits by non-members that are not followed by a payment within 15 minutes."""
    job = AbandonedCheckouts(make_member_reader(spark, data_dir), patience_seconds)
    return replay(spark, data_dir, job, run).read(ABANDONED)
