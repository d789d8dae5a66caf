"""Count order-page visits in sliding windows over arrival time."""

from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

from memberflow.functions.time import MICROS_PER_SECOND, SLOT_SECONDS, arrival_slot
from memberflow.operators.cleansing import record_fingerprint


@dataclass(frozen=True)
class BurstRule:
    """Defines a burst as at least `threshold` visits in a window of `slots` slots that slides by one slot.

    With `per="user"`, visits are counted per uid. With `per="record"`, only visits that match in
    every field are counted together, which detects a device that keeps retrying the same request.
    """

    per: Literal["user", "record"] = "user"
    threshold: int = field(default=3, repr=False)
    slot_seconds: int = SLOT_SECONDS
    slots: int = 4

    def __post_init__(self):
        if self.per not in ("user", "record"):
            raise ValueError(f"per must be 'user' or 'record', not {self.per!r}")
        if min(self.threshold, self.slot_seconds, self.slots) < 1:
            raise ValueError("threshold, slot_seconds and slots must be positive")

    @property
    def window_micros(self) -> int:
        return self.slots * self.slot_seconds * MICROS_PER_SECOND

    def first_open(self, epoch_micros: int) -> int:
        """Return the start slot of the earliest window that ends after `epoch_micros`."""
        return epoch_micros // (self.slot_seconds * MICROS_PER_SECOND) - self.slots + 1

    def slot_keys(self) -> dict[str, Column]:
        """Return the grouping keys for counting clean events per slot."""
        record = record_fingerprint() if self.per == "record" else lit("")
        return {
            "uid": col("uid"),
            "record": record,
            "slot": arrival_slot("arrival_ts", self.slot_seconds),
        }

    def slot_counts(self, visits: DataFrame) -> DataFrame:
        """Pre-aggregate clean events to (uid, record, slot, visits), reducing a hot uid to one row per slot."""
        keys = (column.alias(name) for name, column in self.slot_keys().items())
        return visits.groupBy(*keys).agg(expr("count(*) AS visits"))

    def window_counts(self, slot_counts: DataFrame) -> DataFrame:
        """Sum slot counts into (uid, slot, cnt) per window, where `slot` is the window's start slot."""
        exploded = slot_counts.withColumn(
            "slot", expr(f"explode(sequence(slot - {self.slots - 1}, slot))")
        )
        return (
            exploded.groupBy("uid", "record", "slot")
            .agg(expr("sum(visits) AS cnt"))
            .drop("record")
        )

    def bursts(self, slot_counts: DataFrame) -> DataFrame:
        """Return the window counts that reach the threshold."""
        return self.window_counts(slot_counts).filter(f"cnt >= {self.threshold}")

    def covered_slots(self, slot_counts: DataFrame) -> DataFrame:
        """Return one row of (uid, slot, alerts, visits) per slot covered by any of a user's bursts.

        `alerts` is 1 where a burst window starts, and `visits` is the count for that slot alone.
        """
        per_slot_sums = (
            expr(f"sum(if(place = {offset}, visits, 0))")
            for offset in range(self.slots)
        )
        windows = (
            slot_counts.withColumn(
                "place", expr(f"explode(sequence(0, {self.slots - 1}))")
            )
            .groupBy("uid", expr("slot - place AS opening"))
            .agg(array(*per_slot_sums).alias("counts"), expr("sum(visits) AS cnt"))
        )
        return (
            windows.filter(f"cnt >= {self.threshold}")
            .selectExpr("uid", "opening", "posexplode(counts) AS (place, visits)")
            .groupBy("uid", expr("opening + place AS slot"))
            .agg(expr("count_if(place = 0) AS alerts"), expr("max(visits) AS visits"))
        )

    def window_start(self, slot: str) -> Column:
        return expr(f"timestamp_seconds({slot} * {self.slot_seconds})")

    def window_end(self, slot: str) -> Column:
        return self.window_start(f"({slot} + {self.slots})")

    def with_bounds(self, windows: DataFrame) -> DataFrame:
        """Return window counts as (uid, window_start, window_end, cnt)."""
        start = self.window_start("slot")
        end = self.window_end("slot")
        return windows.select(
            "uid", start.alias("window_start"), end.alias("window_end"), "cnt"
        )
