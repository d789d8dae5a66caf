"""Live order job that maintains running totals and publishes a snapshot of them every midnight."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    greatest,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from memberflow.functions.time import (
    DEFAULT_ZONE,
    MICROS_PER_SECOND,
    day_start,
    is_settled,
    local_day,
    day_start_epoch_seconds,
)
from memberflow.schemas import DAY_PROVINCE_KEY, TOTALS_SCHEMA
from memberflow.sinks.store import TableChange, Store, Table
from memberflow.sources.ledger import DEFAULT_TOPICS
from memberflow.sources.lookups import load_region_index
from memberflow.sources.tables import read_table
from memberflow.streaming.counters import OrderCounter, add_to_totals
from memberflow.streaming.job import MicroBatch, Clock, TimedJob
from memberflow.streaming.replay import Run, replay

PUBLICATIONS = Table(
    "publications",
    {"as_of": "date", **TOTALS_SCHEMA, "added": "bigint", "status": "string"},
)

# Order counts, grouped by the first publication that includes them.
_ORDER_INTAKE = Table(
    "order_intake", {"as_of": "date", **TOTALS_SCHEMA}, key=["as_of", *DAY_PROVINCE_KEY]
)

_EPOCH = date(1970, 1, 1)


class PublishingOrderCounter(OrderCounter, TimedJob):
    """Counts raw orders, and at each local midnight publishes the totals of those that arrived before it.

    A total is `recent` until 48 hours after the start of its day, and `aged` from then on.
    """

    lookback = None

    def end_of_input(self, latest: int) -> int:
        """Return the midnight at which the day of the latest arrival becomes `aged`."""
        return self._midnight(self._day(latest) + 2)

    def next_due(self, clock: Clock) -> int:
        return self._midnight(self._day(clock.complete) + 1)

    def derived_columns(self) -> dict[str, Column]:
        as_of = when(
            col("is_order"), date_add(local_day(col("arrival_ts"), self.zone), 1)
        )
        return {**super().derived_columns(), "as_of": as_of}

    def changes(self, batch: MicroBatch) -> list[TableChange]:
        orders = batch.rows.filter("is_order")
        intake = batch.store.read(_ORDER_INTAKE)
        changes = [
            *super().changes(batch),
            TableChange(
                _ORDER_INTAKE, add_to_totals(intake, orders, _ORDER_INTAKE.key)
            ),
        ]
        first_day = self._day(batch.clock.was_complete) + 1
        last_day = self._day(batch.clock.complete)
        if first_day <= last_day or batch.clock.reopened:
            intake = intake.unionByName(
                _ORDER_INTAKE.conform(orders.withColumnRenamed("messages", "cnt"))
            )
            changes.append(
                batch.conclude(
                    PUBLICATIONS,
                    self._publish(intake, first_day, last_day),
                    ("as_of", first_day),
                )
            )
        return changes

    def _publish(self, intake: DataFrame, first_day: int, last_day: int) -> DataFrame:
        """Build the publications for epoch days `first_day` through `last_day`, forward-filling unchanged totals."""
        running_total_window = Window.partitionBy(*DAY_PROVINCE_KEY).orderBy("day")
        is_aged = is_settled("dt", day_start("as_of", self.zone), self.zone)
        return (
            intake.groupBy(unix_date("as_of").alias("day"), *DAY_PROVINCE_KEY)
            .agg(expr("sum(cnt) AS rise"))
            .withColumns(
                {
                    "cnt": F.sum("rise").over(running_total_window),
                    "from_day": greatest("day", lit(first_day)),
                    "to_day": least(
                        lead("day").over(running_total_window) - 1, lit(last_day)
                    ),
                }
            )
            .filter("from_day <= to_day")
            .selectExpr("*", "explode(sequence(from_day, to_day)) AS shown")
            .selectExpr(
                "*",
                "date_from_unix_date(shown) AS as_of",
                "if(shown = day, rise, 0) AS added",
            )
            .withColumn("status", when(is_aged, "aged").otherwise("recent"))
        )

    def _day(self, epoch_micros: int) -> int:
        return (
            datetime.fromtimestamp(
                max(epoch_micros, 0) // MICROS_PER_SECOND, ZoneInfo(self.zone)
            ).date()
            - _EPOCH
        ).days

    def _midnight(self, epoch_day: int) -> int:
        return (
            day_start_epoch_seconds(_EPOCH + timedelta(epoch_day), self.zone)
            * MICROS_PER_SECOND
        )


def read_latest_publication(
    store: Store, status: Literal["aged", "recent"]
) -> DataFrame:
    """Return the aged or recent totals from the latest midnight publication."""
    publications = store.read(PUBLICATIONS)
    as_of = publications.agg(F.max("as_of")).first()[0]
    return publications.filter((col("as_of") == lit(as_of)) & (col("status") == status))


def stream_publish_order_totals(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    consumer: str = "orders",
    topics: str = DEFAULT_TOPICS,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Run the order job, publishing its aged and recent totals every midnight, even if the stream is idle.

    `added` counts the orders not included in any earlier publication. A final run without its own
    clock advances time until the last day in the log is `aged`.
    """
    run = run or Run.throwaway(spark)
    job = PublishingOrderCounter(load_region_index(spark, data_dir), zone)
    if run.final and run.clock is None:
        latest_arrival = (
            read_table(spark, data_dir, "behavior_log")
            .selectExpr("unix_micros(max(arrival_ts))")
            .first()[0]
        )
        run = replace(
            run,
            clock=lambda: job.end_of_input(latest_arrival or 0) // MICROS_PER_SECOND,
        )
    return replay(spark, data_dir, job, run, consumer, topics).read(PUBLICATIONS)
