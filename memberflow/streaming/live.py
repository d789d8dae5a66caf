"""Production deployment of the four core jobs, streaming from a broker into a database."""

import tempfile
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from threading import Event
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from memberflow.functions.time import DEFAULT_ZONE, SLOT_SECONDS, is_settled, local_day
from memberflow.operators.bursts import BurstRule
from memberflow.operators.geo import RegionIndex, require_disjoint
from memberflow.operators.offsets import stale_offsets
from memberflow.schemas import INPUT_TABLES, TOPIC_PARTITION_KEY
from memberflow.sinks.jdbc_store import JdbcConfig, JdbcStore
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import LEDGER, TableChange, Store, Table
from memberflow.sources.ledger import (
    DEFAULT_TOPICS,
    JOB_CONSUMERS,
    get_stored_offsets,
    parse_topics,
)
from memberflow.sources.lookups import make_member_reader
from memberflow.sources.streams import FileLog, MessageSource
from memberflow.sources.tables import (
    empty_table,
    read_table,
    read_table_if_present,
    table_path,
)
from memberflow.streaming.alerts import ALERTS, BurstAlerts
from memberflow.streaming.consumer import Consumer, Reader, run_consumers
from memberflow.streaming.counters import (
    ORDER_TOTALS,
    TOTALS_BY_JOB,
    AllCounters,
    EventCounter,
    NewMemberCounter,
)
from memberflow.streaming.publications import PublishingOrderCounter
from memberflow.streaming.replay import Run
from memberflow.streaming.shared import SharedReader
from memberflow.workspace import materialize, new_temp_path

# Offsets that were migrated despite being inconsistent with the retained log.
STALE_OFFSETS = Table("stale_offsets", {**LEDGER.columns, "problem": "string"})

# Tables of the legacy service.
_OLD_TOTALS, _OLD_ALERTS, _OLD_LEDGER, _MEMBERS = (
    Table(name, INPUT_TABLES[name])
    for name in ("region_totals", "unpaid_alerts", "offset_ledger", "vip_users")
)


@dataclass(frozen=True)
class Deployment:
    """Runs the order, new-member, activity and alert jobs, each with its own offsets, state and tables.

    `data_dir` contains the IP range lookup table. `open_store` returns the store for a job name.
    `members` reloads the member table. `jobs` allows splitting the jobs across several applications.
    `clock` returns the time in epoch seconds, so windows close and days age while the stream is idle.
    If `ledger` is given, new jobs start from its offsets with empty tables. With `shared_read`, the
    three counter jobs share one checkpoint, and the log files are read and parsed once for all three.
    """

    spark: SparkSession
    data_dir: str
    source: MessageSource
    open_store: Callable[[str], Store]
    members: Callable[[], DataFrame]
    state_dir: str
    topics: str = DEFAULT_TOPICS
    zone: str = DEFAULT_ZONE
    every_seconds: int = SLOT_SECONDS
    jobs: Sequence[str] = JOB_CONSUMERS
    clock: Callable[[], float] | None = time.time
    ledger: DataFrame | None = None
    strict: bool = False
    shared_read: bool = False

    def take_over(
        self, totals: DataFrame, alerts: DataFrame, ledger: DataFrame
    ) -> DataFrame:
        """Migrate a legacy service's order totals, alerts and offsets, and return the stale offsets.

        Each job's results and offsets are seeded in one commit, and only if its store is new, so
        the migration is idempotent. Migrated alerts have a uid but no window.
        """
        stores = {job: self.open_store(job) for job in self.jobs}
        if new_jobs := [job for job, store in stores.items() if store.version == 0]:
            offsets = LEDGER.conform(ledger).filter(col("consumer").isin(new_jobs))
            topics = [
                row.topic for row in offsets.select("topic").distinct().collect()
            ] or parse_topics(self.topics)
            stale = materialize(
                stale_offsets(offsets, self.source.retained(self.spark, topics)),
                "stale-offsets",
            )
            legacy_alerts = empty_table(self.spark, ALERTS.columns).unionByName(
                alerts.select("uid"), True
            )
            result_changes = {
                "orders": [TableChange(ORDER_TOTALS, totals)],
                "alerts": [TableChange(ALERTS, legacy_alerts)],
            }
            for job in new_jobs:
                offset_changes = TableChange(
                    LEDGER, get_stored_offsets(offsets, job)
                ), TableChange(STALE_OFFSETS, get_stored_offsets(stale, job))
                stores[job].seed(*offset_changes, *result_changes.get(job, []))
        return reduce(
            DataFrame.union, (store.read(STALE_OFFSETS) for store in stores.values())
        )

    def run(self, stop: Event, *, on_trigger: bool = True, final: bool = False) -> None:
        """Run the jobs until `stop` is set or, if `on_trigger` is false, process only the available messages.

        `final` marks the end of input: the jobs catch up, close the remaining windows and stop.
        """
        run_consumers(
            self._consumers(),
            stop,
            self.every_seconds if on_trigger else None,
            self.clock,
            final=final,
        )

    def order_totals(self, status: Literal["aged", "recent"]) -> DataFrame:
        """Return running order totals for days that began at least 48 hours ago (`aged`) or later (`recent`)."""
        is_aged = is_settled(
            "dt", timestamp_seconds(lit((self.clock or time.time)())), self.zone
        )
        return (
            self.open_store("orders")
            .read(ORDER_TOTALS)
            .filter(is_aged == (status == "aged"))
        )

    def report(self) -> DataFrame:
        """Return the totals and daily alert counts as (job, dt, province, cnt) rows.

        Order totals are labelled `orders` for aged days and `orders_recent` otherwise.
        """
        results = {
            job: self.open_store(job).read(table)
            for job, table in TOTALS_BY_JOB.items()
            if job != "orders"
        }
        results["orders"], results["orders_recent"] = self.order_totals(
            "aged"
        ), self.order_totals("recent")
        results["alerts"] = (
            self.open_store("alerts")
            .read(ALERTS)
            .groupBy(local_day(col("window_end"), self.zone).alias("dt"))
            .agg(expr("CAST(NULL AS string) AS province"), expr("count(*) AS cnt"))
        )
        labelled_dfs = (
            df.select(lit(job).alias("job"), "*") for job, df in results.items()
        )
        return reduce(DataFrame.unionByName, labelled_dfs)

    def _consumers(self) -> list[Reader]:
        ip_ranges = read_table(self.spark, self.data_dir, "ip_ranges")
        require_disjoint(ip_ranges)
        regions = RegionIndex(ip_ranges)
        jobs_by_name = {
            "orders": PublishingOrderCounter(regions, self.zone),
            "new_members": NewMemberCounter(
                regions, self.zone, slot_seconds=self.every_seconds
            ),
            "activity": EventCounter(regions, self.zone),
            "alerts": BurstAlerts(
                self.members, BurstRule("record", slot_seconds=self.every_seconds)
            ),
        }
        # Alerts read separately: page visits barely aggregate, and would increase the counter tasks' memory use.
        shared_jobs = [
            name for name in TOTALS_BY_JOB if self.shared_read and name in self.jobs
        ]
        shared_state_dir = f"{self.state_dir}/{'-'.join(shared_jobs)}"
        consumers = {
            name: Consumer(
                self.spark,
                name,
                jobs_by_name[name],
                self.source,
                self.open_store(name),
                f"{shared_state_dir if name in shared_jobs else self.state_dir}/{name}",
                parse_topics(self.topics),
                self.ledger,
                self.strict,
            )
            for name in self.jobs
        }
        readers = [
            consumer for name, consumer in consumers.items() if name not in shared_jobs
        ]
        if shared_jobs:
            shared_consumers = [consumers[name] for name in shared_jobs]
            readers.append(
                SharedReader(
                    self.spark,
                    AllCounters(regions, self.zone),
                    self.source,
                    shared_consumers,
                )
            )
        return readers


def _embedded_database_url(spark: SparkSession) -> str | None:
    """Return a JDBC URL for a new database in Spark's bundled Derby, or None if executors could not reach it."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        return None
    db_dir = tempfile.mkdtemp(prefix="memberflow-database-")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_dir}/derby.log"
    )
    return f"jdbc:derby:{db_dir}/tables;create=true"


def rehearse_deployment(
    spark: SparkSession,
    data_dir: str,
    *,
    jdbc_url: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the four live jobs on their five-second trigger, reading log files instead of the broker.

    Once the jobs catch up, the remaining windows are closed and the tables are reported as of the
    latest arrival. `jdbc_url` is the target database, where only `rehearsal_*` tables are touched,
    and `jdbc_options` holds its credentials. Without a URL, local mode uses an embedded database
    and a cluster uses Parquet stores.
    """
    temp_dir = new_temp_path(spark, "rehearsal")
    url = jdbc_url or _embedded_database_url(spark)
    now = (
        read_table(spark, data_dir, "behavior_log")
        .selectExpr("unix_seconds(max(arrival_ts))")
        .first()[0]
        or 0
    )

    def open_store(job: str) -> Store:
        if url is None:
            return ParquetStore(spark, f"{temp_dir}/tables/{job}")
        return JdbcStore(spark, JdbcConfig(url, jdbc_options or {}), f"rehearsal_{job}")

    deployment = Deployment(
        spark,
        data_dir,
        source=FileLog(table_path(data_dir, "behavior_log")),
        open_store=open_store,
        members=make_member_reader(spark, data_dir),
        state_dir=f"{temp_dir}/state",
        clock=lambda: now,
        ledger=read_table_if_present(spark, data_dir, "offset_ledger"),
    )
    deployment.run(Event(), final=True)
    return deployment.report()


def take_over_service(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Resume all four jobs from a legacy service's totals, alerts and offsets, without data loss or duplicates.

    The legacy tables are first copied to `<output>/service`, next to the jobs' tables. Returns the
    jobs' stored data by `kind`: each `total`, the `alert` count per uid, and each `offset`. Offsets
    that are inconsistent with the log are recorded in each job's `stale_offsets` table.
    """
    run = run or Run.throwaway(spark)

    def open_store(name: str) -> Store:
        return ParquetStore(spark, f"{run.output}/{name}")

    legacy_store = open_store("service")
    legacy_tables = (_OLD_TOTALS, _OLD_ALERTS, _OLD_LEDGER)
    legacy_store.seed(
        *(
            TableChange(table, read_table(spark, data_dir, table.name))
            for table in (*legacy_tables, _MEMBERS)
        )
    )
    deployment = Deployment(
        spark,
        data_dir,
        source=run.source(data_dir),
        open_store=open_store,
        members=lambda: open_store("service").read(_MEMBERS),
        state_dir=run.state,
        clock=run.clock,
        strict=run.strict,
        shared_read=True,
    )
    # A service manager passes the same options on every start, so the migration must be idempotent.
    deployment.take_over(*map(legacy_store.read, legacy_tables))
    deployment.run(run.stop, on_trigger=run.every_seconds is not None, final=run.final)
    deployment.take_over(*map(legacy_store.read, legacy_tables))

    stores = {job: open_store(job) for job in JOB_CONSUMERS}
    alert_counts = (
        stores["alerts"].read(ALERTS).groupBy("uid").agg(expr("count(*) AS cnt"))
    )
    result_dfs = [
        alert_counts.selectExpr("'alert' AS kind", "'alerts' AS consumer", "*")
    ]
    result_dfs += [
        store.read(LEDGER).selectExpr("'offset' AS kind", "*")
        for store in stores.values()
    ]
    for job, table in TOTALS_BY_JOB.items():
        result_dfs.append(
            stores[job]
            .read(table)
            .selectExpr("'total' AS kind", f"'{job}' AS consumer", "*")
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs
    ).select(
        "kind",
        "consumer",
        "dt",
        "province",
        "uid",
        *TOPIC_PARTITION_KEY,
        "cnt",
        "next_offset",
    )
