"""Tests that jobs stay correct when simulated executor loss repeatedly drops shuffle output and cached blocks."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from threading import Event

import pytest

from memberflow.plans.cleansing import cleanse_events
from memberflow.plans.journeys import paths_to_order
from memberflow.plans.members import linked_accounts, member_flag_audit
from memberflow.streaming.alerts import repeat_checkout_alerts
from memberflow.streaming.totals import stream_all_counters
from tests.support import assert_matches_sql_definition


@pytest.fixture
def failing_executor(spark):
    """Repeatedly drop all shuffle output and cached blocks held by the session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def inject_failures():
        # Back off exponentially so the job can finish even on a slow machine.
        delays = (0.5 * 1.15**step for step in count())
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_failures)
        yield
        stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "job",
    [
        cleanse_events,
        member_flag_audit,
        paths_to_order,
        linked_accounts,
        stream_all_counters,
        repeat_checkout_alerts,
    ],
)
def test_job_recovers_from_executor_loss(
    spark, awkward_dir, no_broadcasts, failing_executor, job
):
    assert_matches_sql_definition(job(spark, awkward_dir), job, awkward_dir)
