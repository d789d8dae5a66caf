"""Throttle alerts per user by enforcing a cooldown after each one that is sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from memberflow.operators.spans import find_consecutive_runs


def apply_cooldown(
    alerts: DataFrame, cooldown_state: DataFrame, cooldown_slots: int
) -> DataFrame:
    """Select the alerts to send from rows of (uid, slot, ...), and add a per-user sequence number, `notice_no`.

    An alert is sent if its slot is at least `cooldown_slots` after that of the last one sent.
    `cooldown_state` holds (uid, last_slot, notices) for previously notified users.

    Each decision depends on the previous one, so a user's alerts are processed sequentially. They are
    first collapsed into runs of consecutive slots. The number of runs is bounded by the length of the
    period, and heavier traffic only merges them: a user who alerts continuously has a single run.
    """
    runs = (
        find_consecutive_runs(alerts, "uid", "slot")
        .groupBy("uid")
        .agg(expr("sort_array(collect_list(struct(run_first, run_last))) AS runs"))
    )
    first_allowed = f"greatest(run.run_first, coalesce(try_element_at(sent, -1), last_slot) + {cooldown_slots})"
    sent_slots = f"""aggregate(
        runs,
        CAST(array() AS array<bigint>),
        (sent, run) -> if({first_allowed} > run.run_last,
                          sent,
                          concat(sent, sequence({first_allowed}, run.run_last, {cooldown_slots}))))"""
    notifications = (
        runs.join(cooldown_state, "uid", "left")
        .selectExpr("uid", "notices", f"posexplode({sent_slots}) AS (earlier, slot)")
        .selectExpr("uid", "slot", "coalesce(notices, 0) + earlier + 1 AS notice_no")
    )
    return alerts.join(notifications, ["uid", "slot"])
