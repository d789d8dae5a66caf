"""Small hand-computed examples covering each job's boundary conditions and tie-breaking."""

from datetime import date

import pytest

from memberflow.catalog import all_jobs
from tests.support import (
    DAY,
    MIDNIGHT,
    NORTH_IP,
    NOWHERE_IP,
    SOUTH_IP,
    make_archive_rows,
    to_utc_datetime,
    make_log_line,
    make_message,
    make_messages,
    collect_sorted,
    write_tables,
)

# Each example returns its input tables, the columns to select and the expected rows.
EXAMPLES = {}

NORTH, WEEK = 0x0A000000, 7 * DAY
VISIT = {"event_key": "enterOrderPage"}
VIEW = {"event_key": "watchVideo"}


def example(describe):
    EXAMPLES[describe.__name__] = describe
    return describe


def may_date(day):
    return date(2024, 5, day)


def after(seconds, **fields):
    return {"event_time": MIDNIGHT + seconds, **fields}


def make_timed_log(*entries):
    """Build a single-partition log from (arrival time in seconds, field overrides) pairs."""
    sorted_entries = sorted(entries, key=lambda entry: entry[0])
    return [
        make_message(make_log_line(**fields), offset, ts)
        for offset, (ts, fields) in enumerate(sorted_entries)
    ]


def ledger(*rows):
    return [
        dict(zip(("consumer", "topic", "partition_id", "next_offset"), row))
        for row in rows
    ]


def make_ip_updates(*rows):
    return [
        dict(zip(("update_id", "ip_start", "ip_end", "region"), (update_id, *row)))
        for update_id, row in enumerate(rows)
    ]


@example
def decode_messages():
    log = make_messages("é\n", b"a\xffb", b"\xe4\xb8", None)
    return (
        {"behavior_log": log},
        "msg_offset line",
        [(0, "é\n"), (1, "a�b"), (2, "�"), (3, None)],
    )


@example
def split_join_fields():
    log = make_messages("a\t\tb\t\t", "\ta", "a\t\n", "\t\t")
    return (
        {"behavior_log": log},
        "field_count line",
        [(0, ""), (2, "\ta"), (2, "a\t\n"), (3, "a\t\tb")],
    )


@example
def filter_valid_lines():
    log = make_messages(
        make_log_line(),
        make_log_line() + "\t\t",
        make_log_line() + "\tx",
        make_log_line(event_time=""),
        make_log_line(level="x"),
    )
    return {"behavior_log": log}, "msg_offset", [(0,), (1,), (4,)]


@example
def parse_events():
    log = make_messages(
        *(make_log_line(level=level) for level in ("+07", 2**31 - 1, 2**31, " 1")),
        make_log_line(level="x", phone="1"),
    )
    expected = [
        (0, 7, None),
        (1, 2**31 - 1, None),
        (2, None, "bad_number"),
        (3, None, "bad_number"),
    ]
    return (
        {"behavior_log": log},
        "msg_offset level reject_reason",
        [*expected, (4, None, "short_phone")],
    )


@example
def masked_phones():
    log = make_messages(
        *(
            make_log_line(phone=phone)
            for phone in ("", "123456", "1234567", "23812345678")
        )
    )
    return (
        {"behavior_log": log},
        "msg_offset phone",
        [(0, ""), (1, None), (2, "123xxxx"), (3, "238xxxx5678")],
    )


@example
def repaired_user_names():
    return (
        {"behavior_log": make_messages(make_log_line(user_name="a\r\nb\n"))},
        "user_name line_feeds",
        [("a\rb", 2)],
    )


@example
def filter_raw_orders():
    log = make_messages(
        make_log_line(),
        make_log_line(phone="1"),
        make_log_line(event_time=-1),
        make_log_line(event_key="completeOrder "),
    )
    return (
        {"behavior_log": log},
        "msg_offset reject_reason",
        [(0, None), (1, "short_phone")],
    )


@example
def filter_event_key():
    log = make_messages(
        make_log_line(),
        make_log_line(phone="1"),
        make_log_line(event_key="CompleteOrder"),
        make_log_line(user_name="completeOrder", **VISIT),
    )
    return {"behavior_log": log}, "msg_offset", [(0,)]


@example
def event_days():
    log = make_messages(make_log_line(**after(DAY - 1)), make_log_line(**after(DAY)))
    return (
        {"behavior_log": log},
        "dt arrival_dt",
        [(may_date(1), may_date(1)), (may_date(2), may_date(1))],
    )


@example
def project_day_region():
    log = make_messages(
        *(
            make_log_line(ip=ip)
            for ip in ("10.0.255.255", "10.1.0.0", "10.2.0.0", "10.0.0.1 ")
        )
    )
    return (
        {"behavior_log": log},
        "msg_offset province",
        [(0, "North"), (1, "South"), (2, "未知"), (3, "未知")],
    )


@example
def day_age():
    log = make_timed_log((MIDNIGHT, after(DAY)), (MIDNIGHT + 1.5, {}))
    return (
        {"behavior_log": log},
        "dt age_ms",
        [(may_date(1), 1500), (may_date(2), 1500 - 1000 * DAY)],
    )


@example
def day_region_key():
    ranges = [{"ip_start": 0, "ip_end": 2**32 - 1, "region": "a_b"}]
    return (
        {
            "behavior_log": make_messages(make_log_line(), make_log_line()),
            "ip_ranges": ranges,
        },
        "*",
        [("2024-05-01_a_b", 2)],
    )


@example
def export_scrubbed_lines():
    uids = ["\ufeff\ufeffa", "\ufeffb"]
    expected = sorted((make_log_line(uid=uid, phone="238xxxx5678"),) for uid in uids)
    return (
        {"behavior_log": make_messages(*(make_log_line(uid=uid) for uid in uids))},
        "line",
        expected,
    )


@example
def scan_members():
    return (
        {"vip_users": [{"uid": uid} for uid in ("a", "a", "A", None)]},
        "uid",
        [("A",), ("a",)],
    )


@example
def exclude_members():
    actions = make_archive_rows(
        *({"uid": uid, **VISIT} for uid in ("7", "07", "7 ", None)), {"uid": "payer"}
    )
    tables = {
        "user_actions": [*actions, actions[1]],
        "vip_users": [{"uid": "7"}, {"uid": None}],
    }
    return tables, "action_id uid", [(1, "07"), (1, "07"), (2, "7 "), (3, None)]


@example
def scan_offset_ledger():
    rows = [("orders", "t", 0, 5), ("Orders", "t", 0, 6), ("reader", "t", 0, 7)]
    return {"offset_ledger": ledger(*rows)}, "*", rows[:1]


@example
def source_from_offsets():
    log = [
        make_message("x", offset, partition=partition)
        for partition in range(3)
        for offset in (4, 5, 6)
    ]
    committed_offsets = ledger(
        ("orders", "app_log", 0, 5),
        ("orders", "app_log", 1, 6),
        ("alerts", "app_log", 2, 0),
    )
    return (
        {"behavior_log": log, "offset_ledger": committed_offsets},
        "partition_id msg_offset",
        [(0, 5), (0, 6), (1, 6)],
    )


@example
def source_resume_or_earliest():
    log = [
        make_message(None, offset, topic=topic)
        for topic in ("app_log", "qa_log")
        for offset in (4, 9)
    ]
    committed_offsets = ledger(
        ("orders", "qa_log", 0, 9),
        ("alerts", "gone", 0, 3),
        ("activity", "app_log", 0, 10),
    )
    expected = [
        ("activity", "app_log", "resume", 10, 0),
        ("alerts", "gone", "resume", 3, 0),
        ("new_members", "app_log", "earliest", 4, 2),
        ("orders", "qa_log", "resume", 9, 1),
    ]
    return (
        {"behavior_log": log, "offset_ledger": committed_offsets},
        "consumer topic start_mode start_offset messages",
        expected,
    )


@example
def sink_upsert_with_offsets():
    committed_offsets = ledger(("orders", "app_log", 0, 1), ("orders", "gone", 0, 8))
    expected = [
        ("offset", "app_log", None, 3),
        ("offset", "gone", None, 8),
        ("total", None, 1, None),
    ]
    return (
        {
            "behavior_log": make_messages(make_log_line(), make_log_line(), None),
            "offset_ledger": committed_offsets,
        },
        "kind topic cnt next_offset",
        expected,
    )


@example
def batch_offset_ranges():
    log = [
        make_message(None, 3, 0),
        make_message("", 7, 4.999999),
        make_message("", 8, 5),
    ]
    return (
        {"behavior_log": log},
        "batch_id from_offset until_offset messages",
        [(0, 3, 8, 2), (1, 8, 9, 1)],
    )


@example
def offset_gap_audit():
    log = [make_message("", offset) for offset in (253, 255, 256, 2**21)] + [
        make_message("", 254, partition=1)
    ]
    return (
        {"behavior_log": log},
        "from_offset until_offset missing",
        [(254, 255, 1), (257, 2**21, 2**21 - 257)],
    )


@example
def dedup_user_orders():
    log = [
        make_message(make_log_line(), 0, 0, topic="web_log"),
        make_message(make_log_line(), 7, 4),
        make_message(make_log_line(), 8, 5),
    ]
    return (
        {"behavior_log": log},
        "batch_id topic msg_offset dropped",
        [(0, "app_log", 7, 1), (1, "app_log", 8, 0)],
    )


@example
def running_count_history():
    log = make_timed_log((0, {}), (4, {}), (5, after(DAY)), (500, {}))
    return (
        {"behavior_log": log},
        "batch_id dt added cnt",
        [(0, may_date(1), 2, 2), (1, may_date(2), 1, 1), (100, may_date(1), 1, 3)],
    )


@example
def reconcile_stored_totals():
    stored_totals = [(1, "North", 1), (1, "South", 2), (1, "north", 1), (2, "North", 1)]
    tables = {
        "behavior_log": make_messages(
            *(make_log_line(ip=ip) for ip in (NORTH_IP, SOUTH_IP, NOWHERE_IP))
        ),
        "region_totals": [
            {"dt": may_date(day), "province": province, "cnt": count}
            for day, province, count in stored_totals
        ],
    }
    expected = [
        ("North", "equal"),
        ("South", "different"),
        ("north", "not_in_log"),
        ("未知", "not_stored"),
    ]
    return tables, "province status", expected


@example
def late_arrival_profile():
    log = make_messages(
        make_log_line(**after(DAY)),
        make_log_line(),
        make_log_line(**VISIT),
        make_log_line(**after(-1)),
    )
    expected = [(-1, 1, 1, 0.25), (0, 2, 1, 0.75), (1, 1, 1, 1.0)]
    return {"behavior_log": log}, "days_late events orders cumulative_share", expected


@example
def feed_drift():
    log = make_messages(
        make_log_line(), make_log_line(), make_log_line(os=""), make_log_line(os="IOS")
    )
    archived_actions = make_archive_rows({}, {"os": None}, {"os": ""}, {"os": "web"})
    no_drift_rows = [
        (field, 0, 0, 0.0)
        for field in ("channel", "event_key", "net_config", "province", "version")
    ]
    tables = {
        "behavior_log": log,
        "user_actions": archived_actions + archived_actions[:1],
    }
    return (
        tables,
        "field new_events missing_values distance",
        sorted([*no_drift_rows, ("os", 1, 1, 0.5)]),
    )


@example
def recover_rejects():
    malformed_lines = [
        make_log_line() + " \r\n",
        make_log_line(level=" 3 ", phone="12"),
        make_log_line(event_time=f"{MIDNIGHT}999"),
        make_log_line(level="1 1"),
    ]
    expected = [
        (0, None, "238xxxx5678", MIDNIGHT),
        (1, None, "", MIDNIGHT),
        (2, None, "238xxxx5678", MIDNIGHT),
    ]
    expected += [(3, "bad_number", None, None), (4, "field_count", None, None)]
    return (
        {"behavior_log": make_messages(*malformed_lines, None, make_log_line())},
        "msg_offset remaining_reason phone event_time",
        expected,
    )


@example
def unresolved_networks():
    log = make_messages(
        make_log_line(ip="192.0.2.1"),
        make_log_line(ip="192.000.002.001", uid=""),
        make_log_line(ip="192.0.2.255"),
        make_log_line(ip="192.0.2"),
    )
    return (
        {"behavior_log": log},
        "network events addresses users",
        [("192.0.2.0/24", 3, 2, 1)],
    )


@example
def infer_network_regions():
    ips_by_uid = {
        "tied": [NORTH_IP, SOUTH_IP],
        "southern": [NORTH_IP, SOUTH_IP, SOUTH_IP, NOWHERE_IP],
        "lost": ["0.0.1.7"],
    }
    actions = make_archive_rows(
        *(
            {"uid": uid, "ip": ip}
            for uid, ips in ips_by_uid.items()
            for ip in [*ips, NOWHERE_IP]
        )
    )
    return (
        {"user_actions": actions},
        "*",
        [(256, 1, 0, None, 0, None), (0xC0000200, 3, 2, "North", 1, 0.5)],
    )


@example
def validate_ip_updates():
    ranges = [
        (0, 9, "a"),
        (10, 19, "b"),
        (19, 29, "b"),
        (29, 39, ""),
        (9, 5, "a"),
        (9, -1, "a"),
        (1, 2, None),
    ]
    expected = [("ok", 0), ("redundant", 1), ("conflict", 2), ("conflict", 1)]
    expected += [("reversed", None), ("out_of_bounds", None), ("incomplete", None)]
    return (
        {"ip_range_updates": make_ip_updates(*ranges)},
        "*",
        [(update_id, *row) for update_id, row in enumerate(expected)],
    )


@example
def restate_orders_after_ip_updates():
    tables = {
        "user_actions": make_archive_rows(
            *({"ip": f"10.0.0.{last_octet}"} for last_octet in range(5))
        ),
        "ip_range_updates": make_ip_updates(
            (NORTH + 1, NORTH + 3, "East"), (NORTH + 2, NORTH + 2, "North")
        ),
    }
    return tables, "*", [(may_date(1), "North", "East", 2)]


@example
def rewind_and_replay_orders():
    rewind_ts = MIDNIGHT + 2 * DAY + 8 * 3600
    log = make_timed_log(
        (rewind_ts - 1, {}), (rewind_ts, {}), (rewind_ts, {"ip": SOUTH_IP})
    )
    tables = {
        "behavior_log": log,
        "ip_range_updates": make_ip_updates((NORTH, NORTH + 1, "East")),
    }
    expected = [("East", 0, 0, 1), ("North", 2, 1, 1), ("South", 1, 0, 1)]
    return tables, "province cnt_before cnt_rewound cnt_after", expected


@example
def stream_publish_order_totals():
    log = make_timed_log((MIDNIGHT + DAY - 1, {}), (MIDNIGHT + DAY, {}))
    expected = [
        (may_date(2), 1, 1, "recent"),
        (may_date(3), 2, 1, "aged"),
        (may_date(4), 2, 0, "aged"),
    ]
    return {"behavior_log": log}, "as_of cnt added status", expected


@example
def region_hopping_accounts():
    actions = make_archive_rows(
        after(0),
        after(300, ip=NOWHERE_IP),
        after(600, ip=SOUTH_IP),
        after(1201),
        after(1201, ip=SOUTH_IP),
    )
    return {"user_actions": actions}, "*", [("u1", 2, MIDNIGHT + 600, 2, False)]


@example
def filter_min_count():
    log = make_timed_log(
        (100, VISIT),
        (110, VISIT),
        (119, VISIT),
        (119, {"level": 2, **VISIT}),
        (130, VISIT),
    )
    return (
        {"behavior_log": log, "vip_users": [{"uid": "u1"}]},
        "*",
        [("u1", to_utc_datetime(100), to_utc_datetime(120), 3)],
    )


@example
def alert_episodes():
    log = make_timed_log(*((ts, VISIT) for ts in (100, 135, 175) * 3))
    expected = [
        (to_utc_datetime(85), to_utc_datetime(155), 8, 6),
        (to_utc_datetime(160), to_utc_datetime(195), 4, 3),
    ]
    return {"behavior_log": log}, "episode_start episode_end alerts visits", expected


@example
def alert_conversion():
    order_times = {"early": 84, "prompt": 85, "just": 85 + DAY - 1, "late": 85 + DAY}
    visits = [(100, {"uid": uid, **VISIT}) for uid in order_times] * 3 + [(100, VISIT)]
    log = make_timed_log(
        *visits, *((ts, {"uid": uid}) for uid, ts in order_times.items())
    )
    return {"behavior_log": log}, "*", [(1, False, 1, 0, 0.0), (3, True, 4, 2, 0.5)]


@example
def alert_followup_list():
    tables = {
        "unpaid_alerts": [
            {"uid": uid} for uid in ("u1", "u1", "silent", "payer", "member", "")
        ],
        "vip_users": [{"uid": "member"}],
        "behavior_log": make_messages(
            make_log_line(**VISIT),
            make_log_line(user_name="new\nname", **VIEW),
            make_log_line(uid="payer"),
        ),
    }
    return (
        tables,
        "uid alerts page_visits user_name",
        [("silent", 1, 0, None), ("u1", 2, 1, "newname")],
    )


@example
def first_time_payers_by_region():
    log = make_messages(
        make_log_line(ip=SOUTH_IP), make_log_line(uid="u2", **after(DAY))
    )
    tables = {
        "user_actions": make_archive_rows({}, after(DAY + 1, uid="u2", ip=SOUTH_IP)),
        "behavior_log": log,
    }
    return tables, "*", [(may_date(1), "North", 1, 1), (may_date(2), "North", 1, 2)]


@example
def orders_cube():
    expected = [(mask, None, 3, 1) for mask in range(1, 16, 2)]
    expected += [
        (mask, *row) for mask in range(0, 16, 2) for row in [("", 2, 1), ("ios", 1, 1)]
    ]
    orders = make_archive_rows({}, {"os": None}, {"os": "", "uid": ""})
    return {"user_actions": orders * 2}, "rolled_up os orders payers", sorted(expected)


@example
def top_regions_per_day():
    ranges = [
        {"ip_start": n, "ip_end": n, "region": region}
        for n, region in enumerate("edcbaZ")
    ]
    orders = make_archive_rows(
        *({"ip": f"0.0.0.{n}"} for n in range(6)), {"uid": "u2", "ip": "0.0.0.0"}
    )
    expected = [
        (1, "e", 1.0),
        (2, "Z", 0.5),
        (3, "a", 0.5),
        (4, "b", 0.5),
        (5, "c", 0.5),
    ]
    return (
        {"user_actions": orders, "ip_ranges": ranges},
        "place province share",
        expected,
    )


@example
def regional_order_spikes():
    expected = [
        (may_date(1), 7, 0, "too_few"),
        (may_date(2), 2, 7, "surge"),
        (may_date(3), 1, 9, "steady"),
    ]
    expected += [(may_date(day), 0, 10, "drop") for day in range(4, 9)] + [
        (may_date(9), 0, 3, "too_few"),
        (may_date(10), 0, 1, "too_few"),
    ]
    orders = make_archive_rows(*(after(day * DAY) for day in [0] * 7 + [1, 1, 2]))
    return {"user_actions": orders}, "dt orders prior_orders trend", expected


@example
def checkout_funnel():
    order_delays = {"same": 0, "just": 1800, "late": 1801, "before": -1}
    visits = [after(60, uid=uid, **VISIT) for uid in order_delays]
    actions = make_archive_rows(
        *visits,
        *(after(60 + delay, uid=uid) for uid, delay in order_delays.items()),
        {"uid": "direct"},
    )
    return {"user_actions": actions}, "*", [(may_date(1), "organic", 5, 4, 2, 0.5)]


@example
def time_to_payment():
    final_events = [
        after(3599, uid="a"),
        after(3600, uid="b", **VIEW),
        after(7200, uid="c"),
        after(9000, uid="d", **VIEW),
    ]
    actions = make_archive_rows(
        *({"uid": uid, **VISIT} for uid in "abcd"), after(-1, uid="d"), *final_events
    )
    expected = [(0, 4, 1, 0, 0.25), (1, 3, 0, 1, 0.25), (2, 2, 1, 1, 0.625)]
    return {"user_actions": actions}, "hours waiting paid unpaid paid_share", expected


@example
def retention_cohorts():
    monday = 5 * DAY
    actions = make_archive_rows(
        after(-WEEK, **VIEW), {}, after(monday - 1, uid="u2"), after(monday, **VIEW)
    )
    return (
        {"user_actions": actions},
        "*",
        [(date(2024, 4, 29), 0, 2, 2, 2, 1.0), (date(2024, 4, 29), 1, 2, 1, 0, 0.5)],
    )


@example
def user_status_history():
    actions = make_archive_rows(
        *(
            {"event_time": ts, "level": level}
            for ts, level in [(1, 1), (2, None), (3, 1), (5, 2), (5, 1)]
        )
    )
    expected = [(1, 1, 1, 5, 2), (2, 2, 5, 5, 1), (3, 1, 5, None, 1)]
    return (
        {"user_actions": actions},
        "period_no level valid_from valid_to actions",
        expected,
    )


@example
def video_engagement():
    intervals = [(1, 300), (1, 301), (1, 999), (1, 1), (0, 100), (9, 5)]
    actions = make_archive_rows(
        *(
            {"start_video_time": start, "end_video_time": end, **VIEW}
            for start, end in intervals
        )
    )
    return {"user_actions": actions * 2}, "*", [(7, False, 6, 1, 4, 899, 0.5)]


@example
def peak_concurrent_views():
    intervals = [(10, 20), (20, 30), (25, 40), (30, 35), (100, 101), (7, 7)]
    actions = make_archive_rows(
        *(
            {"start_video_time": start, "end_video_time": end, **VIEW}
            for start, end in intervals
        )
    )
    return {"user_actions": actions * 2}, "*", [("North", 2, 25, 31)]


@example
def order_video_attribution():
    actions = make_archive_rows(
        after(0, video_id=2, **VIEW),
        after(0, video_id=1, **VIEW),
        *map(after, (-1, 0, DAY, DAY + 1)),
    )
    expected = [(2, None, None, 0), (3, 1, 0, 2), (4, 1, DAY, 2), (5, None, None, 0)]
    return (
        {"user_actions": actions},
        "action_id video_id seconds_before views",
        expected,
    )


class TestWorkedExamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(spark, tmp_path_factory, side_by_side):
        root = tmp_path_factory.mktemp("examples")

        def run_example(job):
            tables, columns, _ = EXAMPLES[job]()
            return collect_sorted(
                all_jobs()[job](spark, write_tables(root / job, **tables)).select(
                    *columns.split()
                )
            )

        return side_by_side(run_example)

    @pytest.mark.parametrize("job", EXAMPLES)
    def test_job_returns_expected_rows(self, outcomes, job):
        assert outcomes[job].result() == EXAMPLES[job]()[2]
