"""Small synthetic tables with many ties, boundary values, nulls and deliberately corrupted payloads."""

import random
from collections import Counter
from datetime import date

from tests.support import DAY, MIDNIGHT, to_utc_datetime, make_log_line, make_message

UIDS = ["hot"] * 6 + [
    "w1",
    "W1",
    "0123",
    "123",
    " 123",
    "",
    "é",
    "😀",
    "￮",
    "member",
    "joiner",
    "lurker",
]
EVENT_KEYS = (
    ["enterOrderPage"] * 4
    + ["completeOrder", "watchVideo"] * 2
    + ["takeQuiz", "CompleteOrder", ""]
)
NAMES = ["ann", "a\nn\nn", "bo\r", "", '"q",\\n', "长" * 300]
PHONES = [
    "23812345678",
    "23899995678",
    "1234567",
    "",
    "0000000",
    "😀😀😀😀😀😀😀😀",
    " 23812345678",
]
IPS = ["10.0.0.1"] * 3 + [
    *(
        "010.000.000.001",
        "10.0.15.255",
        "10.0.16.0",
        "10.0.16.1",
        "10.1.0.0",
        "10.200.3.4",
        "11.0.0.0",
    ),
    *(
        "0.0.0.0",
        "255.255.255.255",
        "192.0.2.7",
        "192.0.2.007",
        "10.0.0.256",
        "10.0.0.1 ",
        "::1",
        "",
    ),
]

# Intervals in seconds at, just below and just above the thresholds that the jobs apply.
ARRIVAL_GAPS = [0] * 8 + [
    0.000001,
    1,
    2,
    4.999999,
    5,
    5,
    10,
    15,
    20,
    300,
    600,
    900,
    3600,
    DAY / 4,
]
EVENT_DELAYS = [0, 0, 0, 1, 1800, 1801, DAY, 2 * DAY, 7 * DAY, -DAY]
ACTION_GAPS = [0, 0, 0, 1, 599, 600, 601, 1800, 1801, DAY, DAY + 1]


def _corrupt_payload(log_line: str, choose) -> bytes | str | None:
    numeric_edge_cases = [
        "",
        " 1",
        "1\n",
        "1.5",
        "+3",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        str(2**63),
        "１",
    ]
    numeric_field = choose(
        ["level", "is_vip", "video_id", "video_length", "end_video_time", "event_time"]
    )
    return choose(
        [
            *(
                None,
                "",
                "\t\t",
                log_line + "\t\t",
                log_line + "\tmore",
                log_line.rpartition("\t")[0] + "\t",
            ),
            b"\xff\xe4\xb8" + log_line.encode(),
            make_log_line(**{numeric_field: choose(numeric_edge_cases)}),
            make_log_line(
                **{numeric_field: choose(numeric_edge_cases)},
                phone=choose(["12345", "1234567"]),
            ),
            make_log_line(
                event_time=choose([0, -1, 4_102_444_799, 4_102_444_800, 579_020_400])
            ),
            make_log_line(version="1\n2"),
        ]
    )


def _generate_log(choose) -> list[dict]:
    log = []
    offsets = Counter({("app_log", 0): 65_400})
    arrival_micros = MIDNIGHT * 10**6
    log_line = make_log_line()
    while len(log) < 900:
        uid = choose(UIDS)
        for _ in range(choose([1, 1, 2, 4, 7])):
            arrival_micros += int(choose(ARRIVAL_GAPS) * 10**6)
            if choose([True, False]):
                event_key = "enterOrderPage" if uid == "lurker" else choose(EVENT_KEYS)
                user_fields = {
                    "user_name": choose(NAMES),
                    "phone": choose(PHONES),
                    "ip": choose(IPS),
                }
                log_line = make_log_line(
                    uid=uid,
                    event_key=event_key,
                    event_time=arrival_micros // 10**6 - choose(EVENT_DELAYS),
                    **user_fields,
                )
            topic, partition = choose(
                [
                    ("app_log", 0),
                    ("app_log", 0),
                    ("app_log", 1),
                    ("web_log", 0),
                    ("qa_log", 0),
                ]
            )
            offsets[topic, partition] += choose([1] * 30 + [2, 300, 200_000])
            payload = (
                _corrupt_payload(log_line, choose)
                if choose(range(7)) == 0
                else log_line
            )
            log.append(
                make_message(
                    payload,
                    offsets[topic, partition],
                    arrival_micros / 10**6,
                    partition,
                    topic,
                )
            )
    return log


def _generate_ledger(log: list[dict]) -> list[dict]:
    def get_offsets(topic, partition):
        return [
            row["msg_offset"]
            for row in log
            if (row["topic"], row["partition_id"]) == (topic, partition)
        ]

    p0_offsets = get_offsets("app_log", 0)
    p1_offsets = get_offsets("app_log", 1)
    rows = [
        *(
            ("orders", "app_log", 0, p0_offsets[20]),
            ("orders", "qa_log", 0, -5),
            ("orders", "old_log", 0, 3),
        ),
        *(
            ("orders", "app_log", 1, p1_offsets[-1] + 9),
            ("activity", "app_log", 1, p1_offsets[40] + 1),
        ),
        *(
            ("alerts", "app_log", 0, p0_offsets[3]),
            ("alerts", "app_log", 1, 0),
            ("alerts", "web_log", 0, 0),
        ),
        *(("done", "app_log", 0, p0_offsets[-1] + 1), ("Orders", "web_log", 0, 0)),
        *(
            (f"reader{index}", "app_log", 0, offset + index % 3 - 1)
            for index, offset in enumerate(p0_offsets[::9])
        ),
    ]
    return [
        dict(zip(("consumer", "topic", "partition_id", "next_offset"), row))
        for row in rows
    ]


def _generate_archive(choose) -> list[dict]:
    rows, elapsed_by_uid = [], Counter()
    for index in range(1200):
        uid = choose([*UIDS, None, f"once{index}"])
        elapsed_by_uid[uid] += choose(ACTION_GAPS)
        event_time = MIDNIGHT - 20 * DAY + elapsed_by_uid[uid]
        row = {
            "action_id": index * 7919 % 1201,
            "uid": uid,
            "user_name": choose([*NAMES, None]),
            "level": choose([1] * 6 + [2, None]),
            "is_vip": choose([0] * 5 + [1, 1, 2, None]),
            "os": choose(["ios", "IOS", "", None]),
            "channel": choose(["ads", "ads", "", None]),
            "ip": choose([*IPS, None]),
            "phone": choose(
                [
                    *PHONES,
                    None,
                    "123",
                    *(f"555{choose(range(150)):04d}" for _ in range(9)),
                ]
            ),
            "video_id": choose([1, 1, 2, 3, 4, 2**40, None]),
            "video_length": choose([600, 600, 0, -1, None]),
            "start_video_time": choose(
                [event_time - 600, event_time - 600, event_time - 1, 0, None]
            ),
            "end_video_time": choose(
                [
                    event_time,
                    event_time,
                    event_time - 600,
                    event_time + DAY,
                    event_time * 1000,
                    None,
                ]
            ),
            "version": choose(["1.0", "", None]),
            "event_key": choose([*EVENT_KEYS, "watchVideo", "watchVideo", None]),
            "event_time": choose([event_time] * 25 + [None, -1, 0, event_time * 1000]),
        }
        rows += [row] * choose([1, 1, 1, 1, 3])
    return rows


def _generate_range_updates(choose) -> list[dict]:
    boundaries = [
        None,
        -1,
        0,
        5,
        2**32 - 1,
        2**32,
        *(0x0A000000 + offset for offset in (0, 1, 2, 4095, 4096, 4097, 2**20)),
    ]
    regions = ["North", "north", "New", "", None]
    random_ranges = [
        (choose(boundaries), choose(boundaries), choose(regions)) for _ in range(25)
    ]
    ranges = [
        (0, 2**32 - 1, None),
        (900, 901, "A"),
        (902, 903, "A"),
        (903, 904, "A"),
        *random_ranges,
    ]
    return [
        {
            "update_id": index * 17 % 31,
            "ip_start": start,
            "ip_end": end,
            "region": region,
        }
        for index, (start, end, region) in enumerate(ranges)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables. The log is in arrival order, and one hot user has about a third of the events."""
    choose = random.Random(seed).choice
    log = _generate_log(choose)
    ranges = [
        *(
            (0, 0, "Zero"),
            (0x0A000000, 0x0A000FFF, "North"),
            (0x0A001000, 0x0A001000, "north"),
        ),
        *(
            (0x0A001001, 0x0A00FFFF, ""),
            (0x0A010000, 0x0AFFFFFF, "南_部"),
            (0xFFFFFF00, 0xFFFFFFFF, "未知"),
        ),
    ]
    vip_signups = [
        ("member", None),
        ("member", MIDNIGHT + 9 * DAY),
        ("joiner", MIDNIGHT + 5 * DAY),
        (None, 0),
        ("w1 ", 0),
    ]
    return {
        "behavior_log": log,
        "offset_ledger": _generate_ledger(log),
        "user_actions": _generate_archive(choose),
        "vip_users": [
            {"uid": uid, "joined_at": joined_at and to_utc_datetime(joined_at)}
            for uid, joined_at in vip_signups * 2
        ],
        "unpaid_alerts": [{"uid": uid} for uid in [*UIDS, "never_seen", "lurker"]],
        "ip_ranges": [
            dict(zip(("ip_start", "ip_end", "region"), row)) for row in ranges
        ],
        "ip_range_updates": _generate_range_updates(choose),
        "region_totals": [
            {"dt": date(2024, month, 2), "province": province, "cnt": count}
            for month in (4, 5)
            for count, province in enumerate(["Retired", "", "North", "南"])
        ],
    }
