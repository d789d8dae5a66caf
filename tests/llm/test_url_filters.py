import random

import pytest

from memberflow.llm.url_filters import apply_url_rules, build_validity_intervals
from tests.support import (
    NO_BROADCAST_CONF,
    changed_settings,
    make_df,
    to_utc_datetime,
    get_executed_plan,
    collect_sorted,
)


def at(epoch_seconds):
    return None if epoch_seconds is None else to_utc_datetime(epoch_seconds)


def make_blocklist_df(spark, rows):
    rows = [
        (kind, pattern, action, at(dated_at), at(expires_at))
        for kind, pattern, action, dated_at, expires_at in rows
    ]
    string_columns = {"kind": "string", "pattern": "string", "action": "string"}
    return make_df(
        spark, rows, **string_columns, dated_at="timestamp", expires_at="timestamp"
    )


def get_blocklist_results(spark, captures, entries):
    rows = [
        (index, url, at(fetched_at)) for index, (url, fetched_at) in enumerate(captures)
    ]
    captures_df = make_df(
        spark, rows, number="int", url="string", fetched_at="timestamp"
    )
    result_df = apply_url_rules(captures_df, make_blocklist_df(spark, entries))
    assert "Python" not in get_executed_plan(result_df)
    return [
        row[1:] for row in collect_sorted(result_df.select("number", "blocked", "rule"))
    ]


def test_builds_validity_intervals_from_blocklist_entries(spark):
    history = [
        ("block", 10, None),
        ("remove", 20, None),
        ("allow", 30, 35),
        ("remove", 40, None),
        ("block", 40, 99),
    ]
    invalid_entries = [
        ("host", None, "block", 1, None),
        (None, "a", "block", 1, None),
        ("host", "a", "block", None, None),
    ]
    entries = [
        ("host", "A.example.", *entry)
        for entry in history * 2 + [("ban", 50, None), ("allow", 60, 60)]
    ]
    intervals_df = build_validity_intervals(
        make_blocklist_df(spark, entries + invalid_entries)
    )
    assert collect_sorted(
        intervals_df.selectExpr(
            "valid_from DIV 1000000", "valid_to DIV 1000000", "action", "rule"
        )
    ) == [
        (10, 20, "block", "host:a.example"),
        (30, 35, "allow", "host:a.example"),
        (40, 60, "block", "host:a.example"),
    ]


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [
        ("domain", "bad.example", "block", 10, 20),
        ("host", "ok.bad.example", "allow", 0, 15),
        ("prefix", "https://ok.bad.example/ads/", "block", 0, None),
        ("host", "[2001:db8::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.example", 9, False, None),
        ("http://bad.example", 10, True, "domain:bad.example"),
        ("http://bad.example", 10, True, "domain:bad.example"),
        ("http://bad.example", 20, False, None),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z", 12, True, "domain:bad.example"),
        ("http://notbad.example/bad.example?to=a@bad.example", 12, False, None),
        ("http://ok.bad.example/adsl", 14, False, "host:ok.bad.example"),
        ("http://ok.bad.example/adsl", 15, True, "domain:bad.example"),
        (
            "ok.bad.example//ads" + "/deep" * 50_000,
            14,
            True,
            "prefix:ok.bad.example/ads",
        ),
        ("http://[2001:DB8::1]:80/", 1, True, "host:[2001:db8::1]"),
        ("http://bad.example", None, False, None),
        (None, 12, False, None),
        ("", 12, False, None),
    ]
    assert get_blocklist_results(spark, [case[:2] for case in cases], entries) == [
        case[2:] for case in cases
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_skewed_rule_with_long_history_matches_blocklist_replay(spark, settings):
    rng = random.Random(3)
    hosts = ["hot.example"] * 5 + ["a.example", "b.example"]
    actions = ["block", "allow", "remove"]
    ttls = [1, 5, 999]
    entries = [
        (
            "host",
            rng.choice(hosts),
            rng.choice(actions),
            dated_at,
            dated_at + rng.choice(ttls),
        )
        for dated_at in rng.sample(range(1000), 400)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice([entries[0][3], rng.randrange(1000)]))
        for _ in range(3000)
    ]

    def is_blocked(host, fetched_at):
        history = [
            entry for entry in entries if entry[1] == host and entry[3] <= fetched_at
        ]
        latest_entry = max(history, key=lambda entry: entry[3], default=None)
        return (
            latest_entry is not None
            and latest_entry[2] == "block"
            and fetched_at < latest_entry[4]
        )

    with changed_settings(spark, settings):
        actual = get_blocklist_results(
            spark,
            [
                (f"http://{host}/{index}", fetched_at)
                for index, (host, fetched_at) in enumerate(fetches)
            ],
            entries,
        )
    assert [blocked for blocked, _ in actual] == [
        is_blocked(*fetch) for fetch in fetches
    ]


def test_handles_empty_tables_and_column_name_collisions(spark):
    assert (
        get_blocklist_results(spark, [], [("host", "a.example", "block", 0, None)])
        == []
    )
    extra_columns = {"rule": "int", "at": "int", "address": "int", "aside": "int"}
    captures_df = make_df(
        spark,
        [("a.example", at(1), 1, 2, 3, 4)],
        url="string",
        fetched_at="timestamp",
        **extra_columns,
    )
    (row,) = apply_url_rules(
        captures_df, make_blocklist_df(spark, []).drop("expires_at")
    ).collect()
    assert (row.blocked, row.rule, row.at, row.address, row.aside) == (
        False,
        None,
        2,
        3,
        4,
    )
