"""Test column functions on boundary values. Phone numbers and corrupted bytes are synthetic."""

import random
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from memberflow.functions.addresses import ip_number, network_label
from memberflow.functions.integers import floor_div, isin_integers
from memberflow.functions.labels import pack_day_region, unpack_day_region
from memberflow.functions.text import (
    decode_line,
    mask_phone,
    repair_user_name,
    parse_integer,
)
from memberflow.functions.time import LAST_VALID_SECOND, event_day, is_settled
from tests.support import DAY, MIDNIGHT, make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, setting):
    """Return a helper asserting that a column function maps each dict key to its value, with ANSI mode on and off."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, data_type, expected):
        input_df = make_df(spark, [(value,) for value in expected], value=data_type)
        assert (
            dict(
                zip(
                    expected,
                    (
                        row[0]
                        for row in input_df.select(column_fn(col("value"))).collect()
                    ),
                )
            )
            == expected
        )

    return assert_outputs


def test_phone_numbers_are_masked_or_nulled(check):
    check(
        mask_phone,
        "string",
        {
            "23812345678": "238xxxx5678",
            "1234567": "123xxxx",
            "+0023812345678": "+00xxxx2345678",
            "😀😀😀😀😀😀😀😀": "😀😀😀xxxx😀",
            "123456": None,
            "无号码": None,
            "": "",
            None: None,
        },
    )


def test_repair_user_name_removes_only_line_feeds(check):
    check(
        repair_user_name,
        "string",
        {"al\nice\r": "alice\r", "\n\n": "", " a\\n ": " a\\n ", None: None},
    )


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(check):
    valid = {
        "+3": 3,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        "+",
        " 1",
        "1 ",
        "1\n",
        "1\r",
        "\x001",
        "1.",
        "1.0",
        "1e3",
        "+-1",
        "１",
        "2147483648",
        None,
    ]
    check(
        lambda text: parse_integer(text, "int"),
        "string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_decode_line_replaces_invalid_utf8_like_python(check):
    random_choices = random.Random(1).choices
    alphabet = b"\tA\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe4\xed\xf0\xf4\xf5\xff"
    payloads = {bytes(random_choices(alphabet, k=index % 7)) for index in range(3000)}
    check(
        decode_line,
        "binary",
        {payload: payload.decode(errors="replace") for payload in payloads},
    )


def test_ip_number_accepts_only_dotted_decimal_ipv4(check):
    valid = {
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "010.001.00.9": 0x0A010009,
        "1.22.199.249": 0x0116C7F9,
    }
    invalid = [
        *(
            "",
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.256",
            "260.1.1.1",
            "1.2.3.0004",
            "1..3.4",
            "1.2.3.",
            ".1.2.3",
        ),
        *(
            " 1.2.3.4",
            "1.2.3.4\n",
            "1.2.3.4:80",
            "+1.2.3.4",
            "1.-2.3.4",
            "::1",
            "1.2.3.４",
            "1.2.3.4,5.6.7.8",
            None,
        ),
    ]
    check(ip_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_ip_number_handles_all_octet_formats_in_every_position(check):
    octet_strings = {
        f"{value:0{width}d}" for value in range(1000) for width in (1, 2, 3)
    }
    expected = {}
    for octet in octet_strings:
        for position in range(4):
            octets = ["1", "20", "003"]
            octets.insert(position, octet)
            expected[".".join(octets)] = (
                int.from_bytes(map(int, octets)) if int(octet) < 256 else None
            )
    check(ip_number, "string", expected)


def test_network_label_uses_cidr_notation(check):
    check(
        network_label,
        "bigint",
        {0: "0.0.0.0/24", 0xC0A807: "192.168.7.0/24", 0xFFFFFF: "255.255.255.0/24"},
    )


@pytest.mark.parametrize("zone", ["Asia/Shanghai", "UTC", "America/New_York"])
def test_event_day_respects_time_zone_and_dst(check, zone):
    dst_timestamps_1988 = range(579_000_000, 579_000_000 + DAY, 1200)
    timestamps = [0, MIDNIGHT - 1, MIDNIGHT, LAST_VALID_SECOND, *dst_timestamps_1988]
    expected = {
        timestamp: datetime.fromtimestamp(timestamp, ZoneInfo(zone)).date()
        for timestamp in timestamps
    }
    check(lambda timestamp: event_day(timestamp, zone), "bigint", expected)


def test_day_is_finalized_exactly_48_hours_after_it_starts(check):
    expected = {
        MIDNIGHT - DAY: False,
        MIDNIGHT + 2 * DAY - 1: False,
        MIDNIGHT + 2 * DAY: True,
    }
    check(
        lambda now: is_settled(lit(date(2024, 5, 1)), timestamp_seconds(now)),
        "bigint",
        expected,
    )


def test_floor_division_is_exact(check):
    check(
        lambda value: floor_div(value, 5),
        "bigint",
        {value: value // 5 for value in (-6, -5, -1, 0, 4, 2**62 + 3)},
    )


def test_isin_integers_handles_bigint_bounds_and_empty_list(check):
    numbers = [-(2**63), 0, 2**63 - 1]
    check(
        lambda _: isin_integers("value", numbers),
        "bigint",
        {**dict.fromkeys(numbers, True), 1: False},
    )
    check(lambda _: isin_integers("value", []), "bigint", {0: False})


def test_day_region_label_round_trips_empty_names_and_underscores(check):
    day = date(2024, 5, 1)
    expected = {region: (day, region) for region in ("North", "", "a_b_", "_")}
    check(
        lambda region: unpack_day_region(pack_day_region(lit(day), region)),
        "string",
        expected,
    )
