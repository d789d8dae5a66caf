"""Conversions between IPv4 strings and integers."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, shiftright, substring_index, when

ADDRESS_BITS = 32
LAST_ADDRESS = 2**ADDRESS_BITS - 1

_OCTET_PATTERN = "(?:[01][0-9][0-9]|2[0-4][0-9]|25[0-5]|[0-9][0-9]?)"
_IPV4_PATTERN = (
    rf"\A{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)


def ip_number(ip: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer, or null if it is invalid.

    Octets with leading zeros are parsed as decimal. Whitespace, ports, lists and IPv6 are invalid.
    """
    halves = (substring_index(ip, ".", side) for side in (2, -2))
    a, b, c, d = (
        substring_index(half, ".", side).cast("bigint")
        for half in halves
        for side in (1, -1)
    )
    return when(ip.rlike(_IPV4_PATTERN), ((a * 256 + b) * 256 + c) * 256 + d)


def network_label(network: Column) -> Column:
    """Spell the top 24 bits of an address as a network, such as 192.168.7.0/24."""
    octets = (shiftright(network, bits).bitwiseAND(255) for bits in (16, 8, 0))
    return format_string("%d.%d.%d.0/24", *octets)
