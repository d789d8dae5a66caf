"""Column expressions for decoding, parsing and sanitizing log lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    overlay,
    replace,
    rtrim,
    sha2,
    split,
    when,
)

FIELD_SEPARATOR = "\t"

# The mask covers characters 4 to 7, so a phone number needs at least seven characters to be masked.
PHONE_MASK = "xxxx"
PHONE_MASK_START = 4
MASKABLE_LENGTH = 7


def decode_line(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with one U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def drop_trailing_separators(line: Column) -> Column:
    """Strip trailing separators so that trailing empty fields are not counted."""
    # Trimming copies the string, so only trim the few lines that end with a separator.
    return when(
        line.endswith(FIELD_SEPARATOR), rtrim(line, lit(FIELD_SEPARATOR))
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line on tabs. A null or empty line returns an empty array."""
    return when(line != "", split(line, FIELD_SEPARATOR)).otherwise(array())


def join_fields(*fields: Column | str) -> Column:
    return concat_ws(FIELD_SEPARATOR, *fields)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optional sign and ASCII digits as `data_type`. Return null for other input or on overflow.

    A plain cast would also accept whitespace around the number.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def is_short_phone(phone: Column) -> Column:
    """Check whether a phone number is non-empty but too short to mask."""
    return length(phone).between(1, MASKABLE_LENGTH - 1)


def mask_phone(phone: Column) -> Column:
    """Mask the middle of a phone number. Empty strings are unchanged; numbers too short to mask become null."""
    masked = overlay(phone, lit(PHONE_MASK), PHONE_MASK_START)
    return when(length(phone) >= MASKABLE_LENGTH, masked).when(phone == "", phone)


def repair_user_name(name: Column) -> Column:
    """Remove line feeds, which would split a record in newline-delimited storage."""
    return replace(name, lit("\n"))


def isin_strings(expression: str, values: Iterable[str | None]) -> Column:
    """Build an IN filter, avoiding the per-value JVM call of `Column.isin`. Hex literals need no escaping."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS string)"
        for value in values
        if value is not None
    )
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def fingerprint(value: Column) -> Column:
    """Return a SHA-256 digest, used in place of long or sensitive values when only equality matters."""
    return sha2(value, 256)


def truncate_with_digest(text: Column, max_bytes: int) -> Column:
    """Truncate text longer than `max_bytes`, appending its digest so that distinct values stay distinct."""
    truncated = concat(left(text, lit((max_bytes - 64) // 4)), fingerprint(text))
    return when(octet_length(text) > max_bytes, truncated).otherwise(text)
