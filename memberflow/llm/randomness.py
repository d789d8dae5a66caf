"""Statistical randomness tests for strings, implemented as column expressions.

The null hypothesis of each test is that the characters are independent and uniform over the
alphabet of the string's encoding. A small p-value indicates structure, such as a name, path or counter.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    least,
    length,
    lit,
    log,
    log1p,
    log2,
    position,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from memberflow.llm.expressions import indices, let, total


class Encoding(NamedTuple):
    name: str
    alphabet: str
    # Required character classes, which a random string in this encoding almost certainly contains.
    needs: tuple[str, ...]


_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
_MIXED_CHAR_CLASSES = ("[A-Z]", "[a-z]", "[0-9]")

# Common encodings for secret keys, ordered by ascending alphabet size.
ENCODINGS = (
    Encoding("base16", _DIGITS + "abcdef", ("[a-f]", "[0-9]")),
    Encoding("base16", _DIGITS + "ABCDEF", ("[A-F]", "[0-9]")),
    Encoding("base32", _UPPER + "234567", ("[A-Z]", "[2-7]")),
    Encoding("base36", _DIGITS + _UPPER, ("[A-Z]", "[0-9]")),
    Encoding("base36", _DIGITS + _LOWER, ("[a-z]", "[0-9]")),
    Encoding("base62", _UPPER + _LOWER + _DIGITS, _MIXED_CHAR_CLASSES),
    Encoding("base64", _UPPER + _LOWER + _DIGITS + "+/", _MIXED_CHAR_CLASSES),
    Encoding("base64url", _UPPER + _LOWER + _DIGITS + "_-", _MIXED_CHAR_CLASSES),
)

# P-values are binned on a log scale with this many steps per factor of e, down to exp(-50).
_GRID = 32
_LAST_STEP = 50 * _GRID


def assess_randomness(token: Column) -> Column:
    """Return a struct (encoding, length_class, p_value) for an ASCII token, or null if no encoding matches.

    The p-value combines the three tests using Fisher's method. Length classes are power-of-two buckets.
    """

    def run_tests(encoding: Column) -> Column:
        base = length(encoding.alphabet)
        symbols = transform(
            split(token, ""),
            lambda character: position(character, encoding.alphabet) - 1,
        )
        neg_log_p = let(
            symbols,
            lambda xs: -(
                _uniformity_log_p(xs, base)
                + _runs_test_log_p(xs, base)
                + _serial_correlation_log_p(xs, base)
            ),
        )
        assessment = struct(
            encoding.label.alias("encoding"),
            floor(log2(length(token) + 0.5)).alias("length_class"),
            let(neg_log_p, lambda x: exp(-x) * (1 + x + x * x / 2)).alias("p_value"),
        )
        return when(encoding.isNotNull(), assessment)

    return let(_infer_encoding(token), run_tests)


def compute_fdr_cutoffs(
    assessments_df: DataFrame, false_discovery_rate: float
) -> dict[tuple[str, int], float]:
    """Compute the maximum p-value at which a token is classified as structured, per encoding and length class.

    Uses the Benjamini-Hochberg procedure: among tokens classified as structured, the expected fraction
    that are actually random is at most `false_discovery_rate`. Tokens are stratified by length because
    the tests have much more power on long ones. P-values are rounded up to a grid, which preserves the
    FDR guarantee and replaces a global sort with a fixed-size histogram.
    """
    stratum_columns = ["encoding", "length_class"]
    step = least(
        coalesce(floor(-log("p_value") * _GRID), lit(_LAST_STEP)), lit(_LAST_STEP)
    )
    binned_p_value = exp(-col("step") / _GRID)
    rank = F.sum("count").over(
        Window.partitionBy(*stratum_columns).orderBy(desc("step"))
    )
    n_tests = F.sum("count").over(Window.partitionBy(*stratum_columns))
    cutoffs_df = (
        assessments_df.groupBy(*stratum_columns, step.alias("step"))
        .count()
        .withColumn("holds", binned_p_value <= false_discovery_rate * rank / n_tests)
        .filter("holds")
        .groupBy(*stratum_columns)
        .agg(F.max(binned_p_value))
    )
    return {
        (encoding, length_class): cutoff
        for encoding, length_class, cutoff in cutoffs_df.collect()
    }


def is_likely_random(
    assessment: Column, cutoffs: dict[tuple[str, int], float]
) -> Column:
    """Check whether the p-value from `assess_randomness` exceeds the cutoff for its encoding and length class."""
    entries = [
        lit(part)
        for (name, length_class), cutoff in cutoffs.items()
        for part in (f"{name}:{length_class}", cutoff)
    ]
    stratum_key = concat_ws(":", assessment.encoding, assessment.length_class)
    cutoff = try_element_at(
        create_map(*entries).cast("map<string, double>"), stratum_key
    )
    return assessment.p_value > coalesce(cutoff, lit(0.0))


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        is_match = token.rlike(
            "^"
            + "".join(f"(?=.*?{char_class})" for char_class in encoding.needs)
            + f"[{encoding.alphabet}]++$"
        )
        return when(
            is_match,
            struct(
                lit(encoding.name).alias("label"),
                lit(encoding.alphabet).alias("alphabet"),
            ),
        )

    return coalesce(*map(match_encoding, ENCODINGS))


def _log_normal_tail(z: Column) -> Column:
    """Approximate the log of the normal tail probability for z >= 0, to 0.3% (Börjesson and Sundberg, 1979)."""
    return -z * z / 2 - log(
        math.sqrt(2 * math.pi) * (0.661 * z + 0.339 * sqrt(z * z + 5.51))
    )


def _two_sided_log_p(z: Column) -> Column:
    return least(math.log(2) + let(F.abs(z), _log_normal_tail), lit(0.0))


def _uniformity_log_p(symbols: Column, base: Column) -> Column:
    """Return the log p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    n, dof = size(symbols).cast("bigint"), base - 1
    counts = transform(
        indices(base), lambda symbol: n - size(array_remove(symbols, symbol))
    )
    statistic = total(transform(counts, lambda count: count * count)) / n * base - n
    variance = 2 / (9 * dof)
    return let(
        (cbrt(statistic / dof) - 1 + variance) / sqrt(variance),
        lambda z: when(z >= 0, _log_normal_tail(z)).otherwise(
            log1p(-exp(_log_normal_tail(-z)))
        ),
    )


def _runs_test_log_p(symbols: Column, base: Column) -> Column:
    """Return the log p-value of a runs test on the lower and upper halves of the alphabet."""
    n_pairs = size(symbols) - 1
    transitions = F.filter(
        indices(n_pairs),
        lambda i: (symbols[i] * 2 < base) != (symbols[i + 1] * 2 < base),
    )
    return _two_sided_log_p((2 * size(transitions) - n_pairs) / sqrt(n_pairs))


def _serial_correlation_log_p(symbols: Column, base: Column) -> Column:
    """Return the log p-value of a lag-1 serial correlation test."""
    n_pairs = size(symbols) - 1
    products = transform(
        indices(n_pairs),
        lambda i: (2 * symbols[i] - base + 1) * (2 * symbols[i + 1] - base + 1),
    )
    return _two_sided_log_p(3 * total(products) / (base * base - 1) / sqrt(n_pairs))
