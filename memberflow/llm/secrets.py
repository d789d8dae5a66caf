"""Detect and redact credentials using known patterns and randomness tests.

Spans are detected with row-level column expressions, so document text is never shuffled. Only the
randomness test cutoffs require a pass over the whole corpus.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    explode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from memberflow.llm.documents import restore_passthrough_columns, prepare_documents
from memberflow.llm.expressions import indices, let, running_totals
from memberflow.llm.randomness import (
    assess_randomness,
    is_likely_random,
    compute_fdr_cutoffs,
)
from memberflow.operators.projection import evaluate_once


class SecretPattern(NamedTuple):
    """An ASCII regex whose capture `group` is a secret if it has at least `min_chars` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Known patterns: an assignment to a credential-like name, a cloud access key id, and a long hex string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_chars=12),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

RANDOM = "random"

# Candidate tokens for the randomness tests, which have too little power below 20 characters.
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = SecretPattern(
    RANDOM, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{20,}}"
)

_SPAN_FIELDS = ("kind", "start", "end", "byte_start", "byte_end", "match_start")


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end, byte_start, byte_end, match_start) for each text.

    `start` and `end` (exclusive) are code point offsets of the secret itself, which for an assignment
    is the value. The full match, including an assignment's variable name, runs from `match_start` to
    `end`. Spans are sorted by match start, then in `KNOWN_SECRET_PATTERNS` order, with `random` last.
    Spans of different kinds may overlap.

    Every long token that matches an encoding is tested for randomness, and is classified as `random`
    unless the tests detect structure. Among the distinct tokens excluded this way, the expected
    fraction that are actually random is at most `false_discovery_rate`.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Each row gets its own spans,
    regardless of id or length. An existing `secrets` column is overwritten. Empty input returns no rows.
    """
    return restore_passthrough_columns(
        _scan_secrets(docs, false_discovery_rate), docs, "secrets"
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `placeholder`, merging overlapping or adjacent spans.

    Preserves all rows and adds `n_secrets`, the span count. Edge cases are handled as in `find_secrets`.
    """
    text, secrets = col("text"), col("secrets")

    def split_on_secrets(text_bytes: Column) -> Column:
        gaps = _find_span_gaps(secrets, length(text_bytes))
        return transform(
            gaps,
            lambda gap: substring(text_bytes, gap.start + 1, gap.size).cast("string"),
        )

    redacted = array_join(let(text.cast("binary"), split_on_secrets), placeholder)
    redacted_df = _scan_secrets(docs, false_discovery_rate).withColumns(
        {
            "text": when(size(secrets) > 0, redacted).otherwise(text),
            "n_secrets": size(secrets).cast("bigint"),
        }
    )
    return restore_passthrough_columns(redacted_df, docs, "n_secrets")


def _scan_secrets(docs: DataFrame, false_discovery_rate: float) -> DataFrame:
    df = prepare_documents(docs).withColumn("text", make_valid_utf8("text"))
    tokens_df = df.select(
        explode(regexp_extract_all("text", lit(_CANDIDATE_PATTERN.pattern), 0)).alias(
            "token"
        )
    )
    assessments_df = evaluate_once(
        tokens_df.distinct(), verdict=assess_randomness(col("token"))
    ).filter("verdict IS NOT NULL")
    cutoffs = compute_fdr_cutoffs(
        assessments_df.select("verdict.*"), false_discovery_rate
    )

    known_matches = [
        _find_matches(secret_pattern, rank)
        for rank, secret_pattern in enumerate(KNOWN_SECRET_PATTERNS)
    ]
    random_matches = F.filter(
        _find_matches(_CANDIDATE_PATTERN, len(known_matches)),
        lambda match: let(
            assess_randomness(match.value),
            lambda assessment: is_likely_random(assessment, cutoffs),
        ),
    )
    sorted_matches = sort_array(concat(*known_matches, random_matches))
    spans = transform(
        sorted_matches,
        lambda match: struct(*(match[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return evaluate_once(df, secrets=spans)


def _find_matches(secret_pattern: SecretPattern, rank: int) -> Column:
    """Find the leftmost, non-overlapping matches in `text`, deriving offsets from cumulative gap and match lengths."""
    text = col("text")

    def locate_matches(matches: Column) -> Column:
        def compute_end_offsets(gaps: Column) -> Column:
            def sum_lengths(length_fn) -> Column:
                return running_totals(
                    transform(
                        matches, lambda match, i: length_fn(gaps[i]) + length(match)
                    )
                )

            return arrays_zip(
                sum_lengths(length).alias("chars"),
                sum_lengths(octet_length).alias("bytes"),
            )

        def build_span(end: Column, i: Column) -> Column:
            return let(
                (
                    regexp_extract(
                        matches[i], secret_pattern.pattern, secret_pattern.group
                    )
                    if secret_pattern.group
                    else matches[i]
                ),
                lambda value: struct(
                    (end.chars - length(matches[i])).alias("match_start"),
                    lit(rank).alias("rank"),
                    lit(secret_pattern.kind).alias("kind"),
                    (end.chars - length(value)).alias("start"),
                    end.chars.alias("end"),
                    (end.bytes - length(value)).alias("byte_start"),
                    end.bytes.alias("byte_end"),
                    value.alias("value"),
                ),
            )

        # Most texts have no match, so skip the second regex scan for those.
        gaps = when(size(matches) > 0, split(text, secret_pattern.pattern))
        return transform(let(gaps, compute_end_offsets), build_span)

    spans = let(
        regexp_extract_all(text, lit(secret_pattern.pattern), 0), locate_matches
    )
    return F.filter(
        spans, lambda span: span.end - span.start >= secret_pattern.min_chars
    )


def _find_span_gaps(spans: Column, n_bytes: Column) -> Column:
    """Return the byte ranges (start, size) before, between and after the spans, using a sweep-line algorithm."""

    def build_event(offset: Column, is_start: bool) -> Column:
        return struct(
            offset.cast("int").alias("at"), lit(-1 if is_start else 1).alias("closes")
        )

    def find_merged_bounds(events: Column) -> Column:
        def filter_by_depth(depths: Column) -> Column:
            return F.filter(
                events.at,
                lambda _, i: (depths[i] == 0) | (depths[i] == events[i].closes),
            )

        return let(running_totals(events.closes), filter_by_depth)

    def bounds_to_gaps(bounds: Column) -> Column:
        def build_gap(i: Column) -> Column:
            start = bounds[2 * i]
            return struct(
                start.alias("start"), (bounds[2 * i + 1] - start).alias("size")
            )

        return transform(indices(shiftright(size(bounds), 1)), build_gap)

    events = flatten(
        transform(
            spans,
            lambda span: array(
                build_event(span.byte_start, True), build_event(span.byte_end, False)
            ),
        )
    )
    return let(
        concat(
            array(lit(0)), let(sort_array(events), find_merged_bounds), array(n_bytes)
        ),
        bounds_to_gaps,
    )
