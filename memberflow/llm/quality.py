"""Line-level quality filtering: drop failing lines, then evaluate each document by the fraction removed.

All rules are row-level column expressions, so they need no shuffle or Python UDF.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_count,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from memberflow.llm.documents import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    restore_passthrough_columns,
    split_words,
    prepare_documents,
)
from memberflow.llm.expressions import indices, let, total
from memberflow.operators.projection import evaluate_once

# Rules in priority order. A failing line is attributed to the first rule it fails.
LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Phrases found in legal notices, consent banners and placeholder pages.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = "[.!?…。！？؟।]"
_REPEATED_PUNCTUATION = r"[!?#*$%&|<>]{2,}"
_MENU_SEPARATOR = f"[|»›•·>](?![^{WHITESPACE_CHARS}])"

_WINDOW_WORDS = 3
_START_BITS = 31
_MAX_NOTICE_CHARS = 200
_MAX_MENU_ITEM_WORDS = 3

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_LINE_COUNT_COLUMNS = [f"n_{rule}_lines" for rule in LINE_RULES]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `judge_quality`. A document exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a quality rule, and flag documents that lose too much text as a result.

    A line fails `boilerplate` if it is a short notice with a known phrase; `navigation` if it is a
    link label or a menu of short items; and `punctuation` if no sentence ends in its second half, or
    if it has a punctuation run like "!!" or "###" for every four words. Blank lines are preserved.

    Returns every row with its cleaned `text` and these columns, overwriting any of the same name:

    - Metrics on the original text: `n_words`, `word_chars` (characters in words), `n_symbols`,
      `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words` (words in
      trigrams that occur more than once).
    - `base_failed`: the document has too few words, or too many repeated ones.
    - `kept`: not `base_failed`, and failing lines make up at most `max_lost_percent` of its characters.
    - `lost_chars`, and the number of lines removed by each rule.

    Null text is treated as empty and fails the minimum word count. Rows are evaluated independently,
    regardless of id or length. Empty input returns no rows.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    df = prepare_documents(docs).withColumns(
        {"words": split_words(text), "lines": split(text, "\n")}
    )
    df = evaluate_once(
        df.withColumn("window_keys", _window_keys(words)),
        n_words=size(words),
        word_chars=F.length(concat_ws("", words)),
        n_symbols=regexp_count(text, lit(_SYMBOL)),
        n_dup_lines=let(
            F.filter(lines, _has_word),
            lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
        ),
        n_repeat_words=_count_repeated_words(
            words, _find_repeat_candidates(col("window_keys"))
        ),
        faults=transform(lines, _first_failed_rule),
    ).withColumns({name: col(name).cast("bigint") for name in _METRIC_COLUMNS})

    failed_rules = col("faults")
    n_words = col("n_words")
    lost_chars = col("lost_chars")
    evaluated_df = df.withColumns(
        {
            "base_failed": (n_words < rules.min_words)
            | (100 * col("n_repeat_words") > rules.max_repeat_percent * n_words),
            "lost_chars": total(
                transform(
                    F.filter(lines, lambda _, i: failed_rules[i].isNotNull()), F.length
                )
            ),
            "allowed": rules.max_lost_percent * F.length(text).cast("bigint"),
            "text": array_join(
                F.filter(lines, lambda _, i: failed_rules[i].isNull()), "\n"
            ),
            **{
                name: _count_occurrences(failed_rules, rule)
                for name, rule in zip(_LINE_COUNT_COLUMNS, LINE_RULES)
            },
        }
    ).withColumn("kept", ~col("base_failed") & (100 * lost_chars <= col("allowed")))
    return restore_passthrough_columns(
        evaluated_df,
        docs,
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "lost_chars",
        *_LINE_COUNT_COLUMNS,
    )


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE_CHARS}]")


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("bigint")


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases))


def _has_high_match_density(line: Column, pattern: str, words_per_match: int) -> Column:
    """Check whether a line has at least two matches, and at least one per `words_per_match` words."""
    return let(
        regexp_count(line, lit(pattern)),
        lambda matches: (matches >= 2)
        & (regexp_count(line, lit(WORD_PATTERN)) <= words_per_match * matches),
    )


def _first_failed_rule(line: Column) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes them all."""

    def apply_rules(length: Column) -> Column:
        is_short = length <= _MAX_NOTICE_CHARS
        is_label = is_short & line.rlike(
            rf"(?i)^\P{{L}}*(?:{_build_alternation_regex(NAVIGATION_LABELS)})\P{{L}}*$"
        )
        is_menu = _has_high_match_density(
            line, _MENU_SEPARATOR, _MAX_MENU_ITEM_WORDS + 1
        )
        is_unterminated = ~right(line, shiftright(length + 1, 1)).rlike(_SENTENCE_END)
        return (
            when(~_has_word(line), lit(None))
            .when(
                is_short
                & line.rlike(f"(?i){_build_alternation_regex(BOILERPLATE_PHRASES)}"),
                "boilerplate",
            )
            .when(is_label | is_menu, "navigation")
            .when(
                is_unterminated
                | _has_high_match_density(line, _REPEATED_PUNCTUATION, 4),
                "punctuation",
            )
        )

    return let(F.length(line), apply_rules)


def _window_keys(words: Column) -> Column:
    """Return sorted integer keys, one per word window, with the hash in the high bits and the start in the low bits.

    Integers sort much faster than strings.
    """

    def build_key(start: Column) -> Column:
        phrase_hash = F.hash(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return shiftleft(phrase_hash.cast("bigint"), _START_BITS).bitwiseOR(start)

    return sort_array(transform(indices(size(words) - _WINDOW_WORDS + 1), build_key))


def _find_repeat_candidates(keys: Column) -> Column:
    """Return the start indices of windows that share a hash with another window."""
    collisions = F.filter(
        indices(size(keys) - 1), lambda i: keys[i + 1] - keys[i] < 2**_START_BITS
    )
    candidate_keys = array_distinct(
        flatten(transform(collisions, lambda i: array(keys[i], keys[i + 1])))
    )
    return transform(
        candidate_keys, lambda key: key.bitwiseAND(2**_START_BITS - 1).cast("int")
    )


def _count_repeated_words(words: Column, starts: Column) -> Column:
    """Count the words covered by duplicate windows among those at `starts`. Sorting makes duplicates adjacent."""

    def build_window(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicates(windows: Column) -> Column:
        def equals_neighbour(window: Column, i: Column) -> Column:
            return (window.phrase == get(windows, i - 1).phrase) | (
                window.phrase == get(windows, i + 1).phrase
            )

        return F.filter(windows, equals_neighbour)

    sorted_windows = sort_array(transform(starts, build_window))
    covered = transform(
        let(sorted_windows, find_duplicates),
        lambda window: sequence(window.start, window.start + _WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(covered)))
