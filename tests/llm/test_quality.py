import random
import re
from collections import Counter

from memberflow.llm.quality import LINE_RULES, QualityRules, judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import make_df, get_executed_plan


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def run_quality_checks(spark, texts, **rules):
    return (
        judge_quality(make_documents_df(spark, enumerate(texts)), QualityRules(**rules))
        .orderBy("doc_id")
        .collect()
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(8)
    fragments = ["a ", "b ", "c ", "é😀 ", "#<", "\n", "\n", "\r", " "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
    ]
    texts += [
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(1, 30) + " ha" * 30,
        generate_prose(1, 30) + " ha" * 31,
        generate_prose(2, 150_000, 40),
    ]
    assert [tuple(row[2:8]) for row in run_quality_checks(spark, texts)] == list(
        map(plain_measures, texts)
    )


def test_attributes_each_line_to_first_failed_rule(spark):
    rule_by_line = {
        "Copyright 2024. All Rights Reserved.": "boilerplate",
        "Home | Terms of use | Contact": "boilerplate",
        "Home | News | About us.": "navigation",
        "Shop > Shoes > Running": "navigation",
        "» Read more": "navigation",
        "a heading without an end": "punctuation",
        "Hi. and then a long tail of keywords keywords keywords": "punctuation",
        "BUY!! THIS!! NOW!!": "punctuation",
        "cheap### pills$$$ here.": "punctuation",
        'She said: "We are home."': None,
        "これは文です。": None,
        "If a > b and b > c, then the first number is the largest of all three.": None,
        "The privacy policy is discussed at length. " * 6: None,
        " \t": None,
    }
    for row, (line, rule) in zip(
        run_quality_checks(spark, rule_by_line), rule_by_line.items()
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        ), line
        assert row.text == ("" if rule else line)


def test_rejects_document_when_removed_chars_exceed_threshold(spark):
    body = "x" * 68 + "."
    rows = run_quality_checks(
        spark, [f"{body}\n{'y' * 30}", f"{body}\n{'y' * 31}", body, None], min_words=1
    )
    expected = [(body, 30, True), (body, 31, False), (body, 0, True), ("", 0, False)]
    assert [(row.text, row.lost_chars, row.kept) for row in rows] == expected


def test_query_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        judge_quality(
            make_df(spark, [(1, "text")], doc_id="bigint", text="string")
        ).filter("kept")
    )
    assert not re.search("Python|Exchange", plan)
