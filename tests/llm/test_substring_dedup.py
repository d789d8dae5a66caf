import random
from collections import Counter

import pytest

from memberflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)
from tests.support import collect_sorted


def get_word_windows(text, length):
    words = split_words(text)
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_dedup(rows, length):
    """Yield each document's ID, word count and words left after removing windows seen in a lower-ID document."""
    rank = lambda doc_id: float("inf") if doc_id is None else doc_id
    first_seen_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for window in get_word_windows(text, length):
            first_seen_rank.setdefault(window, rank(doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate(get_word_windows(text, length))
            if first_seen_rank[window] < rank(doc_id)
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(length)
        }
        yield doc_id, len(split_words(text)), [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]


def make_overlapping_corpus():
    rng = random.Random(4)
    source_words = split_words(generate_prose(0, 90))
    texts = EDGE_CASE_TEXTS + ["again " * 40, "again " * 13, "again " * 12]
    for seed in range(1, 60):
        start = rng.randrange(60)
        excerpt = " ".join(
            source_words[start : start + rng.choice([4, 8, 12, 13, 14, 30])]
        )
        texts.append(
            f"{generate_prose(seed, rng.randrange(1, 30))}\t{excerpt}\n{generate_prose(-seed, rng.randrange(1, 60), 2)}"
        )
    rng.shuffle(texts)
    duplicate_text = generate_prose(99, 20)
    return [
        *enumerate(texts, start=-5),
        (None, " ".join(source_words)),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, f"x {duplicate_text}"),
    ]


@pytest.mark.parametrize(
    ("window_words", "block_bytes"), [(13, 700), (13, 1 << 20), (1, 700), (6, 3000)]
)
def test_dedup_matches_brute_force(spark, window_words, block_bytes):
    rows = make_overlapping_corpus()
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window_words, window_words, block_bytes
    ).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window_words))
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in result
    )


def test_window_size_doubles_until_no_duplicates_are_found(spark):
    rows = make_overlapping_corpus()
    window_counts = {
        n: Counter(window for _, text in rows for window in get_word_windows(text, n))
        for n in (4, 8, 13, 26, 52, 104)
    }

    def get_longest_repeat(text):
        return max(
            (
                n
                for n in window_counts
                if any(
                    window_counts[n][window] > 1 for window in get_word_windows(text, n)
                )
            ),
            default=0,
        )

    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=2000
    )
    assert collect_sorted(result_df.select("doc_id", "longest_repeat")) == sort_rows(
        (doc_id, get_longest_repeat(text)) for doc_id, text in rows
    )


def test_preserves_whitespace_including_in_text_longer_than_a_block(
    spark, no_broadcasts
):
    passage = generate_prose(1, 20)
    long_text = generate_prose(2, 100_000, 10**9)
    rows = [
        (1, f"{passage} {passage}"),
        (2, f" Ünï\t\n{passage}\n\nend  "),
        (3, f"{long_text} {passage}"),
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), block_bytes=1 << 16
    )
    assert collect_sorted(result_df.select("doc_id", "text", "removed")) == [
        (1, rows[0][1], []),
        (2, " Ünï\t\nend  ", [{"start": 1, "end": 21}]),
        (3, f"{long_text} ", [{"start": 100_000, "end": 100_020}]),
    ]
