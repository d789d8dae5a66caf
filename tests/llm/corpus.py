"""Builders for small test corpora."""

import random
import re

from tests.support import make_df

# Null, empty and blank texts, unusual whitespace and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "no\u00a0break\u2003em\x1cfile\x85next line",
    "Ünï ÇØDE İstanbul 😀 𝒳 漢字\x00nul",
    "line one.\r\nline two.\r\n",
    "▁marked ▁▁twice▁",
    "before <|endoftext|> after <s> </s>",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join("etaoinshrd"[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]
    separators = (
        ".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " "
        for index in range(n_words)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def make_documents_df(spark, rows, n_partitions: int = 3):
    """Create a (doc_id, text) DataFrame that is hash-partitioned by doc_id."""
    return make_df(spark, rows, doc_id="bigint", text="string").repartition(
        n_partitions, "doc_id"
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
