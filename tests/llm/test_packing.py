import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from memberflow.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from memberflow.llm.packing_plan import (
    best_fit_decreasing,
    find_exact_fit_patterns,
    fit_repeats,
    plan_sequences,
    sequence_count,
)
from memberflow.llm.vocabularies import TextEncoder, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
)
from tests.support import make_df, collect_sorted


def assert_gapless(placements, capacity):
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def build_length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)


@pytest.mark.parametrize("capacity", [1, 7, 128, 1024, 4096])
def test_plan_has_one_slot_per_piece(capacity):
    rng = np.random.default_rng(capacity)
    for lengths in (
        [],
        [1] * 5000,
        [capacity // 2 + 1] * 9,
        rng.integers(1, capacity + 1, 4000),
    ):
        histogram = build_length_histogram(lengths, capacity)
        plan = plan_sequences(histogram)
        assert all(
            sum(pattern.lengths) <= capacity and pattern.repeats > 0 for pattern in plan
        )
        assert sorted(
            length for pattern in plan for length in pattern.lengths * pattern.repeats
        ) == sorted(lengths)
        assert sequence_count(plan) <= sequence_count(best_fit_decreasing(histogram))


def test_pattern_fitting_finds_perfect_packing_that_best_fit_misses():
    histogram = (
        build_length_histogram([26, 30, 44, 27, 33, 40, 31, 34, 35, 28, 28, 44], 100)
        * 1_000_000
    )
    patterns = find_exact_fit_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    assert repeats.min() >= 0 and (patterns.sum(axis=1) == 100).all()
    assert np.bincount(patterns.ravel(), np.repeat(repeats, 3), 101) == pytest.approx(
        histogram, rel=1e-3
    )
    assert (
        sequence_count(plan_sequences(histogram))
        < 4_001_000
        < 4_300_000
        < sequence_count(best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_strings", [True, False])
def test_encoder_matches_tokenizers_library(name, special_strings):
    path = str(vocabulary_path(name))
    tokenizer = Tokenizer.from_file(path)
    encoder = TextEncoder(path, special_strings)
    tokenizer.encode_special_tokens = not special_strings
    rng = random.Random(9)
    fragments = [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u2028",
        "'s",
        "'LL",
        "the",
        "ing",
        "é",
        "😀",
        "...",
        "12",
        "٣",
        "\x1f",
    ]
    texts = (
        EDGE_CASE_TEXTS[1:]
        + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
        + [" " * 1_100_000 + "x"]
    )
    texts += [
        tokenizer.decode([token_id])
        for token_id in range(0, tokenizer.get_vocab_size(), 7)
    ]
    for text in texts:
        assert (
            encoder.encode(text.encode()).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_path):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_prose(seed, 1 + seed * seed % 90) for seed in range(200)]
        + [" a" * 63, " a" * 64, " a" * 9000]
    )
    rows = [*enumerate(texts), (None, "no id")]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, rows), tokenizer_path, 2, 64), 64
    )

    pieces = packed_df.orderBy("piece").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            sequence.ids, "<u4", piece.length, 4 * piece.offset
        ).tolist()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    n_sequences = assert_gapless(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )
    assert n_sequences <= 1.01 * sum(map(len, tokens_by_doc.values())) / 64 + 1


def test_packs_duplicate_pieces_and_leaves_invalid_lengths_unassigned(
    spark, no_broadcasts
):
    invalid_rows = [(2, 0, None), (3, 0, 0), (4, 0, 11)]
    rows = (
        [(1, 0, 5)] * 6 + [(doc_id, None, 2) for doc_id in range(10_000)] + invalid_rows
    )
    packed_rows = collect_sorted(
        pack_pieces(
            make_df(spark, rows, doc_id="bigint", piece="int", length="int"), 10
        )
    )
    assert [row[:3] for row in packed_rows] == sort_rows(rows)
    assert [row[:3] for row in packed_rows if row[3] is None] == invalid_rows
    assert (
        assert_gapless(
            [(row[3], row[4], row[2]) for row in packed_rows if row[3] is not None], 10
        )
        == 2003
    )
