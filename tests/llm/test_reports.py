"""Tests that compare reports on the sample corpus with reference implementations and run the pipeline end to end."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from memberflow.llm import queries
from tests.llm.corpus import sort_rows, generate_prose
from tests.llm.test_packing import assert_gapless
from tests.llm.test_quality import plain_measures
from tests.llm.test_simhash import (
    brute_force_close_pairs,
    brute_force_components,
    plain_fingerprint,
)
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def sample(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    "report", [queries.exact_copy_groups, queries.texts_without_boilerplate]
)
def test_reports_match_reference_sql(spark, sample_dir, report):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.get_corpus_reference_query(report))
        result_df = report(spark, sample_dir)
        assert (result_df.columns, collect_sorted(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )


def test_repeated_passages(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, n_words, retained_words in brute_force_dedup(sample, 13)
    ]
    assert [
        row[:4] for row in collect_sorted(queries.repeated_passages(spark, sample_dir))
    ] == expected


def test_sentence_piece_round_trip(spark, sample_dir, sample, piece_model_path):
    tokenizer = SentencePieceProcessor(model_file=piece_model_path)
    encoded = [
        (doc_id, tokenizer.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in sample
    ]
    assert collect_sorted(queries.sentence_piece_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_near_duplicate_groups(spark, sample_dir, sample):
    fingerprints = [plain_fingerprint(text) for _, text in sample]
    component_ids = brute_force_components(
        len(sample), brute_force_close_pairs(fingerprints, 4)
    )
    expected = [
        (row[0], f"{fingerprint:016x}", sample[component_id][0])
        for row, fingerprint, component_id in zip(sample, fingerprints, component_ids)
    ]
    assert collect_sorted(queries.near_duplicate_groups(spark, sample_dir)) == expected


def test_quality_results_agree_with_labels(spark, sample_dir, sample):
    actual = collect_sorted(queries.quality_results(spark, sample_dir))
    assert [row[:7] for row in actual] == [
        (doc_id, *plain_measures(text)) for doc_id, text in sample
    ]
    passed_line_rules = {row[0]: row[7] for row in actual if not row[6]}
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    passed_by_label = {
        quality: [
            passed_line_rules[row["doc_id"]]
            for row in labels
            if row["quality"] == quality and row["doc_id"] in passed_line_rules
        ]
        for quality in (0, 1)
    }
    assert np.mean(passed_by_label[1]) > 0.99 and np.mean(passed_by_label[0]) < 0.1


def test_packed_pieces(spark, sample_dir, sample, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in sample
    }
    pieces = collect_sorted(queries.packed_pieces(spark, sample_dir))
    assert all(
        crc == zlib.crc32(tokens_by_doc[doc_id][start : start + length].tobytes())
        for doc_id, _, start, length, crc, _, _ in pieces
    )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece[3] for piece in pieces) == n_tokens
    assert (
        assert_gapless(
            [
                (sequence_id, offset, length)
                for *_, length, _, sequence_id, offset in pieces
            ],
            1024,
        )
        < 1.01 * n_tokens / 1024
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_path):
    bodies = [generate_prose(seed, 700) for seed in range(8)]
    texts = [f"Home | News | Contact\n{body}\nVisit our shop today." for body in bodies]
    # The password below is a dummy test value.
    texts += [
        bodies[0].upper(),
        "Too short.",
        "WIN!! " + "!! ".join(map(str, range(80))),
        None,
    ]
    texts += [f"{generate_prose(8, 80)} The password=correct-horse-battery is old."]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "source": ["site"] * len(texts)}
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {
        **dict(enumerate(bodies)),
        12: f"{generate_prose(8, 80)} The password=[SECRET] is old.",
    }
