"""Tests that multi-hop exchanges bound the message count without changing results."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from memberflow.llm import exchange
from memberflow.llm.exchange import Exchange, assign_buckets
from memberflow.llm.sentence_pieces import encode_texts
from memberflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)
from tests.llm.test_substring_dedup import brute_force_dedup, make_overlapping_corpus
from tests.support import collect_sorted


@pytest.fixture
def shared_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("memberflow.workspace.shared_root", lambda _: str(tmp_path))
    return tmp_path


@pytest.mark.parametrize(
    ("n_buckets", "hops"),
    [(1, 1), (8192, 1), (8193, 2), (8192**2, 2), (8192**2 + 1, 3)],
)
def test_reaches_all_buckets_in_minimum_hops(n_buckets, hops):
    routing = Exchange(n_buckets, None, None)
    assert routing.hops == hops
    assert routing.fan_out <= exchange.MAX_FAN_OUT
    assert n_buckets <= routing.fan_out**hops <= 1.03 * n_buckets


def test_fine_buckets_nest_within_coarse_buckets():
    hashes = np.append(
        np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64),
        np.uint64(2**64 - 1),
    )
    assert np.array_equal(
        assign_buckets(hashes, 4001**2) // 4001, assign_buckets(hashes, 4001)
    )
    assert assign_buckets(hashes, 4001).max() == 4000


def test_multi_hop_dedup_matches_brute_force_and_deletes_temp_tables(
    spark, monkeypatch, shared_folder
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 3)
    rows = make_overlapping_corpus()
    result = remove_repeated_passages(
        make_documents_df(spark, rows), max_words=13, block_bytes=400
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, split_words(row.text)) for row in result
    ) == sort_rows(brute_force_dedup(rows, 13))
    assert len(list(shared_folder.glob("questions-*"))) >= 5
    assert not list(shared_folder.glob("questions-*/*"))


@pytest.mark.parametrize(("max_fan_out", "relay_layers"), [(6, 1), (3, 2)])
def test_multi_hop_encoding_matches_sentencepiece_with_bounded_fan_out(
    spark, piece_model_path, monkeypatch, shared_folder, max_fan_out, relay_layers
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + [generate_prose(seed, 100, 300) for seed in range(50)]
        ),
        (None, "no id"),
    ]
    tokenizer = SentencePieceProcessor(model_file=piece_model_path)
    expected = sort_rows(
        (doc_id, np.array(tokenizer.encode(text or ""), "<u4").tobytes())
        for doc_id, text in rows
    )
    assert (
        collect_sorted(
            encode_texts(
                make_documents_df(spark, rows),
                piece_model_path,
                framed=False,
                block_bytes=1000,
            )
        )
        == expected
    )

    layer_dfs = [
        spark.read.parquet(str(path)).filter("bucket >= 0")
        for path in shared_folder.glob("questions-*/*")
    ]
    assert len(layer_dfs) == relay_layers
    assert all(
        df.groupBy("block").count().filter(f"count > {max_fan_out}").isEmpty()
        for df in layer_dfs
    )
