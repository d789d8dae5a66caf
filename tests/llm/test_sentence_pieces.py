import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from memberflow.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
)
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("framed", "block_bytes", "round_trip"),
    [(True, 3000, True), (False, 1 << 25, False)],
)
def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, piece_model_path, framed, block_bytes, round_trip
):
    rng = random.Random(6)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        ".",
        "1",
        "\x00",
        "�",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, generate_prose(1, 120_000), "x" * 50_000]),
        (None, "no id"),
        (1, "same id"),
        (1, "same id"),
    ]

    tokenizer = SentencePieceProcessor(model_file=piece_model_path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_bos=framed, add_eos=framed))
        for doc_id, text in rows
    ]
    expected = sort_rows(
        (doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids) or "")
        for doc_id, ids in encoded
    )
    result_df = encode_texts(
        make_documents_df(spark, rows),
        piece_model_path,
        framed,
        block_bytes,
        round_trip,
    )
    assert (
        collect_sorted(
            result_df if round_trip else decode_ids(result_df, piece_model_path)
        )
        == expected
    )


def test_null_ids_decode_to_empty_string(spark, piece_model_path):
    df = spark.sql("SELECT CAST(NULL AS binary) AS ids, 'old' AS text, 1 AS aside")
    assert collect_sorted(decode_ids(df, piece_model_path)) == [(None, 1, "")]


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, piece_model_path, tmp_path
):
    # Deliberately corrupt the model by moving one piece's word boundary marker into the middle.
    corrupted_model = (
        Path(piece_model_path)
        .read_bytes()
        .replace("▁therefore".encode(), "there▁fore".encode())
    )
    (tmp_path / "crossing.model").write_bytes(corrupted_model)
    with pytest.raises(ValueError, match="cross white space"):
        encode_texts(make_documents_df(spark, []), tmp_path / "crossing.model")
