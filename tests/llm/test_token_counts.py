import random

import numpy as np
import pytest

from memberflow.llm import token_counts
from memberflow.llm.token_counts import count_tokens, list_token_files
from tests.support import make_df, collect_sorted

SEPARATOR_TOKEN_ID = 2


def split_documents_sequentially(file_name, token_ids):
    """Yield one row per document in a file by scanning its tokens sequentially."""
    start, doc_index = 0, 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR_TOKEN_ID:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(
    ("token_bytes", "part_tokens"), [(2, 1), (2, 7), (4, 16), (2, 1 << 22)]
)
def test_merges_documents_spanning_file_splits(
    spark, tmp_path, monkeypatch, token_bytes, part_tokens
):
    monkeypatch.setattr(token_counts, "_PARTS_PER_SCAN", 5)
    # Token 512 followed by token 0 contains the separator's byte pattern across a token boundary.
    tokens_by_file = {
        "mixed.bin": random.Random(5).choices(
            [0, 512, 65_535, SEPARATOR_TOKEN_ID], [3, 3, 3, 1], k=400
        ),
        "long.bin": [7] * 200 + [SEPARATOR_TOKEN_ID] + [7] * 150 + [SEPARATOR_TOKEN_ID],
        "open.bin": [7] * 112,
        "bare.bin": [SEPARATOR_TOKEN_ID] * 17,
        "empty.bin": [],
    }
    (token_dir := tmp_path / "token files").mkdir()
    for file_name, token_ids in tokens_by_file.items():
        (token_dir / file_name).write_bytes(
            np.array(token_ids, f"<u{token_bytes}").tobytes() + b"\x02"
        )
    (token_dir / "notes.txt").write_text("not tokens")

    counts_df = count_tokens(
        list_token_files(spark, str(token_dir)),
        SEPARATOR_TOKEN_ID,
        token_bytes,
        part_tokens,
    )
    actual = collect_sorted(
        counts_df.selectExpr("substring_index(path, '/', -1)", "* EXCEPT (path)")
    )
    assert actual == sorted(
        row
        for file_name, token_ids in tokens_by_file.items()
        for row in split_documents_sequentially(file_name, token_ids)
    )


def test_handles_file_list_edge_cases_and_rejects_out_of_range_separator(
    spark, tmp_path
):
    (path := tmp_path / "a.bin").write_bytes(
        np.array([5, SEPARATOR_TOKEN_ID], "<u2").tobytes()
    )
    rows = [
        (str(path), 4, 1),
        (str(path), 4, 2),
        (None, 4, 3),
        (str(tmp_path / "unsized.bin"), None, 4),
    ]
    files_df = make_df(spark, rows, path="string", n_bytes="bigint", part="int")
    assert collect_sorted(count_tokens(files_df, SEPARATOR_TOKEN_ID)) == [
        (str(path), 0, 0, 1, True)
    ]
    assert (
        collect_sorted(count_tokens(files_df.filter("false"), SEPARATOR_TOKEN_ID)) == []
    )
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(files_df, 70_000)
