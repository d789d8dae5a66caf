import pytest

from memberflow.llm.exact_dedup import exact_copies
from tests.llm.corpus import make_documents_df, sort_rows
from tests.support import NO_BROADCAST_CONF, changed_settings, collect_sorted


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_distinguishes_texts_by_length_prefix_and_full_hash(spark, settings):
    prefix = "x" * 1_000_000
    cases = [
        (1, "a length of its own", 1, 1, True),
        (2, "ab", 2, 1, True),
        (3, "AB", 3, 1, True),
        (4, "é", 4, 1, True),
        (5, prefix + "a", 7, 2, False),
        (6, prefix + "b", 6, 1, True),
        (7, prefix + "a", 7, 2, True),
        (8, "", 9, 3, False),
        (9, None, 9, 3, True),
        (None, "", 9, 3, False),
        (None, " ", None, 1, True),
        (10, "twice", 10, 2, True),
        (10, "twice", 10, 2, True),
        *(
            (doc_id, "popular", 2999, 2900, doc_id == 2999)
            for doc_id in range(100, 3000)
        ),
    ]
    with changed_settings(spark, settings):
        actual = collect_sorted(
            exact_copies(make_documents_df(spark, [case[:2] for case in cases]))
        )
    assert actual == sort_rows((doc_id, *expected) for doc_id, _, *expected in cases)


def test_computes_full_hash_only_for_texts_with_same_length_and_prefix(spark):
    rows = [(1, "alone"), (2, "ab12"), (3, "cd12"), (4, "ab34")]
    result_df = exact_copies(make_documents_df(spark, rows), prefix_chars=2)
    digests_df = spark.read.parquet(
        *(path for path in result_df.inputFiles() if "/digests-" in path)
    )
    assert collect_sorted(digests_df.select("doc_id")) == [(2,), (4,)]
