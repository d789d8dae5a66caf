"""Tests for every document operator and pipeline stage on empty input, null rows and column name collisions."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from memberflow.llm.exact_dedup import exact_copies
from memberflow.llm.line_dedup import drop_site_boilerplate
from memberflow.llm.quality import judge_quality
from memberflow.llm.queries import SENTENCE_PIECE_MODEL
from memberflow.llm.secrets import find_secrets
from memberflow.llm.sentence_pieces import encode_texts
from memberflow.llm.simhash import near_copies
from memberflow.llm.substring_dedup import remove_repeated_passages
from memberflow.llm.vocabularies import vocabulary_path
from tests.llm.corpus import generate_prose
from tests.support import make_df

OPERATORS = {
    "find_secrets": find_secrets,
    "drop_site_boilerplate": lambda df: drop_site_boilerplate(df, "source"),
    "remove_repeated_passages": remove_repeated_passages,
    "encode_texts": lambda df: encode_texts(df, vocabulary_path(SENTENCE_PIECE_MODEL)),
    "near_copies": near_copies,
    "judge_quality": judge_quality,
    "exact_copies": exact_copies,
}

INTERNAL_COLUMN_NAMES = [
    "aside",
    "c0",
    "key_id",
    "words",
    "host",
    "site",
    "digest",
    "_salt",
    "block",
    "cut",
    "a.b `c`",
]
OUTPUT_COLUMN_NAMES = [
    "KEPT",
    "n_words",
    "secrets",
    "n_lines_dropped",
    "fingerprint",
    "ids",
    "length",
    "offset",
]


def tables(spark):
    """Return three DataFrames: empty, all-null, and two valid documents with colliding extra columns."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    valid_df = make_df(
        spark,
        [(1, generate_prose(1, 60), "s"), (None, generate_prose(2, 60), None)],
        **schema
    )
    extra_columns = [
        lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    ]
    return (
        make_df(spark, [], **schema),
        make_df(spark, [(None, None, None)] * 2, **schema),
        valid_df.select(*extra_columns, "*"),
    )


class TestOperators:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, side_by_side):
        return side_by_side(
            lambda job: [OPERATORS[job](df).collect() for df in tables(spark)]
        )

    @pytest.mark.parametrize("job", OPERATORS)
    def test_preserves_row_count_and_passthrough_columns(self, results, job):
        empty_result, null_result, collision_result = results[job].result()
        assert (len(empty_result), len(null_result), len(collision_result)) == (0, 2, 2)
        for row in collision_result:
            assert all(row[name] != "extra" for name in null_result[0].asDict())
            assert job == "encode_texts" or all(
                row[name] == "extra" for name in INTERNAL_COLUMN_NAMES
            )


class TestStages:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, side_by_side):
        return side_by_side(
            lambda job: [
                dict(STAGES)[job](spark, df, "").collect() for df in tables(spark)
            ]
        )

    @pytest.mark.parametrize(
        ("job", "blank_rows"), list(zip(dict(STAGES), [0, 2, 1, 2, 2]))
    )
    def test_valid_documents_pass_through_unchanged(
        self, spark, results, job, blank_rows
    ):
        empty_result, null_result, collision_result = results[job].result()
        assert (len(empty_result), len(null_result), len(collision_result)) == (
            0,
            blank_rows,
            2,
        )
        if job != STAGES[-1][0]:
            input_df = tables(spark)[2]
            assert (
                set(collision_result) == set(input_df.collect())
                and list(collision_result[0].asDict()) == input_df.columns
            )
