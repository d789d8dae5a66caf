"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return documents with the input
schema and `n_chars` updated to match the text. Null texts are treated as empty, so the first stage
drops them. See each operator for its handling of null or duplicate ids, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from memberflow.llm.documents import (
    restore_passthrough_columns,
    read_documents,
    pack_passthrough_columns,
)
from memberflow.llm.line_dedup import drop_site_boilerplate
from memberflow.llm.packing import pack_pieces
from memberflow.llm.quality import judge_quality
from memberflow.llm.queries import SEQUENCE_TOKENS, checksummed_pieces
from memberflow.llm.secrets import redact_secrets
from memberflow.llm.simhash import drop_near_duplicates
from memberflow.workspace import WorkingTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return _restore_document_schema(
        judge_quality(_select_input_columns(docs)).filter("kept"), docs
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, and drop documents left blank as a result."""
    cleaned = drop_site_boilerplate(
        _select_input_columns(docs, source="source"), "source"
    )
    return _restore_document_schema(
        cleaned.filter((col("n_lines_dropped") == 0) | col("text").rlike(r"\S")), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return _restore_document_schema(
        drop_near_duplicates(
            _select_input_columns(docs), shingle_words=4, max_distance=4
        ),
        docs,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return _restore_document_schema(redact_secrets(_select_input_columns(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    table = WorkingTable(spark, "corpus")
    for _, stage in STAGES:
        docs = table.write(stage(spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Expose only an operator's inputs, so its results cannot overwrite other columns of the same name."""
    return pack_passthrough_columns(docs, doc_id="doc_id", text="text", **extra_columns)


def _restore_document_schema(df: DataFrame, docs: DataFrame) -> DataFrame:
    result = restore_passthrough_columns(df, docs)
    return (
        result.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result
    )
