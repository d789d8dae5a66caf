"""Reports that run each corpus operator with production settings on the `documents` table of a data directory.

Long texts and token ids are replaced with digests so that two runs can be compared cheaply.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from memberflow.llm.documents import WORD_PATTERN, read_documents, text_or_empty
from memberflow.llm.exact_dedup import exact_copies
from memberflow.llm.line_dedup import drop_site_boilerplate
from memberflow.llm.packing import tokenize_into_pieces, pack_pieces
from memberflow.llm.quality import judge_quality
from memberflow.llm.secrets import KNOWN_SECRET_PATTERNS, RANDOM, find_secrets
from memberflow.llm.sentence_pieces import encode_texts
from memberflow.llm.simhash import near_copies
from memberflow.llm.substring_dedup import remove_repeated_passages
from memberflow.llm.vocabularies import vocabulary_path

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the known-pattern spans, and all spans.

    Spans cover the full match, so an assignment's span starts at the variable name.
    """

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.match_start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(secret_pattern.kind) for secret_pattern in KNOWN_SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(RANDOM),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines that repeat across many pages of the same source."""
    return drop_site_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text"), "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating passages of 13+ words found in an earlier document."""
    kept_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(kept_words, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = vocabulary_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    return encode_texts(
        _read_texts(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        expr("length(ids) DIV 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return near_copies(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes, and how much text the line rules remove."""
    return judge_quality(_read_texts(spark, data_dir)).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = checksummed_pieces(_read_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and the id of the retained document."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces using the production tokenizer and sequence length, and add `ids_crc32`."""
    tokenizer_path = vocabulary_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    ).withColumn("ids_crc32", crc32("ids"))


def get_corpus_reference_query(report: Callable) -> str | None:
    """Return the DuckDB reference query for a report, or None if it has none."""
    sql_file = files(__package__) / "sql" / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
