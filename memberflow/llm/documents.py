"""Shared helpers for the corpus operators: word tokenization and input column handling.

A documents table has `doc_id`, `text` and any number of passthrough columns. Operators pack the
passthrough columns into a struct during processing to avoid name collisions with their own columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    xxhash64,
)

from memberflow.operators.joins import fits_broadcast
from memberflow.sources.tables import table_path

# Words are separated by ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

ROW_KEY = ["key_id", "key_hash"]

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on one character is much faster than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def pack_passthrough_columns(df: DataFrame, **column_map: str) -> DataFrame:
    """Select the columns in `column_map` (alias=source) and pack the rest into the `aside` struct."""
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    passthrough_columns = [
        f"c{i}" for i, name in enumerate(df.columns) if column_map.get(name) != name
    ]
    return positional_df.select(
        *(
            col(f"c{df.columns.index(source)}").alias(name)
            for name, source in column_map.items()
        ),
        struct(lit(True).alias("present"), *passthrough_columns).alias("aside"),
    )


def restore_passthrough_columns(
    df: DataFrame, original_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Select the original columns still in `df`, then `result_columns`, which replace any of the same name."""
    passthrough_columns = df.schema["aside"].dataType.names
    columns = [
        col(f"aside.c{i}").alias(name) if f"c{i}" in passthrough_columns else col(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_columns
        and (f"c{i}" in passthrough_columns or name in df.columns)
    ]
    return df.select(*columns, *result_columns)


def prepare_documents(docs: DataFrame, **extra_columns: str) -> DataFrame:
    """Apply `pack_passthrough_columns` to documents and replace null text with an empty string."""
    return pack_passthrough_columns(
        docs, doc_id="doc_id", text="text", **extra_columns
    ).withColumn("text", text_or_empty())


def with_row_key(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a non-null join key shared only by rows with the same id, text and `extra_columns`.

    `key_id` sorts in `doc_id` order, with nulls last.
    """
    key_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return df.withColumns(
        {"key_id": key_id, "key_hash": xxhash64("doc_id", "text", *extra_columns)}
    )


def join_on_row_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join `lookup_df` (at most one row per key). Text is shuffled only if it is too large to broadcast."""
    return df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge"),
        ROW_KEY,
        "left",
    )
