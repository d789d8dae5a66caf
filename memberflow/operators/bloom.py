"""A blocked Bloom filter stored as a table, so that building and probing need no large in-memory object.

All bits of a value fall in a single 64-bit word. The filter has one row per word, and a probe is a
join on the word index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, isnotnull, lit

# Five values per word and six bits per value give a false positive rate of about 0.8%, at 2.4 bytes per value.
_VALUES_PER_WORD = 5
_BITS_PER_VALUE = 6


def _word_index(column: str, num_words: int) -> Column:
    return expr(f"CAST(pmod(xxhash64({column}), {num_words}) AS int) AS word")


def _bit_mask(column: str) -> Column:
    """Return a value's bit mask. Each position comes from six bits of a second hash, as a shift uses only six."""
    second_hash = f"xxhash64({column}, 1)"
    bit_exprs = (
        f"shiftleft(1L, CAST(shiftright({second_hash}, {6 * i}) & 63 AS int))"
        for i in range(_BITS_PER_VALUE)
    )
    return expr(" | ".join(bit_exprs))


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a column's non-null values, as rows of (word, bits, words)."""
    non_null = df.filter(isnotnull(column))
    num_words = max(1, math.ceil(non_null.count() / _VALUES_PER_WORD))
    bloom_filter = non_null.groupBy(_word_index(column, num_words)).agg(
        bit_or(_bit_mask(column)).alias("bits")
    )
    return bloom_filter.withColumn("words", lit(num_words))


def with_might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`, which is true for every value in the Bloom filter and for a few false positives."""
    metadata = bloom_filter.select("words").first()
    probes = df.select(
        "*",
        _word_index(column, metadata.words if metadata else 1),
        _bit_mask(column).alias("wanted"),
    )
    return probes.join(bloom_filter.select("word", "bits"), "word", "left").selectExpr(
        *df.columns, f"(bits & wanted = wanted) IS TRUE AS {output_column}"
    )
