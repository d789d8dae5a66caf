"""Mergeable sketches for approximate distinct counts.

Theta sketches retain the smallest hashes of a set. Unlike HyperLogLog, their estimate is exact
for small sets and is unaffected by duplicates or row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

# 8,192 hashes: at most 64 KiB per sketch, with a standard error of 1.1%.
_LOG2_ENTRIES = 13


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a sketch."""
    return theta_sketch_agg(values, _LOG2_ENTRIES)


def union_sketches(sketches: Column | str) -> Column:
    """Merge sketches into a single sketch of their union."""
    return theta_union_agg(sketches, _LOG2_ENTRIES)


def distinct_estimate(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch)
