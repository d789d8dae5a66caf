"""Array expressions that scale to very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
)

_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it per use in a higher-order function."""
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array, computed in chunks to avoid quadratic work."""

    def scan_chunks(chunks: Column) -> Column:
        def scan_with_totals(chunk_totals: Column) -> Column:
            def scan_chunk(chunk: Column, chunk_index: Column) -> Column:
                return let(
                    total(F.slice(chunk_totals, 1, chunk_index)),
                    lambda offset: transform(
                        chunk, lambda _, i: offset + total(F.slice(chunk, 1, i + 1))
                    ),
                )

            return flatten(transform(chunks, scan_chunk))

        return let(transform(chunks, total), scan_with_totals)

    def split_into_chunks(values: Column) -> Column:
        n_chunks = ceil(size(values) / _CHUNK_SIZE).cast("int")
        return transform(
            indices(n_chunks),
            lambda i: F.slice(values, i * _CHUNK_SIZE + 1, _CHUNK_SIZE),
        )

    return let(let(numbers, split_into_chunks), scan_chunks)
