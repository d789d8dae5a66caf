"""Skew-resistant window operations that avoid shuffling all rows of a hot key to one task.

A plain window sorts all of a key's rows in one task. Here each key is split into blocks that are
windowed in parallel, and only a few rows per block are exchanged to handle block boundaries.

Input rows need an integer `block` column that is non-decreasing in sort order. It can come from the
data, such as the hour of a timestamp, or from `split_skewed_keys`. Null marks a key that is not split.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count_if,
    desc,
    from_json,
    isnotnull,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from memberflow.functions.integers import isin_integers
from memberflow.operators.joins import CombinableAggregate, shuffle_partitions
from memberflow.operators.projection import evaluate_once

BLOCK = "block"

# Sampled rows per block, and also the approximate number of blocks that fit in a shuffle partition.
_SAMPLES_PER_BLOCK = 8
_MAX_SAMPLES = 65_536


def split_skewed_keys(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add `block`, range-partitioning each skewed key into blocks of similar size.

    `order_by` lists bigint columns that together uniquely identify a row. Split points come from a
    bounded sample, so a key is split even if all its rows share a timestamp. Sampling only affects
    how the work is distributed, not the result.
    """
    sample_size = min(shuffle_partitions(df) * _SAMPLES_PER_BLOCK**2, _MAX_SAMPLES)
    sort_exprs = {"key_hash": f"xxhash64({key})", **{name: name for name in order_by}}
    row_hash = f"xxhash64({', '.join(order_by)})"
    sample = df.groupBy(F.expr(f"pmod({row_hash}, {sample_size}) AS lot")).agg(
        *(
            F.expr(f"min_by({expr}, {row_hash}) AS {name}")
            for name, expr in sort_exprs.items()
        )
    )

    split_points = []
    for _, key_samples in groupby(
        sorted(sample.drop("lot").collect()), key=lambda row: row.key_hash
    ):
        split_points += list(key_samples)[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    if not split_points:
        return df.withColumn(BLOCK, lit(None).cast("int"))

    sort_key = struct(
        *(F.expr(f"{expr} AS {name}") for name, expr in sort_exprs.items())
    )
    sort_key_schema = ", ".join(f"{name}: bigint" for name in sort_exprs)
    split_array = from_json(
        lit(json.dumps([row.asDict() for row in split_points])),
        f"array<struct<{sort_key_schema}>>",
    )
    is_skewed = isin_integers(
        sort_exprs["key_hash"], {row.key_hash for row in split_points}
    )

    # For skewed keys, a row's block is the number of split points below it, found by bitwise binary search.
    indexed = df.withColumn("_passed", when(is_skewed, 0))
    block_index = col("_passed")
    for bit in reversed(range(len(split_points).bit_length())):
        probe_index = block_index + 2**bit
        is_after_split = try_element_at(split_array, probe_index) < sort_key
        indexed = indexed.withColumn(
            "_passed", when(is_after_split, probe_index).otherwise(block_index)
        )
    return evaluate_once(indexed, **{BLOCK: block_index}).drop("_passed")


def previous_column_name(lag: int) -> str:
    """Return the name of the column that `with_previous` adds for the given `lag`."""
    return "previous" if lag == 1 else f"previous{lag}"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the key's preceding row, or null for its first row.

    If `depth` is greater than 1, also add `previous2`, `previous3` and so on for larger lags.
    """
    # Copy the last `depth` rows of each block into the later blocks that need them for the lag.
    descending_window = Window.partitionBy(*keys, BLOCK).orderBy(*map(desc, order_by))
    lookahead_window = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(1, depth)
    )
    carryover_rows = (
        df.filter(f"{BLOCK} IS NOT NULL")
        .withColumn("_carried", row_number().over(descending_window))
        .filter(f"_carried <= {depth}")
        .withColumn("_needed_in", collect_set(BLOCK).over(lookahead_window))
        .selectExpr(
            f"* EXCEPT ({BLOCK}, _needed_in)",
            f"explode(array_remove(_needed_in, {BLOCK})) AS {BLOCK}",
        )
    )
    value = struct(*columns)
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    return (
        df.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {
                previous_column_name(lag): F.lag(value, lag).over(block_window)
                for lag in range(1, depth + 1)
            }
        )
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    backwards: bool = False,
    **aggregates: CombinableAggregate,
) -> DataFrame:
    """Add running aggregates per key, up to the current row or, if `backwards`, from it onwards.

    Rows that tie on `order_by` get the same result, which includes all the tied rows.
    """
    direction = desc if backwards else asc
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(direction(order_by))
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(BLOCK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = df.groupBy(*keys, BLOCK).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    # Seed each block with an extra row that sorts first and holds the aggregate of the preceding blocks.
    carryover_rows = block_totals.select(
        *keys,
        BLOCK,
        lit(2**63 - 1 if backwards else -(2**63)).alias(order_by),
        lit(True).alias("_carried"),
        *(
            agg_fn(name).over(prior_blocks_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        ),
    )
    input_rows = df.withColumns(
        {
            name: col(value) if isinstance(value, str) else value
            for name, (_, value) in aggregates.items()
        }
    )
    return (
        input_rows.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(block_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal, non-null `columns` into runs (gaps and islands).

    Each run has a 1-based `run_no` and a row count, `run_rows`. `run_start` and `next_start` hold the
    first `order_by` column's value at the start of this run and of the next.
    """
    block_window = Window.partitionBy(key, BLOCK).orderBy(*order_by)
    partial_runs = (
        df.withColumn("_value", struct(*columns))
        .withColumn(
            "_changed", ~F.lag("_value").over(block_window).eqNullSafe(col("_value"))
        )
        .withColumn("_piece", count_if("_changed").over(block_window))
        .groupBy(key, BLOCK, "_piece", "_value")
        .agg(F.min(order_by[0]).alias("_start"), F.expr("count(*) AS _rows"))
    )

    # Offset each block's run numbers by the earlier runs; its first run may continue the previous block's last.
    key_window = Window.partitionBy(key).orderBy(BLOCK)
    continues_run = (
        F.lag("_closing").over(key_window).eqNullSafe(col("_opening")).cast("int")
    )
    run_offsets = (
        partial_runs.filter(isnotnull(BLOCK))
        .groupBy(key, BLOCK)
        .agg(
            F.expr("max(_piece) AS _pieces"),
            F.expr("min_by(_value, _piece) AS _opening"),
            F.expr("max_by(_value, _piece) AS _closing"),
        )
        .withColumn("_new", col("_pieces") - continues_run)
        .select(
            key,
            BLOCK,
            (F.sum("_new").over(key_window) - col("_pieces")).alias("_earlier"),
        )
    )

    # Emit each partial run twice: once for its own run, and once to supply the previous run's `next_start`.
    return (
        partial_runs.join(run_offsets, [key, BLOCK], "left")
        .selectExpr("*", "explode(array(0, 1)) AS _back")
        .groupBy(key, F.expr("coalesce(_earlier, 0) + _piece - _back AS run_no"))
        .agg(
            *(
                F.expr(f"min(_value.{name}) FILTER (WHERE _back = 0) AS {name}")
                for name in columns
            ),
            F.expr("min(_start) FILTER (WHERE _back = 0) AS run_start"),
            F.expr("min(_start) FILTER (WHERE _back = 1) AS next_start"),
            F.expr("sum(_rows) FILTER (WHERE _back = 0) AS run_rows"),
        )
        .filter("run_no > 0")
    )
