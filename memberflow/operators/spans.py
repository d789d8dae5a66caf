"""Per-key interval operations: merging nearby spans and checking for subsequent events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from memberflow.functions.integers import floor_div
from memberflow.operators.joins import join_lookup

# Above this many distinct values, fall back to a single min/max range.
_MAX_COLLECTED_VALUES = 200


def compute_covering_ranges(df: DataFrame, int_expr: str) -> list[tuple[int, int]]:
    """Return a few (first, last) ranges covering all values of an integer expression, for scan filters."""
    distinct_df = df.selectExpr(f"{int_expr} AS value").distinct()
    values = {row.value for row in distinct_df.take(_MAX_COLLECTED_VALUES + 1)}
    if len(values) > _MAX_COLLECTED_VALUES:
        return [tuple(distinct_df.selectExpr("min(value)", "max(value)").first())]
    range_starts = sorted(value for value in values if value - 1 not in values)
    return list(
        zip(range_starts, sorted(value for value in values if value + 1 not in values))
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing `sum_cols`.

    All spans for a key are processed in one task, so callers must pre-aggregate them to a count
    bounded by the length of the period rather than by event volume.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_apart", col(start_col) - prev_max_end > max_gap)
        .withColumn("_span", count_if("_apart").over(key_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_span")
    )


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    position_col: str,
    sum_cols: Sequence[str] = (),
    block_size: int = 4096,
) -> DataFrame:
    """Group each key's consecutive integer positions into runs from `run_first` to `run_last`.

    Runs are first built within blocks. Only runs that touch a block boundary are then merged
    across the whole key.
    """
    spans = df.withColumns(
        {
            "run_first": col(position_col),
            "run_last": col(position_col),
            "_block": floor_div(col(position_col), block_size),
        }
    )
    block_runs = merge_spans(
        spans, [key, "_block"], "run_first", "run_last", 1, sum_cols
    )
    is_interior = expr(
        f"run_first % {block_size} != 0 AND (run_last + 1) % {block_size} != 0"
    )
    regrouped = block_runs.withColumn("_block", when(is_interior, col("_block")))
    return merge_spans(
        regrouped, [key, "_block"], "run_first", "run_last", 1, sum_cols
    ).drop("_block")


def with_followed_flag(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    horizon: int,
    *,
    crowded: bool = False,
) -> DataFrame:
    """Add `followed`: whether the row's key has an event 0 to `horizon` time units later, inclusive.

    Avoids a range join by bucketing time by the horizon, so only the last event in the row's
    bucket and the first in the next need checking. Set `crowded` if `df` may be skewed, with
    very many rows for one key in a single bucket.
    """
    bucket = floor_div(col(time_col), horizon + 1)
    bucketed_events = events.select(key, time_col, bucket.alias("_own")).selectExpr(
        key,
        f"stack(2, _own, {time_col}, NULL, _own - 1, NULL, {time_col}) AS (_period, _here, _next)",
    )
    bounds = bucketed_events.groupBy(key, "_period").agg(
        expr("max(_here) AS _here"), expr("min(_next) AS _next")
    )
    probes = df.withColumn("_period", bucket)
    join_keys = [key, "_period"]
    joined = (
        join_lookup(probes, bounds, join_keys, "left")
        if crowded
        else probes.join(bounds, join_keys, "left")
    )
    return joined.selectExpr(
        "* EXCEPT (_period, _here, _next)",
        f"(_here >= {time_col} OR _next <= {time_col} + {horizon}) IS TRUE AS followed",
    )
