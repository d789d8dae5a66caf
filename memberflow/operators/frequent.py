"""Approximate heavy-hitter detection in a single pass with bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Per-task sketches are first merged into this many groups to bound the input of the final merge.
_MERGE_GROUPS = 256


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return (`column`, occurrences) for every non-null value found in at least `min_share` of the rows.

    Values with at least half that share may also be returned. The error in each count is less than
    a quarter of `min_share` times the row count.
    """
    if not 0 < min_share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    # The frequent-items sketch has an error of at most 3.5 / max_tracked of the row count.
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        df.groupBy(expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            expr(f"approx_top_k_accumulate({column}, {max_tracked}) AS sketch"),
            expr(f"count({column}) AS total"),
        )
        # Combining fails on a task without sketches; a grouped aggregate skips such tasks.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({column}, occurrences)",
        )
        .filter(f"{column} IS NOT NULL AND occurrences >= {0.75 * min_share}D * total")
    )
