"""Exact arithmetic and predicates for integer columns."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def isin_integers(expression: str, values: Collection[int]) -> Column:
    """Build an IN predicate on a SQL expression, avoiding the per-value JVM call of `Column.isin`."""
    if not values:
        return lit(False)
    return expr(
        f"{expression} IN ({', '.join(f'{value:d}L' for value in sorted(values))})"
    )
