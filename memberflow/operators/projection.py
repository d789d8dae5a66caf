"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, but a filter
    cannot be pushed below the generator that produces its input.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
