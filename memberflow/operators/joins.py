"""Joins that handle key skew by broadcasting or salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from memberflow.functions.integers import isin_integers
from memberflow.operators.frequent import frequent_values

BROADCAST_SETTING = "spark.memberflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it would fill half a shuffle partition and has at least this share of the rows.
# The minimum bounds the number of hot keys.
_MIN_HOT_SHARE = 0.001

# Minimum number of salt buckets per hot key. Hot keys cannot be detected up front in a stream,
# so all streaming keys are salted into this many buckets.
_MIN_SALTS = 32

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
CombinableAggregate = tuple[Callable[[Column | str], Column], Column | str]


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_size_expr = " + ".join(
        _estimate_max_bytes(name, dtype) for name, dtype in df.dtypes
    )
    return (
        df.selectExpr(f"coalesce(sum(16L + {row_size_expr}), 0)").first()[0]
        <= threshold
    )


def _estimate_max_bytes(column: str, dtype: str) -> str:
    """Return SQL for an upper bound on a value's bytes. Nested types take at most 8 per character as a string."""
    if dtype in ("string", "binary"):
        return f"16 + coalesce(octet_length({column}), 0)"
    if dtype.startswith(("array", "struct", "map")):
        return f"16 + 8L * coalesce(octet_length(CAST({column} AS string)), 0)"
    return "8"


class LookupTable:
    """A lookup table with few rows per key, whose size is estimated once and reused across joins.

    Small tables are broadcast. Larger ones use a shuffle join with hot keys salted.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self._table = lookup_df
        self._keys = list(join_keys)
        self._small = fits_broadcast(lookup_df)

    def join_to(
        self, df: DataFrame, how: str, condition: Column | None = None
    ) -> DataFrame:
        """Join on the join keys and an optional `condition`; `how` is inner, left, left_semi or left_anti."""
        lookup_df, join_keys = self._table, self._keys
        if self._small:
            lookup_df = broadcast(lookup_df)
        else:
            is_semi_or_anti = how in ("left_semi", "left_anti")
            df, lookup_df = _salt_hot_keys(
                df, lookup_df.distinct() if is_semi_or_anti else lookup_df, join_keys
            )
            # Force a sort-merge join: the planner only sees the compressed size and might still broadcast.
            lookup_df, join_keys = lookup_df.hint("merge"), [*join_keys, "_salt"]
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        join_condition = expr(
            " AND ".join(f"{key} = {key_aliases[key]}" for key in join_keys)
        )
        if condition is not None:
            join_condition &= condition
        return df.join(
            lookup_df.withColumnsRenamed(key_aliases), join_condition, how
        ).drop("_salt", *key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with few rows per key."""
    return LookupTable(lookup_df, join_keys).join_to(df, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` if the keys can be broadcast; otherwise skip the filter to avoid a shuffle.

    This saves work before an aggregation whose result is then joined to the same keys.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `df` and replicate their `lookup_df` rows for every salt value."""
    if df.isStreaming:
        is_hot, num_salts = lit(True), _MIN_SALTS
    else:
        num_partitions = shuffle_partitions(df)
        key_hash = f"xxhash64({', '.join(join_keys)})"
        hot_keys = frequent_values(
            df.selectExpr(f"{key_hash} AS key"),
            "key",
            max(0.5 / num_partitions, _MIN_HOT_SHARE),
        )
        is_hot = isin_integers(key_hash, [row.key for row in hot_keys.collect()])
        num_salts = max(num_partitions, _MIN_SALTS)
    # Salt by input partition ID: unlike a hash it separates identical rows, and unlike a
    # random number it is stable across task retries.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return df.withColumn("_salt", salt), lookup_df.withColumn(
        "_salt", explode(salt_values)
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggregates: CombinableAggregate
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Groups are salted by a hash of `salt_by`, and only the partial aggregates are merged per key.
    """
    num_salts = max(shuffle_partitions(df), _MIN_SALTS)
    salted = df.withColumn("_salt", expr(f"pmod(xxhash64({salt_by}), {num_salts})"))
    partial_totals = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    totals = partial_totals.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")
