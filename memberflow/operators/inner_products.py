"""Exact maximum inner product search (MIPS) without a full cross join.

An inner product is bounded by the product of the two norms. Items are scanned by descending norm, and each
query prunes those whose bound cannot beat its current top k (Teflioudi, Gemulla and Mykytiuk, 2015).
This skips the long tail of a factor model. Only items with similar norms must be scored exhaustively.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, row_number

from memberflow.operators.joins import join_lookup
from memberflow.workspace import materialize

# Number of items scored within a shard between checks of the upper bound.
_CHUNK_SIZE = 128

# Shards are assigned from a log-scale histogram of norms, with this many bins per factor of two.
_GRADES = 16

# Inflates upper bounds so that they still hold after floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-9

_NORM_EXPR = (
    "sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x)) AS length"
)


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    count: int,
    group_size: int = 16_384,
) -> DataFrame:
    """Return (seeker, item, place) for each query's top `count` items, or all of them if there are fewer.

    `queries` has (seeker, features) and `items` has (item, features): a unique int ID and a vector. The
    (seeker, item) pairs in `excluded` are omitted. Scores are compared in single precision, and ties
    go to the lower item ID. About `group_size` queries are scored against as many items at a time;
    this only affects how the work is distributed, not the result.
    """
    items = materialize(_shard_by_norm(items, group_size), "shards")
    skips = join_lookup(excluded, items.select("item", "shard"), ["item"], "inner")
    requests = queries.selectExpr("seeker", "features", "0L AS shard")
    results = materialize(
        _search(requests, items, skips.filter("shard = 0"), count, group_size), "found"
    )

    tail_items = items.filter("shard > 0")
    if not tail_items.isEmpty():
        requests = materialize(
            _find_candidate_shards(
                queries, results.filter(f"place = {count}"), tail_items
            ),
            "requests",
        )
        results = results.union(
            _search(requests, tail_items, skips.filter("shard > 0"), count, group_size)
        )

    rank_window = Window.partitionBy("seeker").orderBy(desc("score"), "item")
    return results.select(
        "seeker", "item", row_number().over(rank_window).alias("place")
    ).filter(f"place <= {count}")


def _shard_by_norm(items: DataFrame, size: int) -> DataFrame:
    """Add `length` and `shard` (0 for the largest norms). A histogram avoids a global sort; a hash breaks ties."""
    binned = items.selectExpr(
        "item",
        "features",
        _NORM_EXPR,
        f"floor(log2(length + 1e-50) * {_GRADES}) AS grade",
    )
    histogram = binned.groupBy("grade").agg(expr("count(*) AS peers"))
    cumulative_counts = histogram.withColumn(
        "end", F.sum("peers").over(Window.orderBy(desc("grade")))
    )
    shard_expr = f"(end - 1 - pmod(xxhash64(item), peers)) DIV {size} AS shard"
    return binned.join(broadcast(cumulative_counts), "grade").selectExpr(
        "item", "features", "length", shard_expr
    )


def _find_candidate_shards(
    queries: DataFrame, kth_results: DataFrame, items: DataFrame
) -> DataFrame:
    """Return (seeker, features, shard) for each shard of `items` that could complete or improve a query's top k."""
    upper_bound = f"float(length * longest * {_TOLERANCE_FACTOR}D)"
    can_improve = expr(
        f"score IS NULL OR {upper_bound} > score OR {upper_bound} = score AND lowest < item"
    )
    bound_aggs = expr("max(length) AS longest"), expr("min(item) AS lowest")
    return (
        queries.selectExpr("seeker", "features", _NORM_EXPR)
        .join(kth_results, "seeker", "left")
        # The global bound prunes most queries before the per-shard comparison.
        .join(broadcast(items.agg(*bound_aggs)), can_improve, "left_semi")
        .join(broadcast(items.groupBy("shard").agg(*bound_aggs)), can_improve)
        .select("seeker", "features", "shard")
    )


def _search(
    requests: DataFrame, items: DataFrame, skips: DataFrame, count: int, size: int
) -> DataFrame:
    """Return each request's top items within its shard. Hot shards are replicated across request batches."""
    batch_counts = broadcast(
        requests.groupBy("shard").agg(expr(f"ceil(count(*) / {size}) AS lots"))
    )
    exclusions = skips.groupBy("seeker", "shard").agg(
        expr("collect_list(item) AS skipped")
    )
    batched_requests = (
        requests.join(exclusions.hint("merge"), ["seeker", "shard"], "left")
        .join(batch_counts, "shard")
        .selectExpr(
            "shard AS shard",
            "pmod(xxhash64(seeker), lots) AS lot",
            "seeker",
            "features",
            "skipped",
        )
    )
    replicated_items = items.join(batch_counts, "shard").selectExpr(
        "shard AS shard",
        "explode(sequence(0, lots - 1)) AS lot",
        "item",
        "features",
        "length",
    )
    cogrouped = batched_requests.groupBy("shard", "lot").cogroup(
        replicated_items.groupBy("shard", "lot")
    )
    return cogrouped.applyInArrow(
        _make_shard_search(count), "seeker int, item int, score float, place int"
    )


def _make_shard_search(count: int):
    """Build the search UDF for one shard and request batch. It is a closure so executors do not need this package."""

    def to_feature_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
        )

    def encode_sort_keys(scores: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
        # Complex numbers sort by real part first, so score takes priority and the lower item ID wins ties.
        return scores.astype(np.float32) - 1j * item_ids

    def compute_top_k(requests: pa.Table, items: pa.Table, k: int) -> np.ndarray:
        queries = to_feature_matrix(requests)
        item_vectors = to_feature_matrix(items)
        item_ids = items["item"].to_numpy()
        query_norms = np.linalg.norm(queries, axis=1) * _TOLERANCE_FACTOR
        item_norms = items["length"].to_numpy()
        exclusions = requests["skipped"].combine_chunks()
        id_order = np.argsort(item_ids)
        skip_rows = exclusions.value_parent_indices().to_numpy()
        skip_cols = id_order[
            np.searchsorted(item_ids, exclusions.flatten().to_numpy(), sorter=id_order)
        ]

        top_k = np.full((len(queries), k), complex(-np.inf))
        for start in range(0, len(item_ids), _CHUNK_SIZE):
            end = start + _CHUNK_SIZE
            is_active = (
                encode_sort_keys(
                    query_norms * item_norms[start],
                    item_ids[start:end].min(keepdims=True),
                )
                > top_k[:, 0]
            )
            active_rows = np.flatnonzero(is_active)
            scores = (queries[active_rows] @ item_vectors[start:end].T).astype(
                np.float32
            )
            skip_mask = (skip_cols >= start) & (skip_cols < end) & is_active[skip_rows]
            scores[
                np.searchsorted(active_rows, skip_rows[skip_mask]),
                skip_cols[skip_mask] - start,
            ] = -np.inf
            can_improve = scores.max(axis=1) >= top_k[active_rows, 0].real
            merged = np.hstack(
                [
                    top_k[active_rows[can_improve]],
                    encode_sort_keys(scores[can_improve], item_ids[start:end]),
                ]
            )
            top_k[active_rows[can_improve]] = np.partition(merged, -k, axis=1)[:, -k:]
        return np.sort(top_k, axis=1)[:, ::-1]

    def search_shard(requests: pa.Table, items: pa.Table) -> pa.Table:
        top_k = np.empty((0, 0), complex)
        k = min(count, len(items))
        if len(requests) and k > 0:
            top_k = compute_top_k(
                requests, items.sort_by([("length", "descending")]), k
            )
        rows, ranks = np.nonzero(top_k.real > -np.inf)
        return pa.table(
            {
                "seeker": requests["seeker"].take(rows),
                "item": (-top_k.imag[rows, ranks]).astype(np.int32),
                "score": top_k.real[rows, ranks].astype(np.float32),
                "place": (ranks + 1).astype(np.int32),
            }
        )

    return search_shard
