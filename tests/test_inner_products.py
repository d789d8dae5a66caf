"""Test that top-k maximum inner product search matches brute force while pruning candidates."""

import numpy as np
import pyarrow as pa
import pytest

from memberflow.operators import inner_products
from memberflow.operators.inner_products import top_k_inner_products
from tests.support import make_df, collect_sorted


def brute_force_top_k(
    queries: dict, items: dict, excluded: set, count: int
) -> list[tuple]:
    def get_top_items(query_id):
        scores = (
            np.array(list(items.values()), float) * np.array(queries[query_id], float)
        ).sum(axis=1)
        ranked_items = sorted(zip(-scores.astype(np.float32), items))
        return [
            item_id
            for _, item_id in ranked_items
            if (query_id, item_id) not in excluded
        ][:count]

    return sorted(
        (query_id, item_id, rank)
        for query_id in queries
        for rank, item_id in enumerate(get_top_items(query_id), 1)
    )


def assert_equals_brute_force(spark, queries, items, excluded, count, group_rows):
    def make_vectors_df(id_column, vectors):
        return spark.createDataFrame(
            pa.table(
                {id_column: np.int32(list(vectors)), "features": list(vectors.values())}
            )
        )

    queries, items = (
        dict(enumerate(np.float32(vectors))) for vectors in (queries, items)
    )
    excluded_df = make_df(spark, excluded, seeker="int", item="int")
    result_df = top_k_inner_products(
        make_vectors_df("seeker", queries),
        make_vectors_df("item", items),
        excluded_df,
        count,
        group_rows,
    )
    assert collect_sorted(result_df) == brute_force_top_k(
        queries, items, excluded, count
    )


@pytest.mark.parametrize(
    ("count", "group_rows"),
    [(10, 1000), (10, 200), (3, 20), (10, 4), (700, 200), (0, 200)],
)
def test_matches_brute_force_with_ties_zeros_and_exclusions_across_group_sizes(
    spark, no_broadcasts, count, group_rows
):
    rng = np.random.default_rng(0)
    scaled_vectors = rng.random((400, 4)) * rng.lognormal(size=(400, 1))
    items = rng.permutation(
        np.vstack([scaled_vectors, rng.integers(0, 3, (180, 4)), np.zeros((20, 4))])
    )
    queries = np.vstack(
        [
            rng.normal(size=(40, 4)),
            rng.integers(-1, 2, (20, 4)),
            [[0] * 4, [-1] * 4, [1e-44] * 4],
        ]
    )

    excluded = {
        (query_id, int(item_id))
        for query_id in range(3, 63, 2)
        for item_id in rng.choice(600, 100)
    }
    ids_by_norm_desc = np.argsort(-np.linalg.norm(items, axis=1))
    excluded |= {
        (query_id, int(item_id))
        for query_id, num_excluded in enumerate([600, 595, 300])
        for item_id in ids_by_norm_desc[:num_excluded]
    }
    assert_equals_brute_force(spark, queries, items, excluded, count, group_rows)


@pytest.mark.parametrize("tail", [500, 5000])
def test_low_norm_items_are_searched_only_for_unresolved_queries(
    spark, monkeypatch, tail
):
    original_search = inner_products._search
    query_ids_per_call = []

    def spy_search(requests_df, *args):
        query_ids_per_call.append(
            [query_id for (query_id,) in collect_sorted(requests_df.select("seeker"))]
        )
        return original_search(requests_df, *args)

    monkeypatch.setattr(inner_products, "_search", spy_search)
    rng = np.random.default_rng(1)
    items = np.vstack([rng.normal(size=(100, 4)), rng.normal(size=(tail, 4)) / 100])
    queries = np.vstack([rng.normal(size=(99, 4)), np.zeros((1, 4))])
    assert_equals_brute_force(
        spark, queries, items, {(7, item_id) for item_id in range(100)}, 10, 100
    )
    assert query_ids_per_call[0] == list(range(100)) and set(query_ids_per_call[1]) == {
        7
    }
