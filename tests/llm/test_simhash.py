import random
import re

import numpy as np
import pytest
import xxhash

from memberflow.llm.simhash import (
    drop_near_duplicates,
    near_copies,
    build_spanning_edges,
)
from memberflow.llm.vantage_trees import ShardMap, find_close_pairs, tree_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    generate_prose,
    split_words,
)
from tests.support import make_df, collect_sorted


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(points, max_distance):
    points = np.array(points, np.uint64)
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            )
        )
    )


def brute_force_components(n_nodes, edges):
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def flip_random_bits(point, n_bits, rng):
    return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def clustered_points():
    """Generate random points, neighbours on both sides of the distance threshold, a chain and a dense cluster."""
    rng = random.Random(7)
    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    points += [flip_random_bits(point, rng.randint(1, 7), rng) for point in points]
    for _ in range(40):
        points.append(flip_random_bits(points[-1], 4, rng))
    points += [flip_random_bits(points[5], rng.randint(1, 4), rng) for _ in range(1500)]
    return np.array(sorted(set(points)), np.uint64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_vp_tree_close_pairs_match_brute_force(max_distance):
    points = clustered_points()
    batches = [
        pairs
        for metrics in tree_metrics(max_distance)
        for pairs in find_close_pairs(points, metrics, max_distance)
    ]
    assert set(zip(*np.hstack(batches))) == brute_force_close_pairs(
        points, max_distance
    )


def test_tiles_unsplittable_cluster_without_losing_pairs():
    points = np.array([1 << bit for bit in range(64)], np.uint64)
    shards = {}
    for leaves, tiles, routed_points in ShardMap(
        points, tree_metrics(4)[0][1:], leaf_samples=8
    ).route(points):
        for *shard_key, point in zip(leaves, tiles, routed_points):
            shards.setdefault(tuple(shard_key), set()).add(point)
    assert max(map(len, shards.values())) <= 32
    assert all(
        any({left, right} <= shard for shard in shards.values())
        for left in points
        for right in points
    )


@pytest.mark.parametrize("sample_size", [300, 1 << 18])
def test_spanning_edges_preserve_connected_components_across_shards(spark, sample_size):
    points = clustered_points()
    signed_points = points.view(np.int64).tolist()
    edges = collect_sorted(
        build_spanning_edges(
            make_df(spark, zip(signed_points), fingerprint="bigint"), 4, sample_size
        )
    )
    index_by_point = {point: index for index, point in enumerate(signed_points)}
    actual = brute_force_components(
        len(points),
        [(index_by_point[high], index_by_point[low]) for high, low in edges],
    )
    assert actual == brute_force_components(
        len(points), brute_force_close_pairs(points, 4)
    )
    assert len(edges) < len(brute_force_close_pairs(points, 4)) / 3


@pytest.mark.parametrize("count", [400, 40_000])
def test_fits_vp_trees_on_small_sample_per_shard(spark, monkeypatch, count):
    sample_sizes = []

    def shard_map_spy(sample, *args):
        sample_sizes.append(len(sample))
        return ShardMap(sample, *args)

    monkeypatch.setattr("memberflow.llm.simhash.ShardMap", shard_map_spy)
    build_spanning_edges(
        spark.range(count).selectExpr("xxhash64(id) AS fingerprint"), 4
    )
    assert 0 < max(sample_sizes) < min(count / 3, 600)


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [generate_prose(seed, 400) for seed in range(20)]
    near_duplicates = [
        f"{text} And {index} more." for index in range(3) for text in originals
    ]
    texts = (
        EDGE_CASE_TEXTS
        + originals
        + near_duplicates
        + [originals[0].upper(), "ONE", generate_prose(50, 70_000)]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = brute_force_components(
        len(texts), brute_force_close_pairs(fingerprints, 4)
    )
    actual = collect_sorted(near_copies(make_documents_df(spark, enumerate(texts))))
    assert [
        (fingerprint % 2**64, group_id) for _, fingerprint, group_id in actual
    ] == list(zip(fingerprints, component_ids))
    assert len(set(component_ids)) < len(set(fingerprints)) < len(texts)


def test_keeps_exactly_one_row_per_duplicate_group(spark, no_broadcasts):
    a, b, c, d = (generate_prose(seed, 100) for seed in range(4))
    rows = [
        (3, a),
        (2, a.upper()),
        (None, a),
        (5, b),
        (5, b),
        (5, c),
        (None, d),
        (None, d),
        (8, None),
        (9, " "),
    ]
    expected = [(2, a.upper()), (5, b), (5, c), (None, d), (8, "")]
    assert collect_sorted(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == sort_rows(expected)
