"""Near-duplicate detection using SimHash fingerprints and vantage-point tree search."""

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from memberflow.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    restore_passthrough_columns,
    with_row_key,
    prepare_documents,
)
from memberflow.llm.vantage_trees import ShardMap, find_component_roots, tree_metrics
from memberflow.operators.components import connected_components
from memberflow.operators.joins import (
    join_lookup,
    shuffle_partitions,
    with_group_totals,
)
from memberflow.workspace import WorkingTable, materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_ROUTING_BATCH_SIZE = 1 << 14

# Bounds on the target shard size and on the number of sampled fingerprints per shard.
_MIN_SHARD, _MAX_SHARD = 256, 1 << 19
_MIN_LEAF_SAMPLES, _MAX_LEAF_SAMPLES = 16, 64


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as a bigint: a bit is set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text with fewer than
    `shingle_words` words forms a single shingle. Null text and text without words hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def near_copies(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    sample_size: int = 1 << 18,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    The search is exact. The trees' upper levels are fitted on about 64 fingerprints per shard, up
    to `sample_size` in total. Sampling affects only load balancing, never the result.

    Returns every row with `text` dropped and with `fingerprint` and `component_id` (the smallest id
    in its component) added, replacing input columns of the same names. Null and empty texts share a
    component. Rows with null ids are included, and `component_id` is null only if all ids in the
    component are null. Duplicate rows are preserved. Empty input returns no rows.
    """
    clustered = _assign_components(
        prepare_documents(docs), shingle_words, max_distance, sample_size
    )
    return restore_passthrough_columns(clustered, docs, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    sample_size: int = 1 << 18,
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_copies` component, with all its columns.

    Null ids sort last, and ties are broken arbitrarily. Null text becomes an empty string.
    """
    keyed_docs = with_row_key(prepare_documents(docs))
    keyed_texts = keyed_docs.select(struct(*ROW_KEY).alias("doc_id"), "text")
    duplicate_keys = materialize(
        _assign_components(keyed_texts, shingle_words, max_distance, sample_size)
        .groupBy(
            "doc_id.key_id", "doc_id.key_hash", expr("doc_id = component_id AS stays")
        )
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count"),
        "near-copies",
    )
    deduplicated = (
        join_on_row_key(keyed_docs, duplicate_keys)
        .filter("stays IS NULL")
        .drop("stays")
    )
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            join_on_row_key(keyed_docs, tied_keys)
            .filter("stays")
            .drop("stays")
            .dropDuplicates(ROW_KEY)
        )
    return restore_passthrough_columns(deduplicated, docs)


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, sample_size: int = 1 << 18
) -> DataFrame:
    """Return (high, low) edges over distinct fingerprints with the same connectivity as all pairs within `max_distance`.

    Each shard reduces its pairs to one edge per fingerprint, so a dense cluster emits no more rows
    than it has members.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("fingerprints differ in 0 to 64 bits")
    n_fingerprints = max(fingerprints.count(), 1)
    n_partitions = shuffle_partitions(fingerprints)
    shard_size = min(max(n_fingerprints // n_partitions, _MIN_SHARD), _MAX_SHARD)
    stride = max(
        shard_size // _MAX_LEAF_SAMPLES, math.ceil(n_fingerprints / sample_size)
    )
    is_sampled = pmod(xxhash64("fingerprint"), lit(stride)) == 0
    sample = _fingerprints_as_uint64(
        fingerprints.filter(is_sampled)
        .select("fingerprint")
        .limit(sample_size)
        .toArrow()
    )
    leaf_samples = max(shard_size // stride, _MIN_LEAF_SAMPLES)
    metrics = tree_metrics(max_distance)
    shard_maps = [
        ShardMap(sample, metrics_for_tree, leaf_samples) for metrics_for_tree in metrics
    ]

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
                for tree_id, shard_map in enumerate(shard_maps):
                    for leaves, tiles, points in shard_map.route(
                        _fingerprints_as_uint64(
                            batch[start : start + _ROUTING_BATCH_SIZE]
                        )
                    ):
                        columns = [
                            np.full(len(points), tree_id),
                            leaves,
                            tiles,
                            points.view(np.int64),
                        ]
                        yield pa.record_batch(
                            columns, ["tree", "leaf", "tiles", "fingerprint"]
                        )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        roots = points[
            find_component_roots(
                points.view(np.uint64), metrics[shard["tree"][0].as_py()], max_distance
            )
        ]
        return pa.table(
            {"high": points[points != roots], "low": roots[points != roots]}
        )

    shard_keys = ["tree", "leaf", "tiles"]
    routed = fingerprints.select("fingerprint").mapInArrow(
        route_to_shards, "tree long, leaf long, tiles long, fingerprint long"
    )
    return (
        routed.repartition(n_partitions, *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(find_shard_edges, "high bigint, low bigint")
    )


def _fingerprints_as_uint64(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int, sample_size: int
) -> DataFrame:
    """Replace `text` with `fingerprint` and `component_id`, the minimum `doc_id` in the row's connected component."""
    fingerprinted = df.withColumn(
        "fingerprint", fingerprint(col("text"), shingle_words)
    )
    fingerprinted = materialize(fingerprinted.drop("text"), "fingerprints")
    working_table = WorkingTable(df.sparkSession, "components")
    distinct_fingerprints = working_table.write(
        fingerprinted.groupBy("fingerprint").agg(
            expr("min(doc_id) AS first"), expr("count(*) AS n")
        )
    )

    components = connected_components(
        build_spanning_edges(distinct_fingerprints, max_distance, sample_size)
    )
    with_roots = distinct_fingerprints.join(
        components, expr("fingerprint = high"), "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("low", "fingerprint"))
    with_totals = with_group_totals(
        with_roots,
        "root",
        "fingerprint",
        component_id=(F.min, "first"),
        members=(F.sum, "n"),
    )
    component_lookup = working_table.write(
        with_totals.filter("members > 1").select("fingerprint", "component_id")
    )
    return join_lookup(
        fingerprinted, component_lookup, ["fingerprint"], "left"
    ).withColumn("component_id", coalesce("component_id", "doc_id"))
