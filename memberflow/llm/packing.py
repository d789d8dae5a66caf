"""Pack documents into training sequences, splitting only those longer than one sequence."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from memberflow.llm.blocks import iter_text_blocks
from memberflow.llm.documents import (
    restore_passthrough_columns,
    pack_passthrough_columns,
    text_or_empty,
)
from memberflow.llm.packing_plan import PackingPattern, plan_sequences
from memberflow.llm.vocabularies import TextEncoder
from memberflow.workspace import materialize

_PIECE_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]

_BATCH_BYTES = 2 << 20

# Pieces of equal length are ranked in hash buckets: minimum total bucket count and approximate maximum bucket size.
_MIN_BUCKETS = 4096
_PIECES_PER_BUCKET = 16_384


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split documents that exceed `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `start` is the piece's token offset in the
    document and `ids` holds little-endian uint32 values. Only a document's first piece can be partial.

    Null or empty text yields one piece containing only `eos_id`. Rows with null or duplicate ids
    are processed too. Other columns are dropped. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence needs room for at least one token")
    encoder = TextEncoder(tokenizer_path)

    def iter_pieces(block: pa.Table) -> Iterator[tuple]:
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
            ids = np.append(encoder.encode(text), np.uint32(eos_id)).astype(
                "<u4", copy=False
            )
            bounds = [0, *reversed(range(len(ids), 0, -capacity))]
            for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_text_blocks(batches, _BATCH_BYTES):
            yield pa.record_batch(list(zip(*iter_pieces(block))), schema=_PIECE_SCHEMA)

    texts_df = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_DDL)


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and `offset`, minimizing the sequence count.

    Only the length histogram is collected to the driver for `plan_sequences`. Pieces of each length
    are then ranked in parallel, and the n-th piece takes the plan's n-th slot for that length. The plan
    is broadcast, as its size depends on `capacity` rather than the corpus. Sequences are numbered from 0
    and filled contiguously from offset 0.

    Other columns are preserved; existing `sequence_id` and `offset` columns are overwritten. Duplicate
    rows each get a slot. Pieces whose length is null or outside [1, `capacity`] get nulls. Empty input
    returns no rows.
    """
    df = materialize(
        pack_passthrough_columns(
            pieces_df, doc_id="doc_id", piece="piece", length="length"
        ),
        "pieces",
    )
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.filter(is_valid).groupBy("length").count().collect():
        histogram[length] = count

    slots_df = pieces_df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )
    packed_df = (
        _rank_within_length(df.filter(is_valid), histogram)
        .join(
            broadcast(slots_df),
            expr("length = slot_length AND first_rank <= rank AND rank < end_rank"),
        )
        .selectExpr(
            *df.columns,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return restore_passthrough_columns(
        packed_df.unionByName(df.filter(~is_valid), allowMissingColumns=True),
        pieces_df,
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `offsets` used to build attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each length in each pattern."""
    slots, ranks, sequence_id = [], Counter(), 0
    for pattern in plan:
        offset = 0
        for length, group in groupby(pattern.lengths):
            copies = len(list(group))
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * pattern.repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            ranks[length] += copies * pattern.repeats
            offset += copies * length
        sequence_id += pattern.repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _rank_within_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are split into hash buckets to avoid skew."""
    bucket_size = min(max(int(histogram.sum()) // _MIN_BUCKETS, 1), _PIECES_PER_BUCKET)
    buckets_per_length = from_json(
        lit(str((histogram // bucket_size + 1).tolist())), "array<bigint>"
    )
    n_buckets = get(buckets_per_length, col("length").cast("int"))
    bucketed_df = pieces_df.withColumn(
        "lot", pmod(xxhash64("doc_id", "piece"), n_buckets)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "lot")
        .count()
        .select("length", "lot", rank_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    return bucketed_df.join(offsets_df, ["length", "lot"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )
