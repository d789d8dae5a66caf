"""Substring deduplication: remove passages that occur in an earlier document, using window-length doubling.

A window can repeat only if every shorter window inside it does, so each level scans only the
candidate passages from the previous level: 4 words, then 8, and so on until no candidates remain.
One step is shortened so that a level matches the removal threshold exactly.

Windows are compared by 64-bit hashes, each computed from the hashes of the window's two halves.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from memberflow.llm import blocks
from memberflow.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    restore_passthrough_columns,
    with_row_key,
    prepare_documents,
)
from memberflow.llm.exchange import Exchange, assign_buckets
from memberflow.workspace import WorkingTable

_SEED_WORDS = 4

# Window status reported by a bucket: in no other block, in another block, or in an earlier document of another block.
_UNIQUE, _ELSEWHERE, _EARLIER = 0, 1, 2

_BLOCK_DDL = "block bigint, n_windows bigint, payload binary"
_RESULT_DDL = "key_id bigint, key_hash bigint, longest_repeat bigint, removed array<struct<start: int, end: int>>"


class _Block(NamedTuple):
    """Deduplication state for a block of documents, including candidate passages for longer repeats."""

    # Per document.
    key_id: np.ndarray
    key_hash: np.ndarray
    longest_repeat: np.ndarray
    # Per word span to remove, in document order.
    removed_doc: np.ndarray
    removed_start: np.ndarray
    removed_end: np.ndarray
    # Per passage: document index, word offset in that document, and word count.
    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    # Dictionary-encoded passage words: indices into the hashes of the distinct words.
    codes: np.ndarray
    vocabulary: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's passage index, word position in the concatenated passages, and hash."""
        counts = np.maximum(self.size - length + 1, 0)
        positions = blocks.expand_ranges(
            blocks.sizes_to_offsets(self.size)[:-1], counts
        )
        passages = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return (
            passages,
            positions,
            _hash_windows(self.vocabulary[self.codes], length)[positions],
        )

    def as_row(self, block_id: int, next_length: int) -> pa.RecordBatch:
        n_windows = int(np.maximum(self.size - next_length + 1, 0).sum())
        return pa.record_batch(
            {
                "block": [block_id],
                "n_windows": [n_windows],
                "payload": [blocks.pack(*self)],
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    max_words: int | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, so the first document containing a passage keeps
    all its occurrences. A passage is removed with its trailing whitespace; other text is unchanged.

    Returns every row with the remaining `text` and these columns, replacing any of the same names:
    `n_words` (before removal), `n_removed`, `removed` (word ranges, end exclusive) and `longest_repeat`,
    the largest tested length at which one of its windows occurred twice anywhere, or 0. This
    distinguishes a shared phrase from a copied chapter. Levels beyond `window_words` affect only this
    column, and `max_words` caps them. `block_bytes` bounds task memory and does not affect the result.

    Null text is treated as empty. Null ids sort last. Rows with the same id are not deduplicated against
    each other. A text larger than `block_bytes` gets its own block. Empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = with_row_key(prepare_documents(docs))
    working_table = WorkingTable(docs.sparkSession, "passages", blocks.TABLE_OPTIONS)
    length = min(_SEED_WORDS, window_words)
    max_length = math.inf if max_words is None else max(max_words, window_words)

    def write_level(level: DataFrame) -> tuple[DataFrame, int | None]:
        observation = Observation()
        return (
            working_table.write(
                level.observe(observation, F.sum("n_windows").alias("count"))
            ),
            observation.get["count"],
        )

    level, n_windows = write_level(
        _build_initial_blocks(
            keyed_docs.select(*ROW_KEY, col("text").cast("binary")), length, block_bytes
        )
    )
    while n_windows and length <= max_length:
        next_length = (
            min(2 * length, window_words) if length < window_words else 2 * length
        )
        exchange = Exchange(
            math.ceil(n_windows * 8 / block_bytes), _build_responses, _merge_requests
        )
        level, n_windows = write_level(
            _build_next_level(
                level, length, next_length, exchange, length == window_words
            )
        )
        exchange.remove()
        length = next_length

    doc_repeats = working_table.write(
        level.mapInArrow(_decode_results, _RESULT_DDL).dropDuplicates(ROW_KEY)
    )
    cleaned_col = arrow_udf(_remove_spans, "struct<text: binary, n_words: bigint>")(
        col("text").cast("binary"), "removed"
    )
    result = (
        join_on_row_key(keyed_docs, doc_repeats)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("cut", cleaned_col)
        .selectExpr(
            "doc_id",
            "aside",
            "CAST(cut.text AS string) AS text",
            "cut.n_words",
            "aggregate(removed, 0L, (so_far, span) -> so_far + span.end - span.start) AS n_removed",
            "removed",
            "coalesce(longest_repeat, 0) AS longest_repeat",
        )
    )
    return restore_passthrough_columns(
        result, docs, "n_words", "n_removed", "removed", "longest_repeat"
    )


def _is_in_word(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _word_bounds(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _hash_windows(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window at each position. For odd lengths, the two halves share the middle word."""
    if length == 1:
        return word_hashes
    half_hashes = _hash_windows(word_hashes, length - length // 2)
    shift = length // 2
    # The multipliers come from the SplitMix64 generator.
    hashes = half_hashes[:-shift] * np.uint64(0x9E3779B97F4A7C15) + half_hashes[shift:]
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    return hashes


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    min_ids = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _build_initial_blocks(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Build the first level's blocks, treating each document as a single passage."""

    def build_block(block: pa.Table) -> _Block:
        contents = block["text"].to_pylist()
        data = np.frombuffer(b" ".join(contents), np.uint8)
        in_word = _is_in_word(data)
        starts, ends = _word_bounds(in_word)
        words = blocks.as_binary_array(
            data[in_word], blocks.sizes_to_offsets(ends - starts)
        )
        codes, distinct_words = blocks.dictionary_encode_by_frequency(
            words.dictionary_encode()
        )
        vocabulary = blocks.hash_strings(distinct_words)
        sizes = np.diff(
            np.searchsorted(
                starts,
                blocks.sizes_to_offsets([len(content) + 1 for content in contents]),
            )
        )
        keys = (block[name].to_numpy() for name in ROW_KEY)
        zeros, empty = np.zeros_like(sizes), sizes[:0]
        return _Block(
            *keys,
            zeros,
            empty,
            empty,
            empty,
            np.arange(len(sizes)),
            zeros,
            sizes,
            codes,
            vocabulary
        )

    def build_partition_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in blocks.iter_text_blocks(batches, block_bytes):
            yield build_block(block).as_row(block_id, length)

    return texts.mapInArrow(build_partition_blocks, _BLOCK_DDL)


def _build_next_level(
    level: DataFrame,
    length: int,
    next_length: int,
    exchange: Exchange,
    is_removal_level: bool,
) -> DataFrame:
    """Find repeated windows of `length` words and keep the passages that could contain longer repeats."""
    n_buckets = exchange.fan_out

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                requests = _build_requests(
                    _Block(*blocks.unpack(payload)), length, n_buckets, is_removal_level
                )
                yield blocks.build_message_batch(
                    (block_id, bucket, request) for bucket, request in requests
                )

    def apply_responses(block_row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(*blocks.unpack(block_row["payload"][0]))
        if responses.num_rows:
            block = _prune_passages(
                block,
                _decode_responses(responses.sort_by("bucket")["payload"]),
                length,
                next_length,
                is_removal_level,
            )
        return pa.table(block.as_row(block_row["block"][0].as_py(), next_length))

    block_responses = exchange.answers(
        level.filter("n_windows > 0").mapInArrow(emit_requests, blocks.MESSAGE_DDL)
    )
    return (
        level.groupBy("block")
        .cogroup(block_responses.groupBy("block"))
        .applyInArrow(apply_responses, _BLOCK_DDL)
    )


def _build_requests(
    block: _Block, length: int, n_buckets: int, is_removal_level: bool
) -> Iterator[tuple[int, bytes]]:
    """Bucket a block's distinct window hashes, including each hash's minimum document id at the removal level."""
    passages, _, hashes = block.windows(length)
    if is_removal_level:
        hashes, groups = np.unique(hashes, return_inverse=True)
        min_ids = _min_id_per_group(
            block.key_id[block.doc[passages]], groups, len(hashes)
        )
    else:
        hashes.sort()
        hashes = hashes[blocks.run_bounds(hashes)[:-1]]
        min_ids = block.key_id[:0]
    return _encode_requests_by_bucket(hashes, min_ids, n_buckets)


def _encode_requests_by_bucket(
    hashes: np.ndarray, min_ids: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield one request per bucket, delta-encoding the sorted hashes for better compression."""
    for bucket, bucket_slice in blocks.iter_runs(assign_buckets(hashes, n_buckets)):
        yield bucket, blocks.pack(
            np.diff(hashes[bucket_slice], prepend=np.uint64(0)), min_ids[bucket_slice]
        )


def _decode_requests(
    questions: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated hashes and minimum ids of all requests, and the offset of each request."""
    deltas, min_ids = zip(*map(blocks.unpack, questions))
    hashes = np.concatenate([np.cumsum(part) for part in deltas])
    return (
        hashes,
        np.concatenate(min_ids),
        blocks.sizes_to_offsets([len(part) for part in deltas]),
    )


def _merge_requests(
    questions: pa.ChunkedArray, n_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Deduplicate hashes across requests, keeping the minimum id per hash when ids are present."""
    hashes, min_ids, _ = _decode_requests(questions)
    hashes, groups = np.unique(hashes, return_inverse=True)
    return _encode_requests_by_bucket(
        hashes,
        _min_id_per_group(min_ids, groups, len(hashes)) if len(min_ids) else min_ids,
        n_buckets,
    )


def _build_responses(
    questions: pa.ChunkedArray, replies: pa.ChunkedArray | None
) -> Iterator[bytes]:
    """Return each request's duplicate statuses, based on the other requests and any relayed `replies`."""
    hashes, min_ids, offsets = _decode_requests(questions)
    _, groups, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    statuses = np.where(counts[groups] > 1, _ELSEWHERE, _UNIQUE).astype(np.uint8)
    if len(min_ids):
        statuses[_min_id_per_group(min_ids, groups, len(counts))[groups] < min_ids] = (
            _EARLIER
        )
    if replies is not None:
        statuses = np.maximum(statuses, _decode_responses(replies)[groups])
    return map(blocks.pack, np.split(statuses, offsets[1:-1]))


def _decode_responses(responses: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([blocks.unpack(response)[0] for response in responses])


def _prune_passages(
    block: _Block,
    statuses: np.ndarray,
    length: int,
    next_length: int,
    is_removal_level: bool,
) -> _Block:
    passages, positions, hashes = block.windows(length)
    _, groups, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = ((counts > 1) | (statuses != _UNIQUE))[groups]
    passages = passages[is_repeated]
    positions = positions[is_repeated]
    groups = groups[is_repeated]
    doc_indices = block.doc[passages]
    starts = (
        block.start[passages]
        + positions
        - blocks.sizes_to_offsets(block.size)[passages]
    )
    block.longest_repeat[doc_indices] = length

    if is_removal_level:
        ids = block.key_id[doc_indices]
        in_earlier_doc = (statuses[groups] == _EARLIER) | (
            _min_id_per_group(ids, groups, len(counts))[groups] < ids
        )
        doc = doc_indices[in_earlier_doc]
        start = starts[in_earlier_doc]
        first, last = _find_position_runs(doc, start, max_step=length)
        block = block._replace(
            removed_doc=doc[first],
            removed_start=start[first],
            removed_end=start[last] + length,
        )

    first, last = _find_position_runs(passages, positions, max_step=1)
    sizes = last - first + length
    first = first[sizes >= next_length]
    sizes = sizes[sizes >= next_length]
    word_hashes = block.vocabulary[
        block.codes[blocks.expand_ranges(positions[first], sizes)]
    ]
    codes, vocabulary = blocks.dictionary_encode_by_frequency(
        pa.array(word_hashes).dictionary_encode()
    )
    return block._replace(
        doc=doc_indices[first],
        start=starts[first],
        size=sizes,
        codes=codes,
        vocabulary=vocabulary.to_numpy(),
    )


def _find_position_runs(
    groups: np.ndarray, positions: np.ndarray, max_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of same-group positions with gaps of at most `max_step`."""
    is_boundary = np.ones(len(groups) + 1, bool)
    is_boundary[1:-1] = (np.diff(groups) != 0) | (np.diff(positions) > max_step)
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def _decode_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["payload"]:
            block = _Block(*blocks.unpack(payload))
            bounds = [
                block.removed_start.astype(np.int32),
                block.removed_end.astype(np.int32),
            ]
            offsets = np.searchsorted(
                block.removed_doc, np.arange(len(block.key_id) + 1)
            ).astype(np.int32)
            removed = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
            )
            columns = [block.key_id, block.key_hash, block.longest_repeat, removed]
            yield pa.record_batch(
                columns, [*ROW_KEY, "longest_repeat", "removed"]
            ).filter(block.longest_repeat > 0)


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    cleaned_texts, n_words = [], []
    for value, spans in zip(texts, removed.to_pylist()):
        text = value.as_py()
        starts, _ = _word_bounds(_is_in_word(np.frombuffer(text, np.uint8)))
        n_words.append(len(starts))
        if spans:
            boundaries = [
                0,
                *np.append(starts, len(text))[
                    [bound for span in spans for bound in span.values()]
                ],
                len(text),
            ]
            text = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        cleaned_texts.append(text)
    fields = [pa.array(cleaned_texts, pa.binary()), pa.array(n_words, pa.int64())]
    return pa.StructArray.from_arrays(fields, ["text", "n_words"])
