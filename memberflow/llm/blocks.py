"""Utilities for shuffling word-level data in blocks of documents.

One row per word would be several times the size of the corpus. Instead, each block sends its distinct
keys to hash buckets as compressed arrays, one row per bucket, and receives one response row from each.
A key is therefore sent once per block, however often it occurs there. `exchange` routes the rows.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext

MESSAGE_DDL = "block bigint, bucket bigint, payload binary"
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "payload": pa.binary()}
)

# A row can hold an entire compressed block, so Parquet must check page and row group sizes after every row.
TABLE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_STRING_BATCH_SIZE = 50_000


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Split a partition into blocks of about `max_bytes` of `text`, each with an id unique within the job."""
    block_id = TaskContext.get().partitionId() << 32
    parts = []
    remaining_bytes = max_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 16
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            parts.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield block_id, pa.Table.from_batches(parts)
                block_id = block_id + 1
                parts = []
                remaining_bytes = max_bytes
    if parts:
        yield block_id, pa.Table.from_batches(parts)


def build_message_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(_MESSAGE_SCHEMA.names, row)) for row in rows], _MESSAGE_SCHEMA
    )


def pack(*arrays: np.ndarray) -> bytes:
    """Compress numeric arrays, splitting them into byte planes for a much better compression ratio."""
    header = np.array(
        [
            len(arrays),
            *(n for array in arrays for n in (ord(array.dtype.char), len(array))),
        ],
        np.int64,
    )
    compressor = zstandard.ZstdCompressor().compressobj(
        header.nbytes + sum(array.nbytes for array in arrays)
    )
    chunks = [compressor.compress(header.tobytes())]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            # Flush a zstd block after each byte plane so that it is entropy-coded separately.
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: pa.BinaryScalar) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(payload.as_buffer()), np.uint8)
    offset = 8 + 16 * int(data[:8].view(np.int64)[0])
    arrays = []
    for type_code, count in data[8:offset].view(np.int64).reshape(-1, 2).tolist():
        array = np.empty(count, chr(type_code))
        for plane in array.view(np.uint8).reshape(count, array.itemsize).T:
            plane[:] = data[offset : offset + count]
            offset += count
        arrays.append(array)
    return arrays


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = run_bounds(values).tolist()
    return (
        (int(values[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


def as_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View a byte buffer as an Arrow binary array with values delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    batches = (
        strings[start : start + _STRING_BATCH_SIZE]
        for start in range(0, len(strings), _STRING_BATCH_SIZE)
    )
    values = chain.from_iterable(
        batch.to_numpy(zero_copy_only=False) for batch in batches
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow would otherwise hold it for the worker's lifetime, even when idle."""
    pa.default_memory_pool().release_unused()


def dictionary_encode_by_frequency(
    *chunks: pa.DictionaryArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return codes and a merged dictionary for all chunks, most frequent value first to improve compression."""
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in chunks]
    ).dictionary_encode()
    release_memory()
    mappings = np.split(
        merged.indices.to_numpy(),
        sizes_to_offsets([len(chunk.dictionary) for chunk in chunks])[1:-1],
    )
    counts = np.zeros(len(merged.dictionary), np.int64)
    for chunk, mapping in zip(chunks, mappings):
        counts[mapping] += np.bincount(chunk.indices.to_numpy())
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = np.arange(len(order))
    codes = np.concatenate(
        [
            ranks[mapping][chunk.indices.to_numpy()]
            for chunk, mapping in zip(chunks, mappings)
        ]
    )
    return codes, merged.dictionary.take(order)
