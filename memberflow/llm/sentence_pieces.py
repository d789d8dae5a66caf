"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, plus decoding.

A chunk is a word with its leading whitespace markers. If no vocabulary piece spans from a word into
the next marker, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk is
therefore tokenized once for the whole corpus, and its ids are joined back to every occurrence.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length
from sentencepiece import SentencePieceProcessor

from memberflow.llm import blocks
from memberflow.llm.documents import (
    restore_passthrough_columns,
    pack_passthrough_columns,
    text_or_empty,
)
from memberflow.llm.exchange import Exchange, assign_buckets

_MARKER = "▁"

# Appending these protobuf bytes to a model disables its normaliser: no character map, no leading
# marker and no whitespace trimming. Chunks come from text that is already normalised.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Tasks process each block in batches of about this size to limit temporary memory usage.
_BATCH_BYTES = 2 << 20
_CHUNK_BATCH_SIZE = 50_000


def encode_texts(
    docs: DataFrame,
    model_path: str | Path,
    framed: bool = True,
    block_bytes: int = 32 << 20,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and `ids`, exactly matching the sentencepiece library's encoding of each full text.

    `ids` holds little-endian uint32 token ids, and `framed` adds the BOS and EOS ids.
    `round_trip` adds `text` as `decode_ids` would, without a second Python worker per task.
    `block_bytes` bounds task memory and does not affect the result. Raises ValueError if the model
    has pieces that cross word boundaries.

    Null text is treated as empty, and invalid UTF-8 becomes U+FFFD. Every row is encoded, even if
    its id is null or duplicated. Other columns are dropped. A text larger than `block_bytes` gets
    its own block. Empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if _MARKER not in pieces or any(
        re.search(f"[^{_MARKER}]{_MARKER}", piece) for piece in pieces
    ):
        raise ValueError(
            f"the pieces of {model_path} can cross white space, so its words cannot be encoded apart"
        )
    special_ids = [
        [token_id] if framed and token_id >= 0 else []
        for token_id in (processor.bos_id(), processor.eos_id())
    ]
    sc = docs.sparkSession.sparkContext
    processor_bc = sc.broadcast(processor)
    tokenizer_bc = sc.broadcast(
        SentencePieceProcessor(model_proto=model + _WITHOUT_NORMALISER)
    )

    def handle_requests(
        questions: pa.ChunkedArray, replies: pa.ChunkedArray | None
    ) -> list[bytes]:
        return _build_responses(questions, replies, tokenizer_bc.value)

    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    exchange = Exchange(
        math.ceil(n_bytes / block_bytes), handle_requests, _merge_requests
    )
    n_buckets = exchange.fan_out

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in blocks.iter_text_blocks(batches, block_bytes):
            yield blocks.build_message_batch(
                _split_block(block_id, block, processor_bc.value, n_buckets)
            )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble_block(pa.Table.from_batches(batches), *special_ids):
            yield (
                batch.append_column("text", _decode(batch["ids"], processor_bc.value))
                if round_trip
                else batch
            )
        blocks.release_memory()

    # Sort so that a task retried after executor loss builds the same blocks.
    requests = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        split_partition, blocks.MESSAGE_DDL
    )
    output_schema = "doc_id bigint, ids binary" + (
        ", text string" if round_trip else ""
    )
    return (
        exchange.answers(requests)
        .groupBy("block")
        .applyInArrow(reassemble, output_schema)
    )


def decode_ids(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode `ids` into `text` with the sentencepiece library, replacing any existing `text` column.

    Null ids decode to an empty string. Rows are decoded independently, and other columns are preserved.
    """
    processor_bc = df.sparkSession.sparkContext.broadcast(
        SentencePieceProcessor(model_file=str(model_path))
    )

    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, processor_bc.value)

    decoded = pack_passthrough_columns(df, ids="ids").withColumn(
        "text", arrow_udf(decode, "string")("ids")
    )
    return restore_passthrough_columns(decoded, df, "text")


def _decode(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    id_lists = (np.frombuffer(row.as_py() or b"", "<u4").tolist() for row in ids)
    return pa.array(
        (processor.decode(row) if row else "" for row in id_lists), pa.string()
    )


def _split_into_chunks(
    texts: pa.ChunkedArray, normaliser: SentencePieceProcessor
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of the normalised texts, with markers replaced by spaces, and the chunk count per text."""
    buffer, offsets = bytearray(), [0]
    for text in texts:
        buffer += (
            normaliser.normalize(text.as_py().decode(errors="replace"))
            .replace(_MARKER, " ")
            .encode()
        )
        offsets.append(len(buffer))
    data = np.frombuffer(buffer, np.uint8)
    is_boundary = np.append(data == 0x20, True)
    is_boundary[1:] &= data != 0x20
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return blocks.as_binary_array(data, boundaries).dictionary_encode(), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _dictionary_encode_chunks(
    texts: pa.ChunkedArray, normaliser: SentencePieceProcessor
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts in batches and return the chunk count per text, the dictionary codes and the distinct chunks."""
    batch_slices = blocks.iter_runs(
        np.cumsum(pc.binary_length(texts).to_numpy()) // _BATCH_BYTES
    )
    chunks, counts = zip(
        *(
            _split_into_chunks(texts[batch_slice], normaliser)
            for _, batch_slice in batch_slices
        )
    )
    return np.concatenate(counts), *blocks.dictionary_encode_by_frequency(*chunks)


def _split_block(
    block_id: int, block: pa.Table, normaliser: SentencePieceProcessor, n_buckets: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield a block's chunk positions in a dedicated negative bucket, then its distinct chunks by bucket."""
    chunk_counts, codes, distinct_chunks = _dictionary_encode_chunks(
        block["text"], normaliser
    )
    blocks.release_memory()
    buckets = assign_buckets(blocks.hash_strings(distinct_chunks), n_buckets).astype(
        np.uint32
    )

    doc_ids = block["doc_id"].fill_null(0).to_numpy()
    yield block_id, -1 - block_id, blocks.pack(
        doc_ids, block["doc_id"].is_null().to_numpy(), chunk_counts, codes, buckets
    )
    for bucket, request in _build_requests(distinct_chunks, buckets):
        yield block_id, bucket, request


def _build_requests(
    distinct_chunks: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(buckets, kind="stable")
    for bucket, bucket_slice in blocks.iter_runs(buckets[order]):
        chunks = distinct_chunks.take(order[bucket_slice]).to_numpy(
            zero_copy_only=False
        )
        sizes = np.fromiter(map(len, chunks), np.uint32)
        yield bucket, blocks.pack(sizes, np.frombuffer(b"".join(chunks), np.uint8))


def _decode_requests(
    questions: pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the concatenated chunks of all requests and the offset of each request."""
    sizes, data = zip(*map(blocks.unpack, questions))
    chunks = blocks.as_binary_array(
        np.concatenate(data), blocks.sizes_to_offsets(np.concatenate(sizes))
    ).dictionary_encode()
    blocks.release_memory()
    return chunks, blocks.sizes_to_offsets([len(part) for part in sizes])


def _merge_requests(
    questions: pa.ChunkedArray, n_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Deduplicate chunks across requests and build per-bucket requests sorted by hash."""
    distinct_chunks = _decode_requests(questions)[0].dictionary
    hashes = blocks.hash_strings(distinct_chunks)
    order = np.argsort(hashes, kind="stable")
    return _build_requests(
        distinct_chunks.take(order), assign_buckets(hashes[order], n_buckets)
    )


def _build_id_lists(counts: np.ndarray, ids: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(blocks.sizes_to_offsets(counts), ids)


def _tokenize_chunks(
    chunks: pa.Array, tokenizer: SentencePieceProcessor
) -> pa.LargeListArray:
    batches = []
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        id_lists = tokenizer.encode(
            chunks[start : start + _CHUNK_BATCH_SIZE].to_pylist(), num_threads=1
        )
        batches.append(
            _build_id_lists(
                np.fromiter(map(len, id_lists), np.int64),
                np.fromiter(chain(*id_lists), np.int32),
            )
        )
    return pa.concat_arrays(batches)


def _decode_responses(
    responses: pa.ChunkedArray, sort_keys: np.ndarray
) -> pa.LargeListArray:
    """Unpack the token ids of chunks requested in `sort_keys` order and restore the original chunk order."""
    id_lists = pa.chunked_array(
        [_build_id_lists(*blocks.unpack(response)) for response in responses],
        pa.large_list(pa.int32()),
    )
    return id_lists.combine_chunks().take(
        np.argsort(np.argsort(sort_keys, kind="stable"))
    )


def _build_responses(
    questions: pa.ChunkedArray,
    replies: pa.ChunkedArray | None,
    tokenizer: SentencePieceProcessor,
) -> list[bytes]:
    """Return each request's token ids. A bucket tokenizes each distinct chunk once; a relay reads `replies`."""
    requested_chunks, offsets = _decode_requests(questions)
    distinct_chunks = requested_chunks.dictionary
    id_lookup = (
        _tokenize_chunks(distinct_chunks, tokenizer)
        if replies is None
        else _decode_responses(replies, blocks.hash_strings(distinct_chunks))
    )
    responses = (
        id_lookup.take(requested_chunks.indices[start:end])
        for start, end in zip(offsets, offsets[1:])
    )
    return [
        blocks.pack(pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy())
        for ids in responses
    ]


def _reassemble_block(
    messages: pa.Table, bos_ids: list[int], eos_ids: list[int]
) -> Iterator[pa.RecordBatch]:
    """Rebuild each text's token ids from the ids of the block's distinct chunks."""
    payloads = messages.sort_by("bucket")["payload"]
    doc_ids, is_null, chunk_counts, codes, buckets = blocks.unpack(payloads[0])
    id_lookup = _decode_responses(payloads[1:], buckets)

    chunk_offsets = blocks.sizes_to_offsets(chunk_counts)
    for _, batch_slice in blocks.iter_runs(chunk_offsets[:-1] // _CHUNK_BATCH_SIZE):
        offsets = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
        ids_per_chunk = id_lookup.take(codes[offsets[0] : offsets[-1]])
        bounds = ids_per_chunk.offsets.to_numpy()[offsets - offsets[0]]
        insert_positions = np.column_stack([bounds[:-1], bounds[1:]])[
            :, [bool(bos_ids), bool(eos_ids)]
        ]
        ids = np.insert(
            ids_per_chunk.values.to_numpy(),
            insert_positions.ravel(),
            np.tile(bos_ids + eos_ids, len(insert_positions)),
        )
        framed_bounds = bounds + len(bos_ids + eos_ids) * np.arange(len(bounds))
        ids_per_text = blocks.as_binary_array(
            ids.astype("<u4"), 4 * framed_bounds
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[batch_slice], mask=is_null[batch_slice]),
                "ids": ids_per_text,
            }
        )
