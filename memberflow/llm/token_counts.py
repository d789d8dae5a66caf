"""Count tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id after each document. Tasks read
their byte ranges through PyArrow, so the files must be on a file system that PyArrow supports.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from memberflow.operators.joins import shuffle_partitions
from memberflow.operators.ordering import BLOCK, with_running_aggregates
from memberflow.workspace import materialize

# Number of file parts per task in the prefix scan. A second pass scans the per-task totals.
_PARTS_PER_SCAN = 4096

_PART_DDL = "path string, part bigint, first_token bigint, file_tokens bigint, separators array<int>"


def list_token_files(
    spark: SparkSession, folder: str, name_pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `n_bytes` of the token files in `folder` without opening them."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    return files.selectExpr("_metadata.file_path AS path", "length AS n_bytes")


def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, part_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in `files`: (path, doc_number, start, n_tokens, terminated).

    `doc_number` is zero-based within a file, `start` is a token offset, and `n_tokens` excludes the
    separator. Files are scanned in parts of `part_tokens` tokens, so a large file is split across
    many tasks. A prefix scan then gives each part the number of documents that ended before it and
    the end offset of the last one, even if that was many parts earlier.

    Consecutive separators delimit an empty document. Tokens after the last separator form a
    document with `terminated` set to false; trailing bytes of an incomplete token are ignored.
    Duplicate paths are read once. Empty files and rows with a null path or size produce no rows.
    Input columns other than `path` and `n_bytes` are ignored.
    """
    token_dtype = np.dtype(f"<u{token_bytes}")
    if not 0 <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(
            f"the separator {separator} does not fit in {token_bytes} bytes"
        )

    def find_separators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, part in enumerate(batch.to_pylist()):
                file_system, path = FileSystem.from_uri(part["path"])
                n_tokens = min(part_tokens, part["file_tokens"] - part["first_token"])
                with file_system.open_input_file(path) as file:
                    data = file.read_at(
                        n_tokens * token_bytes, part["first_token"] * token_bytes
                    )
                offsets = np.flatnonzero(
                    np.frombuffer(data, token_dtype, n_tokens) == separator
                ).astype(np.int32)
                yield batch[row_index : row_index + 1].append_column(
                    "separators", pa.array([offsets], pa.list_(pa.int32()))
                )

    parts = materialize(
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(expr(f"max(n_bytes) DIV {token_bytes} AS file_tokens"))
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, (file_tokens - 1) DIV {part_tokens})) AS part"
        )
        .selectExpr(
            "path", "part", f"part * {part_tokens} AS first_token", "file_tokens"
        )
        .repartition(shuffle_partitions(files), "path", "part")
        .mapInArrow(find_separators, _PART_DDL),
        "separators",
    )

    # Shift each part's totals to the next part so that running aggregates cover only preceding parts.
    shifted_totals = parts.selectExpr(
        "path",
        "part + 1 AS part",
        f"(part + 1) DIV {_PARTS_PER_SCAN} AS {BLOCK}",
        "CAST(size(separators) AS bigint) AS n_ended",
        "first_token + try_element_at(separators, -1) + 1 AS next_start",
    )
    prefix_totals = with_running_aggregates(
        shifted_totals,
        ["path"],
        "part",
        ended=(F.sum, "n_ended"),
        open_start=(F.max, "next_start"),
    )

    # Treat end of file as a final document boundary, and keep that document only if it has tokens.
    return (
        parts.join(
            prefix_totals.select("path", "part", "ended", "open_start"),
            ["path", "part"],
            "left",
        )
        .withColumn("is_last", col("first_token") + part_tokens >= col("file_tokens"))
        .selectExpr("*", "transform(separators, at -> first_token + at) AS found")
        .selectExpr("*", "if(is_last, array_append(found, file_tokens), found) AS ends")
        .selectExpr(
            "path",
            "file_tokens",
            """inline(transform(ends, (end, number) -> named_struct(
                'doc_number', coalesce(ended, 0) + number,
                'start', if(number = 0, coalesce(open_start, 0), first_token + separators[number - 1] + 1),
                'end', end)))""",
        )
        .filter("start < file_tokens")
        .selectExpr(
            "path",
            "doc_number",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )
