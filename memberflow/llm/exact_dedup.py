"""Exact deduplication by progressive refinement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from memberflow.llm.documents import restore_passthrough_columns, prepare_documents
from memberflow.operators.joins import LookupTable, prefilter_by_keys, with_group_totals
from memberflow.workspace import WorkingTable, materialize

_PREFILTER_KEYS = ["n_bytes", "prefix_hash"]
_RESULT_COLUMNS = ["keep_id", "group_size", "kept"]


def exact_copies(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Group exact duplicate texts and mark the row with the largest id in each group as kept.

    Candidates are narrowed by length, then by a hash of their first `prefix_chars` characters. Only
    texts that match on both are read again to compute a full SHA-256. Text is never shuffled: if
    there are too many candidate groups to broadcast, the last step hashes texts map-side and
    filters out non-candidates afterwards.

    Returns every row without its text, adding `keep_id`, `group_size` and `kept`; these replace input
    columns of the same names. Null text is treated as empty. A null id is kept only if its group has
    no non-null id. Duplicate rows each count towards `group_size` and get the same `kept` value. Empty
    input returns no rows.
    """
    keyed_docs = prepare_documents(docs).withColumns(
        {
            "n_bytes": octet_length("text"),
            "prefix_hash": xxhash64(substring("text", 1, prefix_chars)),
        }
    )
    metadata = materialize(keyed_docs.drop("text"), "outlines")

    candidate_table = WorkingTable(docs.sparkSession, "surviving-groups")
    lengths = candidate_table.write(_find_duplicate_keys(metadata, ["n_bytes"]))
    candidate_keys = candidate_table.write(
        _find_duplicate_keys(
            LookupTable(lengths, ["n_bytes"]).join_to(metadata, "left_semi"),
            _PREFILTER_KEYS,
        )
    )
    candidate_lookup = LookupTable(candidate_keys, _PREFILTER_KEYS)

    digest = unhex(sha2("text", 256)).alias("digest")
    hashed = prefilter_by_keys(keyed_docs, candidate_keys).select(
        "doc_id", "aside", *_PREFILTER_KEYS, digest
    )
    digests = materialize(candidate_lookup.join_to(hashed, "left_semi"), "digests")
    grouped = with_group_totals(
        digests,
        "digest",
        "doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    singletons = candidate_lookup.join_to(metadata, "left_anti").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )

    result = singletons.unionByName(grouped.drop("digest")).withColumn(
        "kept", expr("doc_id <=> keep_id")
    )
    return restore_passthrough_columns(result, docs, *_RESULT_COLUMNS)


def _find_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
