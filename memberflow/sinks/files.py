"""Writers for plain Parquet and text tables, so that any engine can read batch results.

Each writer reads its output back and returns it. None overwrites an entire directory: each
either writes to a new path or overwrites individual day partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, octet_length, when

from memberflow.sources.tables import empty_table

_BYTE_ORDER_MARK = "\ufeff"


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, optionally partitioned by the `partition_by` columns."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return _read_back(df, path)


def overwrite_day_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the `dt` partitions present in `df`. Intended for tables with few rows per day."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartition(num_partitions, "dt").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="dt")
    return _read_back(df, path)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write the `line` column as new UTF-8 text files, partitioned by the `partition_by` columns.

    LF is the only line separator, so carriage returns are preserved as data when read back.
    """
    # Readers strip a byte-order mark (BOM) at the start of a file, so sort BOM-prefixed lines last.
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    bom_observation = Observation()
    sorted_lines = lines.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, has_bom
    )
    observed_lines = sorted_lines.observe(
        bom_observation, count_if(has_bom).alias("lines")
    )
    observed_lines.write.partitionBy(*partition_by).text(path, lineSep="\n")

    text = lines.sparkSession.read.text(path, lineSep="\n")
    text = (
        _restore_byte_order_marks(text) if bom_observation.get["lines"] else text
    ).withColumnRenamed("value", "line")
    # Empty output has no partition directories from which to infer the partition columns.
    return empty_table(lines.sparkSession, dict(lines.dtypes)).unionByName(
        text, allowMissingColumns=True
    )


def _restore_byte_order_marks(text: DataFrame) -> DataFrame:
    """Restore the BOM on a file's first line if the total bytes read are less than the file size."""
    with_metadata = text.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_size AS _size",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS _place",
    )
    file_window = Window.partitionBy("_file")
    is_bom_stripped = F.sum(octet_length("value") + 1).over(file_window) < col("_size")
    bom = when(
        is_bom_stripped & (col("_place") == F.min("_place").over(file_window)),
        _BYTE_ORDER_MARK,
    )
    return with_metadata.withColumn("value", concat_ws("", bom, "value")).select(
        *text.columns
    )
