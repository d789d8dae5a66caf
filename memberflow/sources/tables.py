"""Readers for the input tables. Each is one Parquet file or folder, read with its declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from memberflow.schemas import INPUT_TABLES, to_ddl
from memberflow.workspace import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_table_if_present(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    return (
        read_table(spark, data_dir, name)
        if Folder(spark, str(data_dir)).exists(f"{name}.parquet")
        else None
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")
