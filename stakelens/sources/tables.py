"""Batch and streaming readers for the input tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stakelens.sources.folders import is_folder, table_path
from stakelens.sources.schemas import INPUT_TABLES
from stakelens.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. The table may be partitioned by any columns.

    ``data_dir`` may also be a seeded warehouse, in which case the result includes the rows loaded into it.
    """
    if warehouse := Warehouse.seeded_at(spark, data_dir):
        warehouse.require(name)
        return warehouse.table(name).read()
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    schema = INPUT_TABLES[name]
    path = table_path(data_dir, name)
    # A file stream requires the same column order as a batch read, with partition columns last.
    reader = spark.readStream.schema(spark.read.schema(schema).parquet(path).schema)
    # By default Spark ignores files a week older than the newest it has seen, which would skip copied backfills.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob pattern.
    return reader.parquet(
        path if is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    ).select(schema.names)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a job report DataFrame with one row per table written."""
    columns = list(map(list, zip(*rows))) or [[]] * len(schema)
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
