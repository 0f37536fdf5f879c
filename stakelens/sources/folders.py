"""Helpers for immutable, write-once directories and small files on any file system Spark supports."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakelens.session import new_scratch_path


@dataclass(frozen=True)
class Written:
    """The stored rows and the metrics observed while writing them."""

    rows: DataFrame
    metrics: dict[str, Any]

    @property
    def count(self) -> int:
        """The number of rows written."""
        return self.metrics["count"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


@cache
def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return spark._jvm.org.apache.hadoop.fs.Path


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any later session."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a URI, for readers that don't know Spark's default file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}")


def _metrics_with_count(metrics: dict[str, Column]) -> list[Column]:
    return [
        metric.alias(name)
        for name, metric in {"count": F.count("*"), **metrics}.items()
    ]


def write_folder(
    rows: DataFrame, path: str, split_by: str | None = None, **metrics: Column
) -> Written:
    """Write ``rows`` to a new Parquet directory, computing the ``metrics`` aggregates in the same pass.

    If ``split_by`` is given, the output is partitioned by that column to enable partition pruning.
    """
    observation = Observation()
    rows.observe(observation, *_metrics_with_count(metrics)).write.parquet(
        path, partitionBy=split_by
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return Written(
        stored_df.select(rows.columns) if split_by else stored_df, observation.get
    )


def rebuild_write_result(rows: DataFrame, **metrics: Column) -> Written:
    """Rebuild the result of :func:`write_folder` by recomputing the metrics over the stored ``rows``."""
    return Written(rows, rows.agg(*_metrics_with_count(metrics)).first().asDict())


def snapshot(
    rows: DataFrame, split_by: str | None = None, **metrics: Column
) -> Written:
    """Truncate the lineage of ``rows`` by writing them to the shared scratch space.

    The snapshot survives executor loss and gives the optimizer accurate size statistics for downstream steps.
    """
    return write_folder(
        rows, new_scratch_path(rows.sparkSession, "snapshot"), split_by, **metrics
    )
