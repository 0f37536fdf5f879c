"""Helpers for building small tables and comparing results."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakelens.sources.folders import write_folder
from stakelens.sources.schemas import INPUT_TABLES

AS_OF = datetime(2022, 11, 15, tzinfo=timezone.utc)


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample data directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(day_of_month: float) -> datetime:
    """Return the UTC timestamp for the given day of November 2022."""
    return datetime(2022, 10, 31, tzinfo=timezone.utc) + timedelta(days=day_of_month)


def create_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Create an Arrow table from tuples (leading columns) or dicts (named columns). Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame, where ``schema`` is either an input table name or a DDL string."""
    struct_type = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct_type, rows), struct_type)


def append_input_file(data_dir: Path, table_name: str, rows: list | pa.Table) -> None:
    """Append one Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(INPUT_TABLES[table_name], rows)
    )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def create_data_dir(path: Path, **tables: list | pa.Table) -> str:
    """Create a data directory with the given tables and return its path. All other input tables are empty."""
    for table_name in INPUT_TABLES:
        append_input_file(path, table_name, tables.get(table_name, []))
    return str(path)


def make_responses(*responses: tuple) -> list[tuple]:
    """Build response rows with sequential IDs from ``(feed, day, body)``, serialising non-string, non-null bodies as JSON."""
    return [
        (
            response_id,
            feed,
            day(run_day),
            body if body is None or isinstance(body, str) else json.dumps(body),
        )
        for response_id, (feed, run_day, body) in enumerate(responses)
    ]


def make_blocks_body(*blocks: tuple) -> list[dict]:
    """Build a response body for the blocks feed from ``(proposer, slot, predicted_client)`` tuples."""
    return [
        dict(zip(("proposer_index", "slot", "best_guess_single"), block))
        for block in blocks
    ]


def make_query_result_body(*rows: dict, state: str = "QUERY_STATE_COMPLETED") -> dict:
    """Build a response body for a saved-query feed."""
    return {"state": state, "result": {"rows": list(rows)}}


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    assert Counter(collect_rows(actual)) == Counter(expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [value for value in row if isinstance(value, float)]


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    target_types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, target_types)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(collect_rows(actual), key=_sort_key),
        sorted(collect_rows(expected), key=_sort_key),
    ):
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if both_floats
                else a == b
            ), (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def files_behind_writes() -> Iterator[list[list[str]]]:
    """Record the input files in the query plan of each Parquet write within the context."""
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def record_inputs_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        inputs_per_write.append(writer._df.inputFiles())
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_inputs_and_write):
        yield inputs_per_write


def count_writes_reading_from(inputs_per_write: list[list[str]], dir_name: str) -> int:
    """Count the writes recorded by :func:`files_behind_writes` that read from the named directory."""
    return sum(
        any(f"/{dir_name}/" in file for file in files) for files in inputs_per_write
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Inject a job failure just before ``table_name`` is written, and assert that it is raised."""

    def write_or_fail(df: DataFrame, path: str, **metrics):
        if Path(path).parent.name == table_name:
            raise SimulatedJobFailure(f"stopped before {table_name}")
        return write_folder(df, path, **metrics)

    with mock.patch("stakelens.sources.warehouse.write_folder", write_or_fail):
        with pytest.raises(Exception, match=f"stopped before {table_name}"):
            yield
