"""Load every field of every feed, evolving the table schemas as new fields appear.

Each table has the ``DELIVERY_ORDER`` columns, plus one per field and JSON type, such as
``scores.best:number``. No SQL type can represent every JSON number, so numbers are stored as a struct
of the ``value`` to nine decimal places and the exact ``text``. Arrays are stored as JSON strings.
"""

import re
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.joins import union_all, unseen, anti_join
from stakelens.session import run_concurrently
from stakelens.sources import schemas
from stakelens.sources.feeds import DELIVERY_ORDER
from stakelens.sources.folders import snapshot
from stakelens.sources.open_feeds import (
    ARRAY,
    BOOLEAN,
    NUMBER,
    STRING,
    flatten_responses,
)
from stakelens.sources.tables import create_report_df
from stakelens.sources.warehouse import Table, Warehouse

# Exceeding this in one load means a feed encodes data in its field names. Fail rather than truncate.
MAX_COLUMNS = 10_000

_AMOUNTS_SCHEMA = schemas.build_schema(
    feed=schemas.STRING,
    run_at=schemas.TIMESTAMP,
    field=schemas.STRING,
    kind=schemas.STRING,
    amount=schemas.TOTAL,
)


class FieldColumn(NamedTuple):
    """The column that stores a field's values of one JSON type.

    ``{"a.b": 1, "a": {"b": 2}}`` flattens to two values with the same name. The second gets ``repeat`` 1.
    """

    field: str
    kind: str
    repeat: int = 0

    @classmethod
    def named(cls, name: str) -> "FieldColumn":
        """Parse a column name produced by :attr:`name`."""
        field, kind, *repeat = name.split(":")
        return cls(unquote(field), kind, *map(int, repeat))

    @property
    def name(self) -> str:
        """The percent-encoded column name. Spark is case-insensitive, so uppercase letters are encoded too."""
        field = re.sub(
            "[^a-z0-9_.]+", lambda match: f"%{match[0].encode().hex('%')}", self.field
        )
        return (
            f"{field}:{self.kind}:{self.repeat}"
            if self.repeat
            else f"{field}:{self.kind}"
        )

    def picked(self, fields: Column) -> Column:
        """Extract this column's value from a row's array of fields."""
        matches = F.filter(
            fields,
            lambda entry: (entry["field"] == self.field) & (entry["kind"] == self.kind),
        )
        text = F.get(matches, self.repeat)["text"]
        number = F.when(
            text.isNotNull(),
            F.struct(text.try_cast(schemas.TOTAL).alias("value"), text.alias("text")),
        )
        return (
            {NUMBER: number, BOOLEAN: text == "true"}
            .get(self.kind, text)
            .alias(self.name)
        )

    def measured(self) -> Column:
        """Return a struct of the field, kind and ``amount`` added to the control total, or null for a null value."""
        value = F.col(f"`{self.name}`")
        amount_by_kind = {
            NUMBER: value["value"],
            STRING: F.length(value),
            BOOLEAN: value.cast("int"),
            ARRAY: F.json_array_length(value),
        }
        amount = amount_by_kind[self.kind].cast(schemas.TOTAL).alias("amount")
        amount_struct = F.struct(
            F.lit(self.field).alias("field"), F.lit(self.kind).alias("kind"), amount
        )
        return F.when(value.isNotNull(), amount_struct)


def get_catalog_table(warehouse: Warehouse) -> Table:
    """Return the catalog that maps each ``feed`` with at least one row to its ``table_name``."""
    return warehouse.table(
        "field_tables",
        schemas.build_schema(feed=schemas.STRING, table_name=schemas.STRING),
    )


def _safe_table_name(feed: Column) -> Column:
    """Build a feed's table name, using the SHA-256 digest of the feed name if it isn't path-safe."""
    safe_name = F.when(feed.rlike(r"\A[a-z0-9_]{1,63}\z"), feed).otherwise(
        F.sha2(feed, 256)
    )
    return F.concat(F.lit("fields_of_"), safe_name)


def read_feed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read each feed's table with schema merging. A field is null in rows that predate it."""
    paths_by_feed = {
        feed: warehouse.table(name).paths()
        for feed, name in get_catalog_table(warehouse).read().collect()
    }
    return {
        feed: warehouse.spark.read.parquet(*paths, mergeSchema=True)
        for feed, paths in paths_by_feed.items()
        if paths
    }


def _collect_columns_by_table(rows: DataFrame) -> dict[str, list[FieldColumn]]:
    names = F.sort_array(F.transform("fields", lambda entry: entry.dropFields("text")))
    indexed_names = F.transform(
        "names",
        lambda name, i: name.withField(
            "repeat", i + 1 - F.array_position("names", name)
        ),
    )
    columns_df = (
        rows.select("table_name", names.alias("names"))
        .distinct()
        .select("table_name", F.inline_outer(indexed_names))
    )
    column_rows = columns_df.distinct().take(MAX_COLUMNS + 1)
    if len(column_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The responses need more than {MAX_COLUMNS} columns; nothing was loaded"
        )
    columns_by_table = {row.table_name: [] for row in column_rows}
    for table_name, field, kind, repeat in column_rows:
        if kind:
            columns_by_table[table_name].append(FieldColumn(field, kind, repeat))
    return columns_by_table


def append_all_fields(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append the rows of each response that isn't in its feed's table yet.

    Loaded response IDs are read from the target tables, so an interrupted load is safe to rerun.
    """
    if loaded_id_dfs := [
        table.select("response_id") for table in read_feed_tables(warehouse).values()
    ]:
        responses = anti_join(
            responses, snapshot(union_all(loaded_id_dfs).distinct()).rows, "response_id"
        )
    rows = flatten_responses(
        responses.withColumn("table_name", _safe_table_name(F.col("feed"))),
        split_by="table_name",
    )
    columns_by_table = _collect_columns_by_table(rows)

    def append_to_table(name: str) -> None:
        value_columns = [
            column.picked(F.col("fields")) for column in sorted(columns_by_table[name])
        ]
        warehouse.table(name).append(
            rows.filter(F.col("table_name") == name).select(
                *DELIVERY_ORDER, *value_columns
            )
        )

    catalog = get_catalog_table(warehouse)
    catalog.append(unseen(rows.select(catalog.schema.names), catalog.read()))
    run_concurrently(
        warehouse.spark,
        {name: partial(append_to_table, name) for name in columns_by_table},
    )


def _extract_field_amounts(feed: str, table: DataFrame) -> DataFrame:
    amount_structs = [
        FieldColumn.named(name).measured()
        for name in table.columns
        if name not in DELIVERY_ORDER
    ]
    amounts = table.select(
        F.lit(feed).alias("feed"), "run_at", F.inline(F.array(*amount_structs))
    )
    return amounts.filter(F.col("kind").isNotNull())


def build_field_report(warehouse: Warehouse) -> DataFrame:
    """Report the ``value_count``, ``first_run_at`` and ``control_total`` per stored feed, field and kind.

    The control total is the exact sum of numbers, the total length of strings or arrays, or the count
    of true values. It is null if the sum or any individual number overflows.
    """
    tables = read_feed_tables(warehouse).items()
    amount_dfs = [
        _extract_field_amounts(feed, table)
        for feed, table in tables
        if len(table.columns) > len(DELIVERY_ORDER)
    ]
    return (
        union_all([create_report_df(warehouse.spark, [], _AMOUNTS_SCHEMA), *amount_dfs])
        .groupBy("feed", "field", "kind")
        .agg(
            F.count("*").alias("value_count"),
            F.min("run_at").alias("first_run_at"),
            F.when(F.count("amount") == F.count("*"), F.try_sum("amount")).alias(
                "control_total"
            ),
        )
    )
