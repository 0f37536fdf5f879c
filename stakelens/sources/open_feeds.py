"""Parse and flatten the rows of any feed without a declared schema.

Each row's ``fields`` array holds structs of the dotted path (``field``), the JSON type (``kind``) and
the value (``text``): unquoted for strings, serialized as JSON otherwise. Null values are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.evaluation import with_pushdown_barrier
from stakelens.functions.json_values import exact_json, preserve_number_precision
from stakelens.operators.joins import union_all
from stakelens.sources import feeds
from stakelens.sources.folders import snapshot

NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"
ARRAY = "array"

_OBJECT, _NULL = "object", "null"
_KIND_BY_FIRST_CHARACTER = {
    '"': STRING,
    "t": BOOLEAN,
    "f": BOOLEAN,
    "[": ARRAY,
    "{": _OBJECT,
    "n": _NULL,
}
_MEMBERS_TYPE = "map<string, variant>"


def _extract_fields(members: Column, prefix: Column) -> Column:
    kind_lookup = F.create_map(
        *[F.lit(part) for pair in _KIND_BY_FIRST_CHARACTER.items() for part in pair]
    )

    def to_field_struct(member: Column, json_text: Column) -> Column:
        kind = F.coalesce(
            F.try_element_at(kind_lookup, F.substring(json_text, 1, 1)), F.lit(NUMBER)
        )
        text = F.when(
            json_text.startswith('"'), member["value"].cast("string")
        ).otherwise(json_text)
        return F.struct(
            F.concat(prefix, member["key"]).alias("field"),
            kind.alias("kind"),
            text.alias("text"),
        )

    fields = F.zip_with(
        F.map_entries(members),
        F.transform(F.map_values(members), exact_json),
        to_field_struct,
    )
    return F.filter(fields, lambda field: field["kind"] != _NULL)


def _is_object(field: Column) -> Column:
    return field["kind"] == _OBJECT


def _expand_object(field: Column) -> Column:
    members = F.parse_json(preserve_number_precision(field["text"])).cast(_MEMBERS_TYPE)
    return F.when(
        _is_object(field),
        _extract_fields(members, F.concat(field["field"], F.lit("."))),
    ).otherwise(F.array(field))


def flatten_responses(responses: DataFrame, split_by: str) -> DataFrame:
    """Return each feed row with its ``position``, flattened ``fields`` and all response columns except ``body``.

    Requires no shuffle. Each nesting level costs one pass over the rows that reach that depth.
    The output is partitioned by ``split_by`` to enable partition pruning.
    """
    passthrough_cols = responses.drop("body").columns
    parsed_df = feeds.with_document(
        responses.withColumn(
            "body", with_pushdown_barrier(preserve_number_precision(F.col("body")))
        )
    )
    unwrapped_df = parsed_df.select(
        *passthrough_cols,
        feeds.unwrap_by_feed(F.col("document"), _MEMBERS_TYPE).alias("items")
    )
    exploded_df = unwrapped_df.select(
        *passthrough_cols, F.posexplode_outer("items").alias("position", "item")
    ).filter("item is not null")
    pending_df = exploded_df.select(
        *passthrough_cols,
        "position",
        _extract_fields(F.col("item"), F.lit("")).alias("fields")
    )

    is_nested = F.exists("fields", _is_object)
    flattened_dfs = []
    while True:
        level_snapshot = snapshot(pending_df, split_by, nested=F.count_if(is_nested))
        flattened_dfs.append(level_snapshot.rows.filter(~is_nested))
        if not level_snapshot.metrics["nested"]:
            return union_all(flattened_dfs)
        pending_df = level_snapshot.rows.filter(is_nested).withColumn(
            "fields", F.flatten(F.transform("fields", _expand_object))
        )
