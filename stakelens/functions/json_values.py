"""Strict JSON parsing: malformed documents and values of the wrong type become null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from stakelens.functions.evaluation import null_unless

_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_MINUTE_WITHOUT_SECONDS = r"\A(.{16})(?=[Z+-])"

_NUMBER_WITH_EXPONENT = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d{1,3}+(?=\s*[,}])"
_NUMBER_TEXT_KEY = "number_kept_as_text"

# _EXACT_TOKEN matches a string, punctuation or a number a variant stores losslessly; _NUMBER matches any number.
_EXACT_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[\d.]{1,38}+(?![\d.eE])|[^"\d-]++'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d{1,4}+)?+(?![\d.eE])"


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one well-formed JSON document.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is
    wrapped in an array followed by its own checksum. The checksum is parsed as the second
    element only if the first element consumed exactly the input text.
    """
    checksum = F.xxhash64(text)
    envelope = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    validated = null_unless(
        envelope, lambda parsed: F.try_variant_get(parsed, "$[1]", "bigint") == checksum
    )
    return F.try_variant_get(validated, "$[0]", "variant")


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse text as a struct, returning null unless it is exactly one JSON object matching the schema.

    Trailing content is detected with a checksum, as in :func:`parse_json_strict`.
    """
    checksum = F.xxhash64(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"records":['),
            text,
            F.lit('],"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        ),
        StructType()
        .add("records", ArrayType(schema))
        .add("seal", LongType())
        .add("damage", StringType()),
        {
            "columnNameOfCorruptRecord": "damage",
            "allowSingleQuotes": "false",
            "timeZone": "UTC",
        },
    )

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["damage"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(parsed["records"]) == 1)
        )

    return F.get(null_unless(envelope, is_valid)["records"], 0)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other format."""
    with_seconds = F.regexp_replace(text, _MINUTE_WITHOUT_SECONDS, "$1:00")
    return F.when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def preserve_decimal_precision(text: Column, schema: StructType) -> Column:
    """Rewrite JSON so :func:`cast_variant_strict` reads the schema's fractional decimals at full precision.

    Spark parses numbers in scientific notation as doubles, so they are stored as strings in wrapper objects.
    """
    names = [
        field.name
        for field in schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale
    ]
    pattern = (
        rf'("(?:{"|".join(map(re.escape, names))})"\s*:\s*)({_NUMBER_WITH_EXPONENT})'
    )
    return (
        F.regexp_replace(text, pattern, f'$1{{"{_NUMBER_TEXT_KEY}":"$2"}}')
        if names
        else text
    )


def preserve_number_precision(text: Column) -> Column:
    """Replace each JSON number that Spark would parse as a double with a wrapper object holding its text."""
    return F.regexp_replace(
        text,
        rf"\G((?:{_EXACT_TOKEN})*+)({_NUMBER})",
        f'$1{{"{_NUMBER_TEXT_KEY}":"$2"}}',
    )


def exact_json(value: Column) -> Column:
    """Serialise a variant to JSON, restoring the number literals wrapped by :func:`preserve_number_precision`."""
    return F.regexp_replace(
        F.to_json(value), rf'\{{"{_NUMBER_TEXT_KEY}":"({_NUMBER})"\}}', "$1"
    )


def cast_variant_strict(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or a failed cast.

    A plain cast would coerce ``"7"``, ``7.5`` and ``true`` to integers, and any value to a string.
    """
    if isinstance(data_type, TimestampType):
        return iso_instant(cast_variant_strict(value, StringType()))
    source_type = F.schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        return F.when(source_type == "BIGINT", value.try_cast(data_type))
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return F.when(
            (source_type == "BIGINT") | source_type.like("DECIMAL(%,0)"),
            value.try_cast(data_type),
        )
    if isinstance(data_type, FractionalType):
        is_number = source_type.isin("BIGINT", "DOUBLE") | source_type.startswith(
            "DECIMAL"
        )
        number_text = F.try_variant_get(value, f"$.{_NUMBER_TEXT_KEY}", "string")
        return F.when(is_number, value.try_cast(data_type)).otherwise(
            number_text.try_cast(data_type)
        )
    return F.when(
        source_type == data_type.simpleString().upper(), value.try_cast(data_type)
    )
