"""Validate landed responses before they are loaded."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.sources import feeds
from stakelens.sources.folders import Written
from stakelens.sources.warehouse import Warehouse

VERDICTS_TABLE = "response_verdicts"
QUARANTINE_TABLE = "quarantined_responses"

OK = "ok"

# A struct with one nullable variant field matches any JSON object and no other JSON type.
_ANY_OBJECT_SCHEMA = "struct<any: variant>"


def _row_count(feed_name: Column, document: Column) -> Column:
    """Count the records in a parsed body, or return null if it doesn't match its feed's envelope."""
    feed_names = defaultdict(list)
    for feed in feeds.FEEDS:
        feed_names[feed.envelope].append(feed.name)
    items = F.coalesce(
        *[
            F.when(
                feed_name.isin(feed_names[envelope]),
                envelope(document, _ANY_OBJECT_SCHEMA),
            )
            for envelope in feed_names
        ]
    )
    return F.array_size(F.array_compact(items)).cast("long")


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add each response's validation status as ``verdict`` and, if that is ``ok``, its ``row_count``.

    Invalid responses get the first matching status of ``unknown_feed``, ``no_body``, ``malformed`` (invalid
    JSON) and ``rejected`` (unexpected JSON structure, such as an error or an incomplete result).
    """
    feed_name = F.col("feed")
    body = F.col("body")
    document = F.col("document")
    status = (
        F.when(~feed_name.isin([feed.name for feed in feeds.FEEDS]), "unknown_feed")
        .when(body.isNull() | (body == ""), "no_body")
        .when(document.isNull(), "malformed")
        .when(F.col("row_count").isNull(), "rejected")
        .otherwise(OK)
    )
    parsed_df = feeds.with_document(responses).withColumn(
        "row_count", _row_count(feed_name, document)
    )
    return parsed_df.select(*responses.columns, status.alias("verdict"), "row_count")


def quarantine_responses(warehouse: Warehouse, responses: DataFrame) -> Written:
    """Write and return the validation results, and quarantine invalid responses in full.

    The results retain the body for invalid responses only, so the landed bodies are read and parsed once.
    """
    is_invalid = F.col("verdict") != OK
    validated_df = with_verdict(responses).withColumn(
        "body", F.when(is_invalid, F.col("body"))
    )
    result = warehouse.table(VERDICTS_TABLE).replace(validated_df)
    warehouse.table(QUARANTINE_TABLE).replace(
        result.rows.filter(is_invalid).drop("row_count")
    )
    return result
