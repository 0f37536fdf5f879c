"""Parse the response bodies landed by the fetchers into rows.

A body is usable if it is well-formed JSON matching its feed's envelope. Bad input never fails a job:
unusable bodies produce no rows, and missing or wrongly typed fields are null. Parsing requires
no shuffle and behaves the same in batch and streaming queries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakelens.functions.json_values import (
    parse_json_strict,
    cast_variant_strict,
    preserve_decimal_precision,
)
from stakelens.functions.utc import timestamp_literal
from stakelens.session import DUPLICATE_KEYS_SETTING
from stakelens.sources import schemas
from stakelens.sources.folders import snapshot

# The state of a saved query whose result is final.
COMPLETED_STATE = "QUERY_STATE_COMPLETED"

# Sort keys that put a feed's rows in delivery order.
DELIVERY_ORDER = ("run_at", "response_id", "position")

Envelope = Callable[[Column, str], Column]


def _unwrap_list(document: Column, row_type: str) -> Column:
    return F.try_variant_get(document, "$", f"array<{row_type}>")


def _unwrap_data_page(document: Column, row_type: str) -> Column:
    single_row = F.try_variant_get(document, "$.data", row_type)
    return F.coalesce(
        F.try_variant_get(document, "$.data", f"array<{row_type}>"),
        F.when(single_row.isNotNull(), F.array(single_row)),
    )


def _unwrap_query_result(document: Column, row_type: str) -> Column:
    is_completed = F.try_variant_get(document, "$.state", "string") == COMPLETED_STATE
    return F.when(
        is_completed, F.try_variant_get(document, "$.result.rows", f"array<{row_type}>")
    )


@dataclass(frozen=True)
class Feed:
    """A response source, defined by its name, row schema and response envelope.

    ``envelope`` takes a parsed body and a struct type. It returns the body's array of rows, with
    non-object elements as null, or null if the body doesn't match the envelope.
    """

    name: str
    schema: StructType = field(compare=False)
    envelope: Envelope

    def widened(self, extra_fields: str | None) -> "Feed":
        """Return the feed with its schema extended by a DDL string, e.g. ``"fee bigint, note string"``."""
        if not extra_fields:
            return self
        return replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL(extra_fields)])
        )


BLOCKS = Feed("blocks", schemas.BLOCK_PREDICTION, _unwrap_list)
VALIDATOR_INFO = Feed("validator_info", schemas.VALIDATOR_INFO, _unwrap_data_page)
VALIDATOR_PERFORMANCE = Feed(
    "validator_performance", schemas.VALIDATOR_PERFORMANCE, _unwrap_data_page
)
DEPOSITS = Feed("deposits", schemas.DEPOSIT, _unwrap_query_result)
DEPOSITS_V2 = Feed("deposits_v2", schemas.DEPOSIT, _unwrap_query_result)
DEPOSITOR_LABELS = Feed(
    "depositor_labels", schemas.DEPOSITOR_LABEL, _unwrap_query_result
)
DEPOSITOR_INFO = Feed("depositor_info", schemas.DEPOSITOR_INFO, _unwrap_query_result)
WEEKLY_SIGNUPS = Feed("weekly_signups", schemas.WEEKLY_SIGNUP, _unwrap_query_result)

VALIDATOR_FEEDS = (VALIDATOR_INFO, VALIDATOR_PERFORMANCE)
DEPOSIT_FEEDS = (DEPOSITS, DEPOSITS_V2)
RESULT_FEEDS = (*DEPOSIT_FEEDS, DEPOSITOR_LABELS, DEPOSITOR_INFO, WEEKLY_SIGNUPS)
FEEDS = (BLOCKS, *VALIDATOR_FEEDS, *RESULT_FEEDS)


def named(name: str, allowed_feeds: Sequence[Feed]) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it isn't in ``allowed_feeds``."""
    by_name = {feed.name: feed for feed in allowed_feeds}
    if name not in by_name:
        raise ValueError(f"Unknown feed {name!r}; choose from {', '.join(by_name)}")
    return by_name[name]


def unwrap_by_feed(document: Column, row_type: str) -> Column:
    """Unwrap each response based on its ``feed`` column. Unknown feeds are treated as saved queries."""
    feed = F.col("feed")
    return (
        F.when(feed == BLOCKS.name, _unwrap_list(document, row_type))
        .when(
            feed.isin([validator_feed.name for validator_feed in VALIDATOR_FEEDS]),
            _unwrap_data_page(document, row_type),
        )
        .otherwise(_unwrap_query_result(document, row_type))
    )


def partition_by_feed(
    responses: DataFrame, selected_feeds: Sequence[Feed]
) -> DataFrame:
    """Materialize the selected feeds' responses in one pass, partitioned so each load scans only its own feed."""
    return snapshot(
        responses.filter(F.col("feed").isin([feed.name for feed in selected_feeds])),
        split_by="feed",
    ).rows


def with_document(responses: DataFrame) -> DataFrame:
    """Add a ``document`` column with the parsed body, or null for malformed JSON.

    Enables ``DUPLICATE_KEYS_SETTING`` on the session unless it is already set.
    """
    conf = responses.sparkSession.conf
    if conf.get(DUPLICATE_KEYS_SETTING, None) is None:
        conf.set(DUPLICATE_KEYS_SETTING, "true")
    return responses.withColumn("document", parse_json_strict(F.col("body")))


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's rows and each response's parse status in a single pass over the bodies.

    Every response produces at least one row with ``response_id``, ``run_at`` and ``usable``.
    Data rows also have the parsed fields and their ``position`` in the body; placeholder rows
    have a null position. An unusable response produces exactly one row.
    """
    raw_row_type = (
        f"struct<{', '.join(f'`{name}`: variant' for name in feed.schema.names)}>"
    )
    feed_responses = responses.filter(F.col("feed") == feed.name)
    unwrapped_df = with_document(
        feed_responses.withColumn(
            "body", preserve_decimal_precision(F.col("body"), feed.schema)
        )
    ).select(
        "response_id",
        "run_at",
        feed.envelope(F.col("document"), raw_row_type).alias("items"),
    )
    flagged_df = unwrapped_df.withColumn("usable", F.col("items").isNotNull())
    exploded_df = flagged_df.select(
        "response_id",
        "run_at",
        "usable",
        F.posexplode_outer("items").alias("position", "item"),
    )
    item = F.col("item")
    return exploded_df.select(
        "response_id",
        "run_at",
        "usable",
        F.when(item.isNotNull(), F.col("position")).alias("position"),
        *[
            cast_variant_strict(item[column.name], column.dataType).alias(column.name)
            for column in feed.schema
        ],
    )


def filter_parsed_rows(parsed_df: DataFrame) -> DataFrame:
    """Drop placeholder rows and the ``usable`` flag from the output of :func:`parse_responses`."""
    return parsed_df.filter(F.col("position").isNotNull()).drop("usable")


def extract_feed_rows(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows of the feed's usable responses, including the ``DELIVERY_ORDER`` columns."""
    return filter_parsed_rows(parse_responses(responses, feed))


def extract_block_predictions(responses: DataFrame) -> DataFrame:
    """Return the block feed's rows, with the classifier's top prediction as ``predicted_client``."""
    return extract_feed_rows(responses, BLOCKS).withColumnRenamed(
        "best_guess_single", "predicted_client"
    )


def get_latest_complete_result(responses: DataFrame, feed: Feed) -> DataFrame | None:
    """Return the rows of the feed's latest run in which all responses are usable, or ``None``.

    A result spans all responses of a run, so one unusable response makes it incomplete.
    Runs are parsed once each, newest first, stopping at the first complete one.
    """
    run_timestamps = (
        responses.filter(F.col("feed") == feed.name)
        .agg(F.collect_set(F.unix_micros("run_at")))
        .first()[0]
    )
    for run_micros in sorted(run_timestamps, reverse=True):
        parsed_df = parse_responses(
            responses.filter(F.col("run_at") == timestamp_literal(run_micros)), feed
        )
        run_snapshot = snapshot(parsed_df, refused=F.count_if(~F.col("usable")))
        if not run_snapshot.metrics["refused"]:
            return filter_parsed_rows(run_snapshot.rows).select(feed.schema.names)
    return None
