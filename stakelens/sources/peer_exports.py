"""Crawler exports in JSON Lines format, with one nested peer document per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.evaluation import with_pushdown_barrier
from stakelens.functions.json_values import parse_record
from stakelens.sources.schemas import PEER_DOCUMENT
from stakelens.sources.warehouse import Warehouse

LINES_TABLE = "peer_export_lines"
QUARANTINE_TABLE = "quarantined_peer_lines"


def serialize_document() -> Column:
    """Serialize a peer document to a JSON line, omitting null fields and preserving full precision."""
    options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*PEER_DOCUMENT.names), options)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line in ``value`` into a peer document, keeping malformed lines in ``damaged_line``."""
    return (
        lines.filter(F.trim("value") != "")
        .withColumn(
            "document",
            with_pushdown_barrier(parse_record(F.col("value"), PEER_DOCUMENT)),
        )
        .select(
            "document.*",
            F.when(F.isnull("document"), F.col("value")).alias("damaged_line"),
        )
    )


def ingest_peer_exports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Ingest export lines read by ``spark.read.text`` and return the connectable peers.

    Malformed lines never produce a partial document. They are written unchanged to a quarantine table.
    """
    is_malformed = F.col("damaged_line").isNotNull()
    stored_df = (
        warehouse.table(LINES_TABLE)
        .replace(
            parse_export_lines(lines).filter(is_malformed | F.col("is_connectable"))
        )
        .rows
    )
    warehouse.table(QUARANTINE_TABLE).replace(
        stored_df.filter(is_malformed).select("damaged_line")
    )
    return stored_df.filter(~is_malformed).drop("damaged_line")
