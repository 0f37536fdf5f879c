"""Load crawler exports into the flattened peer table.

Each export is one run. The overwrite load keeps only the peers that changed since the previous run;
the upsert keeps the latest document per node.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.utc import timestamp_literal, text_to_second
from stakelens.loads.cursors import PEER_CURSOR
from stakelens.operators.joins import count_occurrences
from stakelens.operators.picks import last_per_key
from stakelens.operators.ranking import global_time_window
from stakelens.sources.folders import Written
from stakelens.sources.schemas import FLAT_PEER, LONG, TIMESTAMP, extend_schema
from stakelens.sources.warehouse import Table, Warehouse
from stakelens.staging.peers import flatten_peer_documents

log = logging.getLogger(__name__)

_EXPORT_RUN = "export_"
_VERSIONED_PEER_SCHEMA = extend_schema(
    FLAT_PEER, updated_second=LONG, exported_at=TIMESTAMP
)


def get_changed_peers_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`replace_changed_peers`."""
    return warehouse.table("changed_peers", FLAT_PEER)


def known_peers_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`merge_peers`."""
    return warehouse.table("known_peers", _VERSIONED_PEER_SCHEMA)


def is_changed_since(cursor: Column | int) -> Column:
    """Return whether a document is connectable and was updated strictly after ``cursor`` (epoch seconds)."""
    return F.col("is_connectable") & (F.col("last_updated") > cursor)


def summarize_export_runs(
    documents: DataFrame, initial_cursor: int = PEER_CURSOR.default
) -> DataFrame:
    """Return each export's ``documents`` and ``connectable`` counts and its run's ``cursor_before``.

    A run advances the cursor to its latest update time, or resets it if it loads nothing. So a run whose
    latest update is no newer than the previous run's loads rows if and only if that run didn't.
    Such runs alternate, so their outcome follows by parity from the last run with an independent outcome.
    """
    latest_update = F.col("newest")
    default_cursor = F.lit(PEER_CURSOR.default).cast("long")
    exports = documents.groupBy("exported_at").agg(
        F.count("*").alias("documents"),
        F.count_if("is_connectable").alias("connectable"),
        F.max(F.when(is_changed_since(default_cursor), F.col("last_updated"))).alias(
            "newest"
        ),
    )
    run_window = global_time_window("exported_at")
    run_number = F.row_number().over(run_window)
    independent_outcome = (
        F.when(latest_update.isNull(), False)
        .when(run_number == 1, latest_update > initial_cursor)
        .when(
            latest_update
            > F.coalesce(F.lag(latest_update).over(run_window), default_cursor),
            True,
        )
    )
    with_parity = exports.withColumns(
        {"number": run_number, "parity": run_number + independent_outcome.cast("int")}
    )
    loads_rows = (
        F.last("parity", ignorenulls=True).over(run_window) + F.col("number")
    ) % 2 == 1
    with_cursor = with_parity.withColumn(
        "cursor_after", F.when(loads_rows, latest_update).otherwise(default_cursor)
    )
    cursor_before = F.lag("cursor_after", default=initial_cursor).over(run_window)
    return with_cursor.select(
        "exported_at", cursor_before.alias("cursor_before"), "documents", "connectable"
    )


def compute_run_metrics(
    documents: DataFrame, initial_cursor: int = PEER_CURSOR.default
) -> DataFrame:
    """Extend :func:`summarize_export_runs` with the number of documents each run ``loaded``."""
    runs = summarize_export_runs(documents, initial_cursor)
    update_counts = count_occurrences(
        documents.select("exported_at", "is_connectable", "last_updated"), "copies"
    )
    loaded_count = F.sum(
        F.when(is_changed_since(F.col("cursor_before")), F.col("copies")).otherwise(0)
    )
    return (
        update_counts.join(runs, "exported_at")
        .groupBy(runs.columns)
        .agg(loaded_count.alias("loaded"))
    )


def replace_changed_peers(
    warehouse: Warehouse, documents: DataFrame, as_of: datetime
) -> Written | None:
    """Load each export newer than the last one loaded; return ``None`` if there are none.

    Each run overwrites the table with its changed documents, so only the last pending run is written.
    Earlier runs only move the cursor, which is computed for all of them in one aggregation.
    The row count of each run is logged.
    """
    table = get_changed_peers_table(warehouse)
    stored_cursor = PEER_CURSOR.default
    if writes := table.writes():
        update_times = table.read().select(
            text_to_second(F.col("nw_last_updated")).alias(PEER_CURSOR.column)
        )
        stored_cursor = PEER_CURSOR.read(update_times)
    if loaded_exports := [
        write.run_id.removeprefix(_EXPORT_RUN)
        for write in writes
        if write.run_id.startswith(_EXPORT_RUN)
    ]:
        documents = documents.filter(
            F.col("exported_at") > timestamp_literal(int(loaded_exports[-1]))
        )

    metrics = compute_run_metrics(documents, stored_cursor).select(
        F.unix_micros("exported_at"), "cursor_before", "loaded"
    )
    if not (runs := sorted(metrics.collect())):
        return None
    for export_micros, _, count in runs:
        log.info(
            "The export of %s loads %d peers",
            datetime.fromtimestamp(export_micros // 1_000_000, timezone.utc),
            count,
        )
    export_micros, cursor, _ = runs[-1]
    changed = documents.filter(
        (F.col("exported_at") == timestamp_literal(export_micros))
        & is_changed_since(cursor)
    )
    return get_changed_peers_table(
        warehouse.for_run(f"{_EXPORT_RUN}{export_micros}")
    ).replace(flatten_peer_documents(changed, as_of))


def merge_peers(warehouse: Warehouse, documents: DataFrame, as_of: datetime) -> Written:
    """Upsert the connectable documents from any number of exports into a table keyed by ``node_id``.

    Keeps the most recently updated document, breaking ties by latest export. A late-arriving document
    never overwrites a newer one, so exports can arrive out of order or be replayed.
    """
    table = known_peers_table(warehouse)
    version_columns = [F.col("last_updated").alias("updated_second"), "exported_at"]
    incoming = flatten_peer_documents(
        documents.filter("is_connectable"), as_of, version_columns
    ).withColumn("stored", F.lit(False))
    candidates = table.read().withColumn("stored", F.lit(True)).unionByName(incoming)
    merged = last_per_key(
        candidates, ["node_id"], ["updated_second", "exported_at", "stored"]
    )
    return table.replace(merged.drop("stored"))
