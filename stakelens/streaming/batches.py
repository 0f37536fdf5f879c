"""Write streams to warehouse tables with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stakelens.operators.picks import last_per_key
from stakelens.sources.schemas import LONG, extend_schema
from stakelens.sources.warehouse import Table, Warehouse

BatchJob = Callable[[Warehouse, DataFrame], object]


def build_batch_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, job: BatchJob
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``job``, ready for a trigger and ``start()``.

    The run ID is derived from the batch ID, making the job's writes idempotent. When Spark replays
    a batch after a restart, it is written only to the tables that have not committed it yet.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        job(warehouse.for_run(f"{name}_{batch_id}"), batch)

    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).foreachBatch(process_batch)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, maintained by a stream.

    Each batch appends only its changed rows. Reads return the latest row per key by ``newest_by``,
    breaking ties by the most recent write. Superseded rows are removed during compaction.
    """

    name: str
    keys: Sequence[str]
    schema: StructType
    newest_by: Sequence[str] = ()

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        table = self._versions(warehouse)
        versions = table.read()
        return (self._newest(versions) if len(table.paths()) > 1 else versions).drop(
            "version"
        )

    def upsert(self, warehouse: Warehouse, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must have unique keys, and return the written rows."""
        table = self._versions(warehouse)
        versioned_changes = changes.select(
            *self.schema.names, F.lit(table.version()).cast("long").alias("version")
        )
        return table.append(versioned_changes).rows.drop("version")

    def writer(
        self, aggregated_stream: DataFrame, warehouse: Warehouse
    ) -> DataStreamWriter:
        """Build a writer that upserts updates from a streaming aggregation grouped by the table's keys."""
        return build_batch_writer(
            aggregated_stream, warehouse, self.name, self._consume
        ).outputMode("update")

    def _versions(self, warehouse: Warehouse) -> Table:
        return warehouse.table(
            self.name, extend_schema(self.schema, version=LONG)
        ).folded_by(self._newest)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, [*self.newest_by, "version"])

    def _consume(self, warehouse: Warehouse, changes: DataFrame) -> None:
        if self._versions(warehouse).has_run():
            # Spark commits a batch's state only if the batch is consumed, even during a replay.
            changes.write.format("noop").mode("append").save()
        else:
            self.upsert(warehouse, changes)
