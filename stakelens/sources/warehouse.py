"""Tables with atomic, idempotent writes that stay readable if a job fails partway through.

Each write goes to a new Parquet directory and is committed by the table's next manifest.
Files are never overwritten or deleted, so a job can read the table it replaces, and readers of
earlier versions are unaffected. Each table supports only one writer at a time.
"""

import dataclasses
import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakelens.session import new_scratch_path
from stakelens.sources.folders import (
    Written,
    rebuild_write_result,
    exists,
    is_folder,
    matching_paths,
    qualify_path,
    read_text,
    table_path,
    write_folder,
    write_text,
)
from stakelens.sources.manifests import (
    BUCKET,
    Manifest,
    ManifestStore,
    TablePart,
    WriteEntry,
)
from stakelens.sources.schemas import INPUT_TABLES

log = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"

# The number of recent writes whose run IDs a table retains to detect retries.
MAX_WRITE_HISTORY = 100

# Tiered compaction merges this many appended parts of the same level into one. After n appends a
# table has about log(n) parts, and each row has been rewritten about log(n) times.
PARTS_PER_MERGE = 8

_NO_RUN_ID = "-"
_SEED_MARKER = "_seed"


@dataclass(frozen=True)
class Warehouse:
    """A directory of stored tables.

    ``seed_dir`` is a data directory with history that predates the warehouse. Each table starts
    from the seed table of the same name, which is read in place and never copied.
    """

    spark: SparkSession
    root: str
    seed_dir: str | None = None
    run_id: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, seed_dir: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``root``, or a new one in the shared scratch space if no root is given.

        The first seed directory given for a root is recorded for :meth:`seeded_at`.
        """
        if seed_dir and not is_folder(spark, str(seed_dir)):
            raise FileNotFoundError(f"No data folder at {seed_dir}")
        if seed_dir and cls.seeded_at(spark, seed_dir):
            raise ValueError(
                f"{seed_dir} is a warehouse; give it as the output, and its seed as the data folder"
            )
        if root and seed_dir and not exists(spark, f"{root}/{_SEED_MARKER}"):
            write_text(
                spark, f"{root}/{_SEED_MARKER}", qualify_path(spark, str(seed_dir))
            )
        return cls(spark, str(root or new_scratch_path(spark, "warehouse")), seed_dir)

    @classmethod
    def seeded_at(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Open the warehouse at ``root`` with its recorded seed, or return ``None`` if it has no seed marker."""
        marker_path = f"{root}/{_SEED_MARKER}"
        return (
            cls(spark, str(root), read_text(spark, marker_path))
            if exists(spark, marker_path)
            else None
        )

    def for_run(self, run_id: str) -> "Warehouse":
        """Return a copy scoped to ``run_id``, where each table commits one write and skips any others.

        This makes jobs idempotent: a retry performs only the missing writes.
        """
        if not re.fullmatch(r"\w[\w-]*", run_id, re.ASCII):
            raise ValueError(
                f"A run id consists of letters, digits, '_' and '-', unlike {run_id!r}"
            )
        return dataclasses.replace(self, run_id=run_id)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        fallback_df: DataFrame | None = None,
    ) -> "Table":
        """Return the named table. Input tables default to their declared schema.

        A missing table reads as ``fallback_df`` if given, or as empty if it has a schema.
        """
        return Table(self, name, schema or INPUT_TABLES.get(name), fallback_df)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the current version of each table in the given order."""
        return [self.table(name).read() for name in names]

    def require(self, *names: str) -> None:
        """Raise if any of the tables is missing. Reading a missing input as empty would mask the error."""
        if missing := [name for name in names if not self.table(name).exists()]:
            raise FileNotFoundError(
                f"No tables {missing} in {self.seed_dir or self.root}"
            )


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table in a warehouse."""

    warehouse: Warehouse
    name: str
    schema: StructType | None
    stand_in: DataFrame | None = None
    bucket: Column | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    def bucketed_by(self, bucket: Column) -> "Table":
        """Return a copy that partitions writes by a low-cardinality integer expression."""
        return dataclasses.replace(self, bucket=bucket)

    def folded_by(self, compaction_fn: Callable[[DataFrame], DataFrame]) -> "Table":
        """Return a copy that applies ``compaction_fn`` during compaction and stores only its output."""
        return dataclasses.replace(self, fold=compaction_fn)

    def exists(self) -> bool:
        """Return whether the table has a committed write or seed data."""
        return bool(self._seed_paths() or self.version())

    def read(self) -> DataFrame:
        """Read the current version. Later writes are not visible in the returned DataFrame."""
        return self._read(self.paths())

    def read_before_run(self) -> DataFrame:
        """Read the version preceding the current run's write, or the latest if the run hasn't written."""
        manifest = self._manifests.latest()
        run_write = self._own_write(manifest)
        return self._read(
            self._paths(
                self._manifests.at(run_write.number - 1) if run_write else manifest
            )
        )

    def read_unbucketed(self) -> DataFrame:
        """Read the seed data and all unbucketed parts."""
        manifest = self._manifests.latest()
        parts = tuple(part for part in manifest.parts if part.buckets is None)
        return self._read(self._paths(Manifest(parts, manifest.seeded)))

    def read_buckets(self, bucket_filter: Callable[[int], bool]) -> DataFrame:
        """Read the buckets matching ``bucket_filter`` without opening any other data files."""
        return self._read(
            self._paths(
                Manifest(
                    _prune_parts(self._manifests.latest().parts, bucket_filter),
                    seeded=False,
                )
            )
        )

    def highest(self, column: str) -> int | None:
        """Return the maximum of an integer column, or ``None`` if it has no values."""
        return self.read().agg(F.max(column)).first()[0]

    def has_run(self) -> bool:
        """Return whether the current run has committed a write to the table."""
        return self._own_write(self._manifests.latest()) is not None

    def append(self, rows: DataFrame, **metrics: Column) -> Written:
        """Append ``rows`` atomically, creating the table if needed."""
        return self._write(APPEND, rows, metrics, lambda parts: parts)

    def replace(self, rows: DataFrame, **metrics: Column) -> Written:
        """Replace the table's contents with ``rows``. The old contents stay visible until the write commits."""
        return self._write(REPLACE, rows, metrics, lambda parts: ())

    def replace_buckets(self, rows: DataFrame, buckets: Collection[int]) -> Written:
        """Replace the given buckets and all unbucketed data with ``rows``. Other buckets keep their files."""
        return self._write(
            REPLACE,
            rows,
            {},
            lambda parts: _prune_parts(parts, lambda bucket: bucket not in buckets),
        )

    def writes(self) -> list[WriteEntry]:
        """Return the last ``MAX_WRITE_HISTORY`` committed writes, oldest first."""
        return list(self._manifests.latest().writes)

    def paths(self) -> list[str]:
        """Return the Parquet paths of the current version, for external readers."""
        return self._paths(self._manifests.latest())

    def version(self) -> int:
        """Return the monotonically increasing table version, or 0 before the first commit."""
        return self._manifests.latest().version

    def superseded_paths(self) -> list[str]:
        """Return the directories left unreferenced by replaces, compactions and failed writes.

        A retention job may delete them once they have no readers and no interrupted run needs to resume.
        """
        manifest = self._manifests.latest()
        folder_names = {
            path.rpartition("/")[2]
            for path in matching_paths(self.warehouse.spark, f"{self._folder}/[0-9]*")
        }
        unreferenced = sorted(folder_names - {part.folder for part in manifest.parts})
        return [
            f"{self._folder}/{name}"
            for name in unreferenced
            if int(name.partition(".")[0]) <= manifest.version
        ]

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/{self.name}"

    @property
    def _manifests(self) -> ManifestStore:
        return ManifestStore(self.warehouse.spark, self._folder)

    def _seed_paths(self) -> list[str]:
        seed_dir = self.warehouse.seed_dir
        return (
            matching_paths(self.warehouse.spark, table_path(seed_dir, self.name))
            if seed_dir
            else []
        )

    def _paths(self, manifest: Manifest) -> list[str]:
        part_paths = [
            f"{self._folder}/{folder}"
            for part in manifest.parts
            for folder in part.folders()
        ]
        return self._seed_paths() + part_paths if manifest.seeded else part_paths

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths and self.stand_in is not None:
            return self.stand_in
        if not paths and self.schema is None:
            raise FileNotFoundError(f"No table {self.name!r} in {self.warehouse.root}")
        reader = self.warehouse.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        # The first path may be a partitioned seed table, which Spark can't read together with other paths.
        first_df = reader.parquet(*paths[:1])
        rows = (
            first_df.unionByName(reader.parquet(*paths[1:])) if paths[1:] else first_df
        )
        return rows.select(self.schema.names) if self.schema else rows

    def _own_write(self, manifest: Manifest) -> WriteEntry | None:
        return next(
            (
                write
                for write in manifest.writes
                if write.run_id == self.warehouse.run_id
            ),
            None,
        )

    def _new_part(
        self, rows: DataFrame, number: int, operation: str, **metrics: Column
    ) -> tuple[TablePart, Written]:
        folder = f"{number:08d}.{operation}.{uuid.uuid4().hex[:8]}"
        if self.bucket is None:
            return TablePart(folder), write_folder(
                rows, f"{self._folder}/{folder}", **metrics
            )
        bucketed_df = rows.withColumn(BUCKET, self.bucket).hint("rebalance", BUCKET)
        result = write_folder(
            bucketed_df, f"{self._folder}/{folder}", split_by=BUCKET, **metrics
        )
        bucket_paths = matching_paths(
            self.warehouse.spark, f"{self._folder}/{folder}/{BUCKET}=*"
        )
        buckets = sorted(int(path.rpartition("=")[2]) for path in bucket_paths)
        return TablePart(folder, buckets=buckets), Written(
            result.rows.drop(BUCKET), result.metrics
        )

    def _compacted(
        self, parts: tuple[TablePart, ...], number: int
    ) -> tuple[TablePart, ...]:
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE].merges == parts[-1].merges
        ):
            paths = self._paths(Manifest(parts[-PARTS_PER_MERGE:], seeded=False))
            rows = self.warehouse.spark.read.parquet(*paths, mergeSchema=True)
            compacted_part, _ = self._new_part(
                self.fold(rows) if self.fold else rows, number, "merge"
            )
            parts = (
                *parts[:-PARTS_PER_MERGE],
                compacted_part._replace(merges=parts[-1].merges + 1),
            )
        return parts

    def _write(
        self,
        mode: str,
        rows: DataFrame,
        metrics: dict[str, Column],
        retain_parts: Callable[[tuple], tuple],
    ) -> Written:
        base_manifest = self._manifests.latest()
        if run_write := self._own_write(base_manifest):
            log.info("%s: run %s is stored already", self.name, run_write.run_id)
            stored_df = self.warehouse.spark.read.schema(rows.schema).parquet(
                f"{self._folder}/{run_write.folder}"
            )
            return rebuild_write_result(stored_df.select(rows.columns), **metrics)
        next_version = base_manifest.version + 1
        part, result = self._new_part(rows, next_version, mode, **metrics)
        parts = retain_parts(base_manifest.parts)
        if part.folders():
            parts = (
                self._compacted((*parts, part._replace(merges=0)), next_version)
                if mode == APPEND
                else (*parts, part)
            )
        writes = (
            *base_manifest.writes,
            WriteEntry(
                next_version, mode, self.warehouse.run_id or _NO_RUN_ID, part.folder
            ),
        )
        self._manifests.add(
            Manifest(
                parts,
                base_manifest.seeded and mode == APPEND,
                writes[-MAX_WRITE_HISTORY:],
            )
        )
        log.info("%s: %s %s", self.name, mode, result.metrics)
        return result


def _prune_parts(
    parts: Iterable[TablePart], bucket_filter: Callable[[int], bool]
) -> tuple[TablePart, ...]:
    pruned_parts = (
        part._replace(buckets=list(filter(bucket_filter, part.buckets or ())))
        for part in parts
    )
    return tuple(part for part in pruned_parts if part.buckets)
