"""Manifest files that track which directories make up a stored table.

Each write atomically commits the next manifest version. The latest version is found by exponential
and binary search, so table reads and writes never need to list the table's directories.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from stakelens.sources.folders import exists, read_text, write_text

# The partition column of a bucketed table.
BUCKET = "bucket"


class WriteEntry(NamedTuple):
    """A committed write and the directory containing its rows."""

    number: int
    mode: str
    run_id: str
    folder: str


class TablePart(NamedTuple):
    """An active data directory, optionally restricted to specific ``buckets``.

    ``merges`` is the compaction level of an appended part. Parts written by a replace are never compacted.
    """

    folder: str
    merges: int | None = None
    buckets: list[int] | None = None

    def folders(self) -> list[str]:
        """Return the directories containing this part's data files."""
        return (
            [self.folder]
            if self.buckets is None
            else [f"{self.folder}/{BUCKET}={bucket}" for bucket in self.buckets]
        )


@dataclass(frozen=True)
class Manifest:
    """A table's active ``parts``, whether its seed data is still included, and its recent ``writes``."""

    parts: tuple[TablePart, ...] = ()
    seeded: bool = True
    writes: tuple[WriteEntry, ...] = ()

    @property
    def version(self) -> int:
        """The table version, equal to the number of committed writes."""
        return self.writes[-1].number if self.writes else 0


@dataclass(frozen=True)
class ManifestStore:
    """Reads and writes the manifests of the table in ``folder``."""

    spark: SparkSession
    folder: str

    def at(self, version: int) -> Manifest:
        """Return the manifest at the given version."""
        if not version:
            return Manifest()
        payload = json.loads(read_text(self.spark, self._path(version)))
        parts = map(TablePart._make, payload["parts"])
        writes = map(WriteEntry._make, payload["writes"])
        return Manifest(tuple(parts), payload["seeded"], tuple(writes))

    def latest(self) -> Manifest:
        """Return the latest committed manifest."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version: not self._exists(version),
        )
        return self.at(first_missing - 1)

    def add(self, manifest: Manifest) -> None:
        """Commit ``manifest`` as the latest version."""
        write_text(self.spark, self._path(manifest.version), json.dumps(vars(manifest)))

    def _exists(self, version: int) -> bool:
        return exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:08d}.json"
