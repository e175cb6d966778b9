"""Versioned Parquet tables with atomic commits.

An in-place overwrite deletes the old table before the new one exists, so a job that fails midway
loses both. Instead, each write goes to a new segment folder and is then published by a small commit
file. Readers resolve the latest commit and see either the old version or the new one, never a mix::

    <root>/<table>/v2-<unique>/part-*.parquet
    <root>/<table>/_commits/0000000002.json
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.sources.files import Location, ManagedFolder
from wardlens.sources.scratch import create_scratch_folder

# Number of similarly aged segments compacted into one, so n appends leave O(log n) segments.
MERGE_FACTOR = 8

# Default compression codec for saved tables. The session setting overrides it.
CODEC = "zstd"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_COMMITS = "_commits"


def _num_segments_to_compact(version: int) -> int:
    """Return how many existing segments to compact. Merges cascade like carries in base ``MERGE_FACTOR``."""
    return (
        0
        if version % MERGE_FACTOR
        else MERGE_FACTOR - 1 + _num_segments_to_compact(version // MERGE_FACTOR)
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def quarantine_table_name(source: str) -> str:
    """Return the name of the table that holds a source's rejected rows."""
    return f"quarantine/{source}"


@dataclass(frozen=True)
class Commit:
    """A committed table version. ``stamp`` identifies its inputs so that jobs can resume."""

    version: int
    folders: list[str]
    schema: dict
    stamp: str
    origin: str = ""


class TableStore:
    """A folder of versioned tables, each supporting a single writer at a time.

    Without ``root``, tables go to scratch storage and are deleted when the application exits. With ``origin``,
    only versions saved under that origin are visible, so tables from other origins are overwritten.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, origin: str = ""
    ) -> None:
        self.spark, self.origin = spark, origin
        self.root = Location(spark, root) if root else create_scratch_folder(spark)
        self._own_folders: dict[str, list[ManagedFolder]] = defaultdict(list)
        self._seen_versions: dict[str, int] = {}

    def commit(self, table: str, version: int | None = None) -> Commit | None:
        """Return the commit for ``version`` (latest by default), or ``None`` if no commit is visible."""
        commit = self._commit_of_any_origin(table, version)
        return commit if commit and self.origin in ("", commit.origin) else None

    def stamp(self, table: str) -> str | None:
        """Return the stamp of the latest version, or ``None`` if no commit is visible."""
        commit = self.commit(table)
        return commit.stamp if commit else None

    def paths(self, table: str, version: int | None = None) -> list[str]:
        """Return the Parquet folders for ``version`` (latest by default), for use by external readers."""
        commit = self.commit(table, version)
        return self._paths(table, commit) if commit else []

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table at ``version`` (latest by default)."""
        commit = self.commit(table, version)
        if commit is None:
            raise FileNotFoundError(f"No finished table {table} in {self.root.path}")
        return self._rows(table, commit)

    def save(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        stamp: str = "",
    ) -> DataFrame:
        """Atomically overwrite a table and return the saved version."""
        return self._publish(table, rows, [], partition_by, stamp)

    def append(
        self,
        table: str,
        rows: DataFrame,
        *,
        stamp: str = "",
        tidy: Callable[[DataFrame], DataFrame] = _identity,
        arrange: Callable[[DataFrame], DataFrame] = _identity,
    ) -> DataFrame:
        """Append a segment, laid out by ``arrange``, to an unpartitioned table and return the full table.

        To limit the segment count, the most recent segments are periodically compacted into the new one,
        with ``tidy`` applied to the merged rows.
        """
        previous_commit = self.commit(table)
        retained_folders = previous_commit.folders if previous_commit else []
        num_to_compact = (
            _num_segments_to_compact(previous_commit.version + 1)
            if previous_commit
            else 0
        )
        if num_to_compact:
            # Readers of the segments replaced by the previous compaction have had a full cycle to finish.
            self.release_superseded(table)
            recent_df = self._rows(
                table,
                replace(previous_commit, folders=retained_folders[-num_to_compact:]),
            ).select(rows.columns)
            rows = tidy(recent_df.unionByName(rows))
            retained_folders = retained_folders[:-num_to_compact]
        return self._publish(table, arrange(rows), retained_folders, (), stamp)

    def superseded(self, table: str) -> list[str]:
        """List folders left by replaced versions and uncommitted writes. Safe to delete while no job is running."""
        commit = self._commit_of_any_origin(table)
        in_use = {_COMMITS, *(commit.folders if commit else ())}
        folder = self.root / table
        return [(folder / name).path for name in folder.names() if name not in in_use]

    def release_superseded(self, table: str) -> None:
        """Delete the superseded folders written by this instance. Folders from earlier runs are retained."""
        superseded_paths = set(self.superseded(table))
        for folder in [
            owned
            for owned in self._own_folders[table]
            if owned.path in superseded_paths
        ]:
            folder.remove()
            self._own_folders[table].remove(folder)

    def _commit_of_any_origin(
        self, table: str, version: int | None = None
    ) -> Commit | None:
        version = version or self._latest_version(table)
        return (
            Commit(**json.loads(self._commit_file(table, version).read_text()))
            if version
            else None
        )

    def _latest_version(self, table: str) -> int:
        """Return the latest version. The commit log is listed once; later calls only probe for newer commits."""
        version = self._seen_versions.get(table)
        if version is None:
            names = (self.root / table / _COMMITS).names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while self._commit_file(table, version + 1).exists():
            version += 1
        self._seen_versions[table] = version
        return version

    def _commit_file(self, table: str, version: int) -> Location:
        return self.root / table / _COMMITS / f"{version:010d}.json"

    def _paths(self, table: str, commit: Commit) -> list[str]:
        return [(self.root / table / folder).path for folder in commit.folders]

    def _rows(self, table: str, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*self._paths(table, commit))
            .select(schema.names)
        )

    def _publish(
        self,
        table: str,
        rows: DataFrame,
        retained_folders: list[str],
        partition_by: Sequence[str],
        stamp: str,
    ) -> DataFrame:
        version = self._latest_version(table) + 1
        folder = ManagedFolder(self.root / table, f"v{version}")
        self._own_folders[table].append(folder)
        codec = self.spark.conf.get(CODEC_SETTING, None) or CODEC
        rows.write.parquet(
            folder.path, partitionBy=list(partition_by) or None, compression=codec
        )
        commit = Commit(
            version,
            [*retained_folders, folder.name],
            rows.schema.jsonValue(),
            stamp,
            self.origin,
        )
        self._commit_file(table, version).publish_text(json.dumps(asdict(commit)))
        return self._rows(table, commit)
