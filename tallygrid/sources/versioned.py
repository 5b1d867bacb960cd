"""Versioned result tables. Each write adds a numbered Parquet folder, which makes writes atomic and idempotent.

A version is committed once Spark writes the ``_SUCCESS`` marker to its folder. Readers ignore folders left by failed
writes, writing an existing version is a no-op, and nothing is overwritten or deleted.
Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tallygrid import filesystem
from tallygrid.plans.joins import filter_by_keys
from tallygrid.plans.ranges import sort_balanced
from tallygrid.plans.skipping import build_key_filter
from tallygrid.sources.bucketed import BucketLayout

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Folder kinds: a full snapshot, the delta of one version, or a compaction of all rows added since an earlier version.
_FULL = "full"
_PART = "part"
_SINCE = "since"


@dataclass(frozen=True)
class _Folder:
    """A folder that covers the versions from ``first`` to ``version``, inclusive."""

    path: str
    kind: str
    first: int
    version: int

    @classmethod
    def at(cls, path: str) -> "_Folder":
        version, kind, _ = path.rpartition("/v")[2].split("-")
        first_version = {_FULL: -1, _PART: version}.get(kind, kind.removeprefix(_SINCE))
        return cls(path, kind, int(first_version), int(version))


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None for a new table."""
        return next((folder.version for folder in self._live()), None)

    def next_version(self) -> int:
        """Return the version after the latest, or 0 for a new table."""
        return next((folder.version + 1 for folder in self._live()), 0)

    def _live(self, before: int | None = None) -> Iterator[_Folder]:
        """Yield the fewest committed folders that cover all versions, or those below ``before``, latest first."""
        folders = map(
            _Folder.at, filesystem.glob_paths(self.spark, self.root, "v*-*-*")
        )
        for folder in sorted(
            folders, key=lambda folder: (-folder.version, folder.first)
        ):
            if (before is None or folder.version < before) and filesystem.glob_paths(
                self.spark, folder.path, "_SUCCESS"
            ):
                before = folder.first
                yield folder

    def _has(self, version: int, kind: str) -> bool:
        return bool(
            filesystem.glob_paths(
                self.spark, self.root, f"v{version:012d}-{kind}-*/_SUCCESS"
            )
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if not self._has(version, kind):
            writer = (df if self.schema is None else df.to(self.schema)).write.options(
                **SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(self._new_folder(version, kind))

    def _new_folder(self, version: int, kind: str) -> str:
        return f"{self.root}/v{version:012d}-{kind}-{uuid.uuid4().hex}"

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is None and not folders:
            raise FileNotFoundError(f"no complete version in {self.root}")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*map(filesystem.escape_glob, folders))


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``. Readers see the old snapshot until the new one is committed."""
        self._write(df, self.next_version() if version is None else version, _FULL)

    def replace_in_buckets(self, df: DataFrame, layout: BucketLayout) -> None:
        """Like ``replace``, but bucket the files according to ``layout``."""
        layout.write(
            df, self._new_folder(self.next_version(), _FULL), SUCCESS_MARKER_OPTIONS
        )

    def current_folder(self) -> str | None:
        """Return the plain Parquet folder that holds the current snapshot, for readers outside this library."""
        return next((folder.path for folder in self._live()), None)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        folder = self.current_folder()
        return self._read([folder] if folder else [])


class AppendTable(_VersionedTable):
    """An append-only table in which each version adds rows.

    Compaction is tiered: every ``fan_in`` versions are merged into one folder, every ``fan_in`` of those into another,
    and so on. This keeps both the number of folders read and the number of rewrites per row logarithmic. Compacted
    folders are sorted by ``key``, if there is one, so that a filter on it skips most of their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str | None = None,
        fan_in: int = 8,
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.fan_in = fan_in

    def append(self, df: DataFrame, version: int) -> None:
        """Append the rows of ``df``, unless this version is already committed. Versions start at 1."""
        self._write(
            df.sortWithinPartitions(self.key) if self.key else df, version, _PART
        )
        span = 1
        while version and version % (span * self.fan_in) == 0:
            span *= self.fan_in
        first_version = version - span + 1
        if span > 1 and not self._has(version, f"{_SINCE}{first_version}"):
            rows = self._read(
                [
                    folder.path
                    for folder in self._live(version + 1)
                    if folder.first >= first_version
                ]
            )
            self._write(
                sort_balanced(rows, [self.key]) if self.key else rows,
                version,
                f"{_SINCE}{first_version}",
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows of all versions, or of those below ``before``."""
        return self._read([folder.path for folder in self._live(before)])


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key. Versions store only changed rows; readers take the latest per key.

    Once ``compact_after`` deltas have accumulated, they are compacted into a new full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, root, schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def initialize(self, df: DataFrame) -> None:
        """Write version 0, unless it already exists."""
        self._write(df.sortWithinPartitions(*self.keys), 0, _FULL)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace the rows of ``df``, which must have one row per key."""
        self._write(df, version, _PART)
        if len(self._live_folders(version + 1)[1]) >= self.compact_after:
            self._write(
                self.read(before=version + 1).sortWithinPartitions(*self.keys),
                version,
                _FULL,
            )

    def accumulate(
        self, deltas: DataFrame, version: int, merge_aggs: Sequence[Column]
    ) -> None:
        """Upsert every key in ``deltas``, combining its existing and new rows with the aggregates ``merge_aggs``.

        ``deltas`` is read several times, so it should be checkpointed. Existing rows are pruned on the first key column
        using Parquet statistics, so a table that grows over time should have time as its first key.
        """
        deltas = deltas.to(self.schema)
        if any(self._live(version)):
            existing = self.read(before=version).where(
                build_key_filter(deltas, self.keys[0])
            )
            deltas = filter_by_keys(
                existing, deltas, self.keys, "left_semi"
            ).unionByName(deltas)
        self.upsert(deltas.groupBy(*self.keys).agg(*merge_aggs), version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state just before version ``before``."""
        snapshot_paths, delta_paths = self._live_folders(before)
        if len(snapshot_paths) + len(delta_paths) <= 1:
            return self._read(snapshot_paths + delta_paths)
        updates = self._read(delta_paths)
        if len(delta_paths) > 1:
            # Folder names sort by version, so the greatest path holds the latest row.
            values = struct(
                *(name for name in self.schema.names if name not in self.keys)
            )
            updates = updates.withColumn("_path", col("_metadata.file_path")).groupBy(
                *self.keys
            )
            updates = updates.agg(max_by(values, "_path").alias("_row")).select(
                *self.keys, "_row.*"
            )
        if not snapshot_paths:
            return updates.to(self.schema)
        return filter_by_keys(
            self._read(snapshot_paths), self._read(delta_paths), self.keys, "left_anti"
        ).unionByName(updates)

    def _live_folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if there is one, and of the deltas written since."""
        folders = list(self._live(before))
        return tuple(
            [folder.path for folder in folders if folder.kind == kind]
            for kind in (_FULL, _PART)
        )
