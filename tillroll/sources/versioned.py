"""Versioned Parquet tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    ManagedFolder,
    join_path,
    exists,
    list_completed_subfolders,
)
from tillroll.sources.schemas import Schema, to_ddl
from tillroll.sources.scratch import create_local_dataframe

SNAPSHOT = "snapshot"
CHANGES = "changes"
MERGED = "since"


class _Version(NamedTuple):
    number: int
    kind: str
    path: str

    @property
    def first(self) -> int:
        """The earliest version number this version supersedes, or its own number if it supersedes none."""
        if self.kind.startswith(MERGED):
            return int(self.kind.removeprefix(MERGED))
        return -1 if self.kind == SNAPSHOT else self.number


class VersionedTable:
    """A table stored as one subfolder per version, each holding a full snapshot or only the changed rows.

    A version becomes visible only after its write completes, so readers never see partial data. Rewriting a committed
    version is a no-op. An upsert writes only its own rows; every ``compact_after`` upserts are compacted into a
    snapshot. Without a ``key``, rows are appended and runs of ``compact_after`` similarly sized versions are merged,
    so each row is rewritten O(log n) times. Files are sorted by the ``sorted_by`` columns to enable data skipping.
    Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        key: Sequence[str] = (),
        compact_after: int = 12,
        sorted_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._compact_after = compact_after
        self._sorted_by = list(sorted_by)
        self._written: dict[str, ManagedFolder] = {}

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if the table has never been written."""
        return max((version.number for version in self._versions()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state immediately prior to version ``before``."""
        versions = _get_active_versions(self._versions(), before)
        deltas = [version for version in versions if version.kind == CHANGES]
        if not self._key or len(versions) < 2:
            return self._scan(versions)
        delta_dfs = (
            self._scan([version]).withColumn("_version", F.lit(version.number))
            for version in deltas
        )
        newest_first = Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        ranked_df = reduce(DataFrame.union, delta_dfs).withColumn(
            "_age", F.row_number().over(newest_first)
        )
        latest_df = ranked_df.filter("_age = 1").select(*self._schema)
        if versions[0].kind == CHANGES:
            return latest_df
        return latest_df.unionByName(
            self._scan(versions[:1]).join(self._scan(deltas), self._key, "left_anti")
        )

    def read_version(self, version_number: int) -> DataFrame:
        """Read only the rows written in ``version_number``, which must be the latest version."""
        return self._scan(
            [
                version
                for version in _get_active_versions(self._versions())
                if version.number == version_number
            ]
        )

    def replace(self, df: DataFrame, version_number: int) -> None:
        """Replace the table contents with a snapshot of ``df``."""
        self._add_version(df, version_number, SNAPSHOT)

    def upsert(self, df: DataFrame, version_number: int) -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same key."""
        recent = _get_active_versions(self._versions(), before=version_number)[
            -self._compact_after :
        ]
        compaction_due = len(recent) == self._compact_after
        if compaction_due and self._key:
            unchanged_df = self.read(before=version_number).join(
                df, self._key, "left_anti"
            )
            self.replace(
                df.select(*self._schema).unionByName(unchanged_df), version_number
            )
            return
        if (
            compaction_due
            and recent[0].number - recent[0].first
            < recent[-1].number - recent[0].number
        ):
            merged_df = self._scan(recent)
            merged_df = (
                merged_df.repartitionByRange(*self._sorted_by)
                if self._sorted_by
                else merged_df
            )
            self._write(merged_df, recent[-1].number, f"{MERGED}{recent[0].first}")
        self._add_version(df, version_number, CHANGES)

    def outdated_folders(self) -> list[str]:
        """Return the version folders no longer needed by in-flight readers or a retry of the last write.

        Folders written by this instance are removed automatically. Cleanup of earlier runs is left to the table owner.
        """
        versions = self._versions()
        latest_number = max((version.number for version in versions), default=0)
        # The last write may have started with a compaction, which in-flight readers have not seen either.
        older_versions = [
            v for v in versions if v.number + v.kind.startswith(MERGED) < latest_number
        ]
        retained_versions = _get_active_versions(older_versions)
        return [
            version.path
            for version in older_versions
            if version not in retained_versions
        ]

    def _add_version(self, df: DataFrame, version_number: int, kind: str) -> None:
        if any(version.number == version_number for version in self._versions()):
            # A replayed micro-batch must still be fully evaluated, or its state would not be committed.
            df.write.mode("overwrite").format("noop").save()
            return
        self._write(df, version_number, kind)
        for path in self._written.keys() & self.outdated_folders():
            self._written.pop(path).remove()

    def _write(self, df: DataFrame, version_number: int, kind: str) -> None:
        path = join_path(self._folder, f"{version_number:012d}-{kind}")
        df = df.select(*self._schema)
        if not exists(self._spark, path):
            self._written[path] = ManagedFolder(self._spark, path)
        df = df.sortWithinPartitions(*self._sorted_by) if self._sorted_by else df
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(path)

    def _versions(self) -> list[_Version]:
        """List committed versions, sorted so that each follows the versions it supersedes."""
        entries = (
            (name, *name.split("-", 1))
            for name in list_completed_subfolders(self._spark, self._folder)
        )
        versions = (
            _Version(int(number), kind, join_path(self._folder, name))
            for name, number, kind in entries
        )
        return sorted(versions, key=lambda version: (version.number, -version.first))

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        if not versions:
            return create_local_dataframe(self._spark, [], to_ddl(self._schema))
        return self._spark.read.schema(to_ddl(self._schema)).parquet(
            *(version.path for version in versions)
        )


def _get_active_versions(
    versions: Sequence[_Version], before: int | None = None
) -> list[_Version]:
    """Return the versions that make up the table, either now or immediately prior to version ``before``."""
    active = []
    for version in versions:
        if before is None or version.number < before:
            active = [
                *(previous for previous in active if previous.number < version.first),
                version,
            ]
    return active
