"""Upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from buzztape.sources.folders import MARK_SUCCESS, list_committed_folders
from buzztape.sources.sinks import create_empty_df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the changed rows to `changes/version=N`, so its cost scales with batch
    size rather than table size. Readers select the latest row per key. Stored rows are never
    rewritten in place and a version is visible only once committed, so an interruption cannot
    lose data. After `compact_after` upserts, the current rows are compacted into
    `snapshots/version=N`. Readers skip older versions, which a retention policy may then expire.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 64

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, using only versions earlier than `before` if given."""
        snapshot = self._versions("snapshots", before)[-1:]
        changes = [
            n
            for n in self._versions("changes", before)
            if not snapshot or n > snapshot[0]
        ]
        df = self._scan("snapshots", snapshot).unionByName(
            self._scan("changes", changes)
        )
        columns = df.drop("version").columns
        if len(snapshot + changes) <= 1:
            return df.select(*columns)
        values = struct(*(name for name in columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "version").alias("values")
        )
        return latest_df.select(*self.keys, "values.*").select(*columns)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace rows, one per key. Replaying a committed version changes nothing."""
        committed_versions = self._versions("changes")
        if version in committed_versions:
            # A streaming query commits its state only when the batch is consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        self._write(changes_df, "changes", version)
        snapshot_version = max(self._versions("snapshots"), default=-1)
        if (
            sum(n > snapshot_version for n in committed_versions) + 1
            >= self.compact_after
        ):
            self._write(self.read(), "snapshots", version)

    def next_version(self) -> int:
        """Return the next version (0 for a new table), for writers without their own batch ids."""
        return (
            max(self._versions("changes") + self._versions("snapshots"), default=-1) + 1
        )

    def _write(self, df: DataFrame, subdir: str, version: int) -> None:
        """Write a version, overwriting any output left by an uncommitted attempt."""
        df.write.options(**MARK_SUCCESS).mode("overwrite").parquet(
            self._folder(subdir, version)
        )

    def _folder(self, subdir: str, version: int) -> str:
        return f"{self.path}/{subdir}/version={version}"

    def _versions(self, subdir: str, before: int | None = None) -> list[int]:
        names = list_committed_folders(self.spark, f"{self.path}/{subdir}")
        versions = (int(name.removeprefix("version=")) for name in names)
        return sorted(n for n in versions if before is None or n < before)

    def _scan(self, subdir: str, versions: list[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        return reader.parquet(*(self._folder(subdir, version) for version in versions))
