"""Streaming summary table stored as one small snapshot per day and batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buzztape.sources.folders import list_folder
from buzztape.sources.sinks import (
    BATCH_COLUMN,
    append_batch,
    create_empty_df,
    partition_path,
)


@dataclass(frozen=True)
class DayTable:
    """A table partitioned by `day`, with a bounded row count per day (e.g. a few per ticker).

    Each batch writes a new snapshot of every affected day to `day=D/batch_id=N`, without reading
    or listing other days. Readers use the latest snapshot of each day. A replayed batch starts from
    the preceding snapshots, so a retention policy may expire all but the last two for each day.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshots of `days` (default: all), optionally before a given batch."""
        if days is None:
            names = (
                name
                for name in list_folder(self.spark, self.path)
                if name.startswith("day=")
            )
            folders = [f"{self.path}/{name}" for name in names]
        else:
            folders = [partition_path(self.path, "day", day) for day in days]
        snapshots = [
            snapshot for folder in folders if (snapshot := self._newest(folder, before))
        ]
        if not snapshots:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*snapshots).select(*StructType.fromDDL(self.schema).names)

    def merge(
        self, df: DataFrame, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Update each day in `df` by applying `merge_fn` to the union of new and stored rows."""
        days = [row.day for row in df.select("day").distinct().collect()]
        merged_df = merge_fn(
            df.unionByName(self.read(days, batch_id).select(*df.columns))
        )
        append_batch(merged_df, self.path, batch_id, divided_by="day")

    def _newest(self, folder: str, before: int | None) -> str | None:
        partition_specs = (
            name.partition("=") for name in list_folder(self.spark, folder)
        )
        batch_ids = (
            int(value) for column, _, value in partition_specs if column == BATCH_COLUMN
        )
        latest_id = max(
            (n for n in batch_ids if before is None or n < before), default=None
        )
        return (
            None
            if latest_id is None
            else partition_path(folder, BATCH_COLUMN, latest_id)
        )
