"""Persistent archive that the comment streams use to look up parent comments by id.

A separate loader stream keeps it up to date. Before each batch of the main stream, the loader
ingests all available data in bounded loads, so a backlog is processed with all its parents
available. Each record is copied once, and both streams are stateless.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from buzztape.operators.comments import (
    PARENT_FIELDS,
    parent_columns,
    is_valid,
    normalise_deliveries,
)
from buzztape.operators.joins import prepare_salted_join
from buzztape.operators.rows import first_per_key
from buzztape.sources.bucketed import BucketedTable, open_bucketed
from buzztape.streaming.runner import BatchHandler, StreamJob, max_batch_bytes


@dataclass(frozen=True)
class CommentFeed:
    """The comment records to process and the stream of their candidate `parents`.

    `runs` yields the input stream once per query run. `landed_bytes` is the size of the files
    initially available to `parents`.
    """

    runs: Iterable[DataFrame]
    parents: DataFrame
    landed_bytes: int = 0

    def run(self, job: StreamJob, handle_batch: BatchHandler) -> None:
        """Process each input stream with `handle_batch`."""
        for stream_df in self.runs:
            job.run(stream_df, handle_batch)


@dataclass(frozen=True)
class ParentArchive:
    """Lookup table of each valid record's parent fields, keyed by its comment id as `parent_id`."""

    job: StreamJob
    offers: DataFrame
    table: BucketedTable

    def loads_for(self, batch_id: int) -> int:
        """Ingest available data and return how many loads a batch sees, stable across replays."""
        batch_log = self.job.notes("archive_seen")
        load_log = self.job.notes("archive_loads")

        def append_load(df: DataFrame, load_id: int) -> None:
            if load_id not in load_log:
                # The stream has its own session. With one partition per bucket, a single shuffle
                # covers both deduplication and bucketing.
                df.sparkSession.conf.set(
                    "spark.sql.shuffle.partitions", self.table.buckets
                )
                self.table.add(_deduplicate_parents(df), load_id)
                load_log.write(load_id, True)

        if batch_id not in batch_log:
            checkpoint_dir = f"{self.job.restart_dir}/archive"
            loader = replace(
                self.job, restart_dir=checkpoint_dir, interval=None, restarts=0
            )
            loader.run(self.offers, append_load)
            batch_log.write(batch_id, len(load_log))
        return batch_log.read(batch_id)

    def attach(
        self, replies_df: DataFrame, batch_id: int, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Left join each reply in a batch to the earliest record of its parent.

        Either `replies_df` must be staged, or `keys_df` must be and hold each reply's parent_id.
        """
        keys_df = replies_df if keys_df is None else keys_df
        parents_df = _deduplicate_parents(
            self.table.look_up(keys_df, self.loads_for(batch_id))
        )
        salted_join = prepare_salted_join(
            replies_df, ["parent_id"], "arrival_seq", "left", keys_df
        )
        return salted_join(parents_df.hint("merge"))

    def new_in(self, batch_id: int) -> DataFrame:
        """Return the parents visible to this batch but not to the previous one."""
        return self.table.read(
            self.loads_for(batch_id), since=self.loads_for(batch_id - 1)
        )


@contextmanager
def open_archive(
    job: StreamJob, feed: CommentFeed, fields: tuple[str, ...] = PARENT_FIELDS
) -> Iterator[ParentArchive]:
    """Open the job's archive, which stores the given `fields` of the feed's parents."""
    parents_df = to_valid_records(feed.parents.dropna(subset="comment_id")).select(
        col("comment_id").alias("parent_id"), *parent_columns(fields)
    )
    schema = parents_df.schema.toDDL()
    load_bytes = min(feed.landed_bytes, max_batch_bytes(job.spark))
    with open_bucketed(
        job.spark, job.path("archive"), schema, "parent_id", load_bytes
    ) as table:
        yield ParentArchive(job, parents_df, table)


def to_valid_records(raw_df: DataFrame) -> DataFrame:
    """Normalise raw comment records to the storage schema and drop invalid ones."""
    return normalise_deliveries(raw_df).filter(is_valid())


def _deduplicate_parents(parents_df: DataFrame) -> DataFrame:
    return first_per_key(parents_df, ["parent_id"], "parent_seq")
