"""A comment event log sharded by key, with an ordered, exactly-once consumer.

Shards map to directories rather than tasks. Records are assigned offsets and written by range, so a
hot key, such as a pinned thread with many replies, gets the same parallelism as any other rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from buzztape.operators.comments import EVENT_SCHEMA, encode_events
from buzztape.operators.rows import last_per_key, with_prefix_sums, with_quantile_ranges
from buzztape.sources.bucketed import open_bucketed
from buzztape.sources.notes import CommitLog
from buzztape.sources.sinks import (
    LOG_CODEC,
    append_batch,
    create_empty_df,
    read_batches,
    overwrite_partitions,
)
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, stage
from buzztape.streaming.archive import CommentFeed, to_valid_records, open_archive
from buzztape.streaming.runner import StreamJob

SHARDS = 8

RECORD_SCHEMA = f"{EVENT_SCHEMA}, shard int, shard_offset bigint"
RECEIVED_SCHEMA = f"{RECORD_SCHEMA}, key_position bigint, previous_seq bigint"
KEY_SCHEMA = "key string, records bigint, last_seq bigint"

# Maximum records consumed per shard in one step, processed in chunks of 2**SLAB_BITS offsets.
STEP_RECORDS = 100_000_000
SLAB_BITS = 16


@dataclass(frozen=True)
class EventLog:
    """A log of JSON records in `path`/shard=S/first_offset=N, one directory per shard and batch.

    Each batch commits the end offsets of all shards. Readers only see committed batches, which are
    never rewritten, so a record's shard and offset are stable once it is visible.
    """

    spark: SparkSession
    path: str

    @property
    def batches(self) -> CommitLog:
        """The commit log of end offsets after each batch."""
        return CommitLog(self.spark, f"{self.path}/_batches")

    def end_offsets(self) -> list[int]:
        """Return the record count of each shard, or an empty list before the first commit."""
        return self.batches.read(len(self.batches) - 1, [])

    def append(self, events: DataFrame, batch_id: int, shards: int) -> None:
        """Shard staged events by key and append them in `arrival_seq` order."""
        end_offsets = self.batches.read(batch_id - 1, [0] * shards)
        if len(end_offsets) != shards:
            raise ValueError(
                f"The log in {self.path} has {len(end_offsets)} shards, not {shards}."
            )
        sharded = events.withColumn("shard", shard_for_key(col("event_key"), shards))
        with_ranges = with_quantile_ranges(sharded, "arrival_seq")
        first_offset = get(lit(end_offsets), col("shard")).cast("long") + 1
        records = (
            with_prefix_sums(
                with_ranges, ["shard"], col("range"), ["arrival_seq"], earlier=lit(1)
            )
            .withColumn("first_offset", first_offset)
            .withColumn("shard_offset", first_offset + col("earlier"))
            .drop("range", "earlier")
            .sortWithinPartitions("shard", "first_offset", "shard_offset")
        )
        overwrite_partitions(
            records, self.path, ["shard", "first_offset"], "json", compression=LOG_CODEC
        )
        shard_counts = dict(sharded.groupBy("shard").count().collect())
        self.batches.write(
            batch_id,
            [end + shard_counts.get(shard, 0) for shard, end in enumerate(end_offsets)],
        )

    def read(self, from_offsets: Sequence[int], to_offsets: Sequence[int]) -> DataFrame:
        """Read each shard's records in (from_offsets, to_offsets], scanning only their directories."""
        paths = list(self._folders(from_offsets, to_offsets))
        empty_df = create_empty_df(self.spark, RECORD_SCHEMA)
        if not paths:
            return empty_df
        records = (
            self.spark.read.schema(RECORD_SCHEMA)
            .option("basePath", self.path)
            .json(paths)
        )
        low, high = (
            get(lit(list(offsets)), col("shard"))
            for offsets in (from_offsets, to_offsets)
        )
        offset = col("shard_offset")
        return records.filter((offset > low) & (offset <= high)).select(
            *empty_df.columns
        )

    def replay(self, key: str | None) -> DataFrame:
        """Return a key's records in offset order, reading only its shard."""
        end_offsets = self.end_offsets()
        target_key = lit(key).cast("string")
        target_shard = (
            self.spark.range(1)
            .select(shard_for_key(target_key, len(end_offsets)))
            .first()[0]
            if end_offsets
            else None
        )
        to_offsets = [
            end if shard == target_shard else 0 for shard, end in enumerate(end_offsets)
        ]
        records = self.read([0] * len(end_offsets), to_offsets)
        return records.filter(equal_null("event_key", target_key)).orderBy(
            "shard_offset"
        )

    def _folders(
        self, from_offsets: Sequence[int], to_offsets: Sequence[int]
    ) -> Iterator[str]:
        """Yield the directories covering the offset ranges, using binary search on the commit log."""
        batch_ids = range(len(self.batches))
        read_end_offsets = cache(self.batches.read)
        for shard, (low, high) in enumerate(zip(from_offsets, to_offsets, strict=True)):

            def get_end_offset(batch_id: int) -> int:
                return read_end_offsets(batch_id)[shard] if batch_id >= 0 else 0

            first = bisect_right(batch_ids, low, key=get_end_offset)
            last = bisect_left(batch_ids, high, key=get_end_offset)
            for batch_id in batch_ids[first : last + 1]:
                if get_end_offset(batch_id - 1) < min(get_end_offset(batch_id), high):
                    yield f"{self.path}/shard={shard}/first_offset={get_end_offset(batch_id - 1) + 1}"


@dataclass(frozen=True)
class Consumer:
    """An event log consumer that stores its offsets and tables under `path`."""

    log: EventLog
    path: str

    @property
    def offsets(self) -> CommitLog:
        """The commit log of consumed offsets per shard after each step."""
        return CommitLog(self.log.spark, f"{self.path}/offsets")

    def catch_up(self, step_records: int = STEP_RECORDS) -> None:
        """Consume from the committed offsets to the end of the log.

        A step is complete once its offsets are committed; a step interrupted earlier is replayed.
        """
        step = len(self.offsets)
        end_offsets = self.log.end_offsets()
        from_offsets = self.offsets.read(step - 1, [0] * len(end_offsets))
        with open_bucketed(
            self.log.spark, f"{self.path}/keys", KEY_SCHEMA, "key"
        ) as key_table:
            while any(
                offset < end
                for offset, end in zip(from_offsets, end_offsets, strict=True)
            ):
                to_offsets = [
                    min(end, offset + step_records)
                    for offset, end in zip(from_offsets, end_offsets)
                ]
                records = _assign_chunks(self.log.read(from_offsets, to_offsets))
                key_offsets = stage(
                    records.select("key", "slab", "shard_offset", "arrival_seq"),
                    HIGH_COMPRESSION_CODEC,
                )
                chunk_totals = stage(
                    _compute_chunk_totals(
                        key_offsets.rows, key_table.look_up(key_offsets.rows, step)
                    ),
                    HIGH_COMPRESSION_CODEC,
                )
                received = _add_key_sequence(records, chunk_totals.rows)
                append_batch(
                    received,
                    f"{self.path}/received",
                    step,
                    compression=HIGH_COMPRESSION_CODEC,
                )
                key_table.add(last_per_key(chunk_totals.rows, ["key"], "records"), step)
                self.offsets.write(step, to_offsets)
                key_offsets.discard()
                chunk_totals.discard()
                step, from_offsets = step + 1, to_offsets

    def received(self) -> DataFrame:
        """Return all consumed records, each with its `key_position` and its key's `previous_seq`."""
        path = f"{self.path}/received"
        return read_batches(self.log.spark, path, RECEIVED_SCHEMA, len(self.offsets))


def shard_for_key(key: Column, shards: int) -> Column:
    """Hash a key to a zero-based shard index. Null is treated as a regular key."""
    return pmod(xxhash64(key), lit(shards)).cast("int")


def publish_deliveries(
    job: StreamJob,
    feed: CommentFeed,
    log: EventLog,
    shards: int,
    after_batch: Callable[[], None],
) -> None:
    """Publish each valid delivery, keyed by parent ID and enriched with the parent known so far."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in log.batches:
            with job.scratch() as materialize:
                records = archive.attach(
                    materialize(to_valid_records(batch_df)), batch_id
                )
                log.append(
                    materialize(encode_events(records).drop("parent_seq")),
                    batch_id,
                    shards,
                )
        after_batch()

    with open_archive(job, feed) as archive:
        feed.run(job, process_batch)


def _assign_chunks(records: DataFrame) -> DataFrame:
    """Add a null-safe `key` (empty only for a null key) and `slab`, the chunk index in the shard."""
    key = coalesce(concat("event_key", lit(".")), lit(""))
    return records.withColumns(
        {"key": key, "slab": shiftright("shard_offset", SLAB_BITS)}
    )


def _compute_chunk_totals(records: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Compute each key's cumulative record count and last `arrival_seq` before and after each chunk."""
    chunk_stats = records.groupBy("key", "slab").agg(
        count("*").alias("records"),
        max_by("arrival_seq", "shard_offset").alias("last_seq"),
    )
    key_window = Window.partitionBy("key").orderBy(asc_nulls_first("slab"))
    running_cols = {
        "records_before": F.sum("records").over(key_window) - col("records"),
        "seq_before": lag("last_seq").over(key_window),
    }
    return (
        chunk_stats.unionByName(
            last_per_key(prior_totals, ["key"], "records"), allowMissingColumns=True
        )
        .withColumns(running_cols)
        .withColumn("records", col("records_before") + col("records"))
        .filter(isnotnull("slab"))
    )


def _add_key_sequence(records: DataFrame, chunk_totals: DataFrame) -> DataFrame:
    chunk_window = Window.partitionBy("key", "slab").orderBy("shard_offset")
    return records.join(chunk_totals.hint("merge"), ["key", "slab"]).select(
        *records.drop("key", "slab").columns,
        (col("records_before") + row_number().over(chunk_window)).alias("key_position"),
        coalesce(lag("arrival_seq").over(chunk_window), "seq_before").alias(
            "previous_seq"
        ),
    )
