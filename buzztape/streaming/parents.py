"""Enrich a comment stream with parent fields, and correct replies whose parent arrives late.

Parents are looked up in the archive. Enriched records are stored in a table partitioned by day, and
a bucketed index maps each parent id to the partitions holding its replies. When a parent arrives
after its replies, or an earlier delivery of it appears, the replies are read back and re-emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, isnull, struct

from buzztape.functions.times import day_of
from buzztape.operators.comments import PARENT_FIELDS
from buzztape.operators.joins import dimension_join
from buzztape.sources.bucketed import BucketedTable, open_bucketed
from buzztape.sources.sinks import (
    append_batch,
    append_to_days,
    read_batch_for_days,
    read_days,
    read_output,
    run_concurrently,
)
from buzztape.streaming.archive import CommentFeed, to_valid_records, open_archive
from buzztape.streaming.runner import StreamJob, collect_distinct_days

# Records that share these columns were built from the same delivery of the same parent.
VERSION_COLUMNS = ("parent_id", "parent_seq")
VERSION_SCHEMA = "parent_id string, parent_seq bigint"
ANSWERED_SCHEMA = f"{VERSION_SCHEMA}, day date, first_reply bigint"

# Delivery columns that are excluded from the stored record.
FEED_ONLY_COLUMNS = ("received_at", "link_id", "created_epoch")


@dataclass(frozen=True)
class RecordChanges:
    """The records a batch emitted (`issued`) and the earlier ones it retracted (`withdrew`)."""

    issued: DataFrame
    withdrew: DataFrame | None = None


def run_with_parents(
    job: StreamJob,
    feed: CommentFeed,
    handle_changes: Callable[[RecordChanges, int], None],
    fields: tuple[str, ...] = PARENT_FIELDS,
) -> None:
    """Call `handle_changes` with each batch's valid records, enriched with their parent's `fields`.

    Outputs should keep VERSION_COLUMNS so that `drop_retracted` can filter out retracted records.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job.scratch() as materialize:
            valid_df = (
                to_valid_records(batch_df)
                .drop(*FEED_ONLY_COLUMNS)
                .withColumn("day", day_of("created_utc"))
            )
            # Only the keys are read repeatedly. Text goes from the source files straight to the join.
            keys = materialize(valid_df.select("parent_id", "day"))
            emitted_df, retracted_df = archive.attach(valid_df, batch_id, keys), None
            days, schema = collect_distinct_days(keys), emitted_df.schema.toDDL()
            if batch_id and archive.loads_for(batch_id) > archive.loads_for(
                batch_id - 1
            ):
                late_parents = materialize(
                    _find_late_parents(archive.new_in(batch_id), reply_index, batch_id)
                )
                retracted_df = _read_stale_replies(job, late_parents, schema, batch_id)
            if retracted_df is not None:
                retracted_df = materialize(retracted_df)
                versions = retracted_df.select(*VERSION_COLUMNS, "day").distinct()
                append_batch(
                    versions, job.path("superseded"), batch_id, divided_by="day"
                )
                emitted_df = emitted_df.unionByName(
                    archive.attach(retracted_df[valid_df.columns], batch_id)
                )
                days += collect_distinct_days(retracted_df)
            append_to_days(emitted_df, job.path("replies"), batch_id)
            emitted_df = read_batch_for_days(
                job.spark, job.path("replies"), schema, days, batch_id
            )
            replies = emitted_df.dropna(subset="parent_id")
            index_df = replies.groupBy(*VERSION_COLUMNS, "day").agg(
                F.min("arrival_seq").alias("first_reply")
            )
            run_concurrently(
                job.spark,
                lambda: reply_index.add(index_df, batch_id),
                lambda: handle_changes(
                    RecordChanges(emitted_df, retracted_df), batch_id
                ),
            )

    with (
        open_archive(job, feed, fields) as archive,
        open_bucketed(
            job.spark, job.path("answered"), ANSWERED_SCHEMA, "parent_id"
        ) as reply_index,
    ):
        feed.run(job, process_batch)


def drop_retracted(job: StreamJob, df: DataFrame) -> DataFrame:
    """Drop stored rows that any batch has retracted."""
    return _exclude_superseded(
        df, read_output(job.spark, job.path("superseded"), VERSION_SCHEMA)
    )


def drop_retracted_for_days(
    job: StreamJob, df: DataFrame, days: Sequence[date | None], before_batch: int
) -> DataFrame:
    """Drop rows retracted by earlier batches. All rows must come from the `days` partitions."""
    path = job.path("superseded")
    return _exclude_superseded(
        df, read_days(job.spark, path, VERSION_SCHEMA, days, before_batch)
    )


def _exclude_superseded(df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    # Join on a struct for null-safe equality, as parent_seq is null for an unmatched reply.
    version = struct(*VERSION_COLUMNS).alias("version")
    versions = superseded_df.select(version)
    current_df = dimension_join(
        df.select("*", version), versions, ["version"], "left_anti"
    )
    return current_df.drop("version")


def _find_late_parents(
    new_parents: DataFrame, reply_index: BucketedTable, batch_id: int
) -> DataFrame:
    """Return `days` and `first_reply` for each indexed parent whose earliest delivery is new."""
    earliest_seqs = new_parents.groupBy("parent_id").agg(
        F.min("parent_seq").alias("new_seq")
    )
    return (
        reply_index.look_up(new_parents, batch_id)
        .groupBy("parent_id")
        .agg(
            F.min("parent_seq").alias("parent_seq"),
            F.min("first_reply").alias("first_reply"),
            collect_set(struct("day")).alias("days"),
        )
        .join(earliest_seqs, "parent_id")
        .filter(isnull("parent_seq") | (col("new_seq") < col("parent_seq")))
    )


def _read_stale_replies(
    job: StreamJob, late_parents: DataFrame, schema: str, batch_id: int
) -> DataFrame | None:
    """Read the stored replies to late parents, pruning by day and by their earliest arrival_seq."""
    days = collect_distinct_days(late_parents.select(inline("days")))
    if not days:
        return None
    (min_seq,) = late_parents.agg(F.min("first_reply")).first()
    stored_df = read_days(job.spark, job.path("replies"), schema, days, batch_id)
    candidates_df = stored_df.filter(col("arrival_seq") >= min_seq)
    replies = dimension_join(
        candidates_df, late_parents.select("parent_id"), ["parent_id"], "left_semi"
    )
    return drop_retracted_for_days(job, replies, days, batch_id)
