"""Ingest comment deliveries and write mentions, action counts and a keyed event log.

Writes are idempotent: every output uses per-batch directories, so a replayed batch overwrites its
earlier attempt. When a parent arrives after its reply, the reply is re-emitted with the parent
attached. Its original counts are then subtracted, and this module's readers drop the retracted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from buzztape.functions.times import day_of
from buzztape.operators.comments import (
    EVENT_SCHEMA,
    PAYLOAD_COLUMNS,
    PAYLOAD_SCHEMA,
    encode_events,
)
from buzztape.operators.joins import deduplicate_wide_rows
from buzztape.operators.mentions import ACTION_COUNTS, action_sums, comment_mentions
from buzztape.sources.sinks import (
    LOG_CODEC,
    append_batch,
    append_to_days,
    read_output,
    run_concurrently,
)
from buzztape.streaming.archive import CommentFeed
from buzztape.streaming.parents import (
    VERSION_COLUMNS,
    RecordChanges,
    drop_retracted,
    run_with_parents,
)
from buzztape.streaming.runner import StreamJob

MENTION_SCHEMA = f"{PAYLOAD_SCHEMA}, ticker string, parent_id string, parent_seq bigint"
ACTION_SCHEMA = """
    publish_date date, ticker string, occurrences bigint, put_count bigint, call_count bigint,
    pump_count bigint, dump_count bigint
"""


def collect_all(job: StreamJob, feed: CommentFeed, dictionary: DataFrame) -> None:
    """Write mentions, action counts and events, joining and tokenizing each batch only once."""

    def write_mentions_and_actions(changes: RecordChanges, batch_id: int) -> None:
        with job.detached(comment_mentions(changes.issued, dictionary)) as mentions:
            run_concurrently(
                job.spark,
                lambda: _append_actions(
                    job, _with_retractions(mentions, changes, dictionary), batch_id
                ),
                lambda: _append_mentions(job, mentions, batch_id),
            )

    def process_batch(changes: RecordChanges, batch_id: int) -> None:
        run_concurrently(
            job.spark,
            lambda: _append_events(job, changes.issued, batch_id),
            lambda: write_mentions_and_actions(changes, batch_id),
        )

    run_with_parents(job, feed, process_batch)


def collect_actions(job: StreamJob, feed: CommentFeed, dictionary: DataFrame) -> None:
    """Write the action counts only."""

    def process_batch(changes: RecordChanges, batch_id: int) -> None:
        mentions = comment_mentions(changes.issued, dictionary)
        _append_actions(job, _with_retractions(mentions, changes, dictionary), batch_id)

    run_with_parents(job, feed, process_batch, fields=("body",))


def collect_events(job: StreamJob, feed: CommentFeed) -> None:
    """Write the event log only."""
    run_with_parents(
        job,
        feed,
        lambda changes, batch_id: _append_events(job, changes.issued, batch_id),
    )


def read_mentions(job: StreamJob) -> DataFrame:
    """Read one mention row per distinct record and ticker, excluding retracted rows."""
    mentions = read_output(job.spark, job.path("mentions"), MENTION_SCHEMA)
    return deduplicate_wide_rows(drop_retracted(job, mentions).drop(*VERSION_COLUMNS))


def read_action_totals(job: StreamJob) -> DataFrame:
    """Return the action counts per day and ticker, summed across all batches."""
    batch_counts = read_output(job.spark, job.path("actions"), ACTION_SCHEMA)
    sum_exprs = (F.sum(name).alias(name) for name in ("occurrences", *ACTION_COUNTS))
    totals = batch_counts.groupBy("publish_date", "ticker").agg(*sum_exprs)
    return totals.filter(col("occurrences") > 0).drop("occurrences")


def read_events(job: StreamJob) -> DataFrame:
    """Read the latest keyed JSON record for each valid delivery from the event log."""
    events = read_output(
        job.spark, job.path("events"), f"{EVENT_SCHEMA}, parent_seq bigint", "json"
    )
    return drop_retracted(job, events.withColumn("parent_id", col("event_key"))).drop(
        *VERSION_COLUMNS
    )


def _with_retractions(
    mentions: DataFrame, changes: RecordChanges, dictionary: DataFrame
) -> DataFrame:
    """Union the batch's mentions with those of its retracted records, whose counts are negated."""
    if changes.withdrew is None:
        return mentions
    retracted = comment_mentions(changes.withdrew, dictionary)
    return mentions.unionByName(
        retracted.withColumn("occurrences", -col("occurrences"))
    )


def _append_events(job: StreamJob, records: DataFrame, batch_id: int) -> None:
    events = encode_events(records)
    append_batch(
        events, job.path("events"), batch_id, file_format="json", compression=LOG_CODEC
    )


def _append_actions(job: StreamJob, mentions: DataFrame, batch_id: int) -> None:
    counts = (
        mentions.filter(isnotnull("created_utc"))
        .groupBy(day_of("created_utc").alias("publish_date"), "ticker")
        .agg(F.sum("occurrences").alias("occurrences"), *action_sums())
    )
    append_batch(counts, job.path("actions"), batch_id)


def _append_mentions(job: StreamJob, mentions: DataFrame, batch_id: int) -> None:
    day = day_of("created_utc").alias("day")
    with_day = mentions.select(*PAYLOAD_COLUMNS, "ticker", *VERSION_COLUMNS, day)
    # A single range shuffle co-locates duplicates, keeps small days together and splits large ones.
    partitioned = with_day.repartitionByRange("day", "full_name", "ticker")
    append_to_days(partitioned.distinct(), job.path("mentions"), batch_id)
