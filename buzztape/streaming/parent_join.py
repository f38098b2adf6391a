"""Join replies to their parents in a stream, regardless of arrival order.

Spark's stream-stream outer join needs a watermark, which drops late rows and delays unmatched ones.
Here the join state is a table of deliveries partitioned by day. Each batch reads only the
partitions that overlap its join window, and a pair is written by the batch with its later row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence

from buzztape.functions.times import day_of, timestamp_literal, time_bucket
from buzztape.operators.comments import is_valid, truncated_body
from buzztape.operators.joins import salted_join
from buzztape.sources.sinks import append_batch, create_empty_df, read_days, read_output
from buzztape.streaming.runner import StreamJob

# Join window: a parent matches if received at most this long before or after its reply.
PARENT_BEFORE = timedelta(hours=24)
PARENT_AFTER = timedelta(hours=1)

DELIVERY_SCHEMA = """
    arrival_seq bigint, received_at timestamp_ntz, comment_id string, parent_id string,
    comment_ups int, comment_body string, day date
"""
PAIR_SCHEMA = """
    arrival_seq bigint, parent_seq bigint, comment_id string, parent_id string, submission_ups int,
    submission_body string
"""


def pair_replies(job: StreamJob, deliveries: DataFrame) -> None:
    """Append each batch's valid deliveries and newly matched reply-parent pairs."""
    path = job.path("deliveries")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = _read_join_candidates(job, path, batch_df, batch_id)
        pairs = _join_replies_to_parents(batch_df, candidates_df.unionByName(batch_df))
        if not candidates_df.isEmpty():
            pairs = pairs.unionByName(_join_replies_to_parents(candidates_df, batch_df))
        append_batch(pairs, job.path("pairs"), batch_id)
        append_batch(batch_df, path, batch_id, divided_by="day")

    valid_df = deliveries.filter(is_valid()).select(
        "arrival_seq",
        "received_at",
        "comment_id",
        "parent_id",
        "comment_ups",
        truncated_body().alias("comment_body"),
        day_of("received_at").alias("day"),
    )
    job.run(valid_df, process_batch)


def read_pairs(job: StreamJob) -> DataFrame:
    """Return all pairs, plus one row with null parent fields for each unmatched delivery."""
    pairs = read_output(job.spark, job.path("pairs"), PAIR_SCHEMA)
    unmatched_df = (
        read_output(job.spark, job.path("deliveries"), DELIVERY_SCHEMA)
        .select("arrival_seq", "comment_id", "parent_id")
        .join(pairs.select("arrival_seq").distinct(), "arrival_seq", "left_anti")
    )
    return pairs.unionByName(unmatched_df, allowMissingColumns=True)


def _read_join_candidates(
    job: StreamJob, path: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read deliveries from earlier batches that may fall within this batch's join window."""
    max_gap = lit(max(PARENT_BEFORE, PARENT_AFTER))
    daily_bounds = batch_df.groupBy("day").agg(
        F.min("received_at") - max_gap, F.max("received_at") + max_gap
    )
    spans = [(start, end) for _, start, end in daily_bounds.collect()]
    if not spans:
        return create_empty_df(job.spark, DELIVERY_SCHEMA)
    days = {
        n for start, end in spans for n in range(start.toordinal(), end.toordinal() + 1)
    }
    stored_df = read_days(
        job.spark, path, DELIVERY_SCHEMA, map(date.fromordinal, days), batch_id
    )
    starts, ends = zip(*spans)
    return stored_df.filter(
        col("received_at").between(
            timestamp_literal(min(starts)), timestamp_literal(max(ends))
        )
    )


def _join_replies_to_parents(replies: DataFrame, parents: DataFrame) -> DataFrame:
    """Join on parent id and time bucket, so each reply checks only the two buckets in its window."""
    bucket_width = PARENT_BEFORE + PARENT_AFTER
    earliest = col("received_at") - lit(PARENT_BEFORE)
    latest = col("received_at") + lit(PARENT_AFTER)
    buckets = sequence(
        time_bucket(earliest, bucket_width), time_bucket(latest, bucket_width)
    )
    keyed_replies = replies.filter(isnotnull("parent_id")).select(
        "arrival_seq",
        "received_at",
        "comment_id",
        "parent_id",
        explode(buckets).alias("slot"),
    )
    keyed_parents = parents.filter(isnotnull("comment_id")).select(
        col("comment_id").alias("parent_id"),
        time_bucket(col("received_at"), bucket_width).alias("slot"),
        col("arrival_seq").alias("parent_seq"),
        col("received_at").alias("parent_received_at"),
        col("comment_ups").alias("submission_ups"),
        col("comment_body").alias("submission_body"),
    )
    joined_df = salted_join(
        keyed_replies, keyed_parents, ["parent_id", "slot"], "arrival_seq", "parent_seq"
    )
    in_window_df = joined_df.filter(col("parent_received_at").between(earliest, latest))
    return in_window_df.drop("slot", "received_at", "parent_received_at")
