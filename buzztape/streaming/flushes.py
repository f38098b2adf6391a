"""A collector that flushes mentions and action counts every N comments.

Spark triggers by time or files, not by row count. Each batch therefore numbers its comments along
with those buffered by the previous batch, appends all complete flushes, and buffers the remainder.
A batch's rows become visible to readers only once it is recorded in the commit log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from buzztape.functions.times import day_of
from buzztape.operators.comments import (
    PAYLOAD_COLUMNS,
    PAYLOAD_SCHEMA,
    is_valid,
    normalise_deliveries,
)
from buzztape.operators.mentions import ACTION_COUNTS, action_counts, comment_mentions
from buzztape.operators.rows import add_global_row_number
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.sinks import (
    append_batch,
    read_batch,
    read_batches,
    run_concurrently,
)
from buzztape.streaming.archive import CommentFeed, open_archive
from buzztape.streaming.runner import StreamJob

GROUP = ["flush_no", "publish_date", "ticker"]

BUFFER_SCHEMA = f"{SCHEMAS['forum_comments']}, flush_no bigint"
FLUSH_SCHEMA = "flush_no bigint, deliveries int, last_seq bigint"
MENTION_SCHEMA = f"flush_no bigint, {PAYLOAD_SCHEMA}, ticker string"
ACTION_SCHEMA = """
    flush_no bigint, publish_date date, ticker string, put_count bigint, call_count bigint,
    pump_count bigint, dump_count bigint
"""


def collect(
    job: StreamJob,
    feed: CommentFeed,
    dictionary: DataFrame,
    flush_size: int,
    extract_mentions: Callable[[DataFrame, DataFrame], DataFrame] = comment_mentions,
) -> None:
    """Append each flush to `mentions`, `actions` and `flushes` in the batch that completes it.

    Parents are looked up at flush time, and a written flush is immutable. Late comments go into the
    next open flush. `extract_mentions` takes the records and the dictionary and returns the mentions.
    """
    if flush_size < 1:
        raise ValueError("A flush must hold at least one comment.")
    flush_log = job.notes("flushed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in flush_log:
            return
        prev_flush_no = flush_log.read(batch_id - 1, 0)
        with job.scratch() as materialize:
            buffered = _read_buffer(job, batch_id - 1).drop("flush_no")
            pending = materialize(batch_df.filter(is_valid()).unionByName(buffered))
            numbered, row_count = add_global_row_number(pending, "arrival_seq", "place")
            flush_no = prev_flush_no + ceil(col("place") / flush_size)
            last_complete_flush = prev_flush_no + row_count // flush_size
            assigned = materialize(
                numbered.withColumn("flush_no", flush_no).drop("place")
            )
            remainder = assigned.filter(col("flush_no") > last_complete_flush)
            append_batch(remainder, job.path("buffer"), batch_id)
            if last_complete_flush > prev_flush_no:
                to_flush = assigned.filter(col("flush_no") <= last_complete_flush)
                records = archive.attach(normalise_deliveries(to_flush), batch_id)
                mentions = materialize(extract_mentions(records, dictionary))
                distinct_mentions = mentions.select(
                    "flush_no", *PAYLOAD_COLUMNS, "ticker"
                ).distinct()
                counts = action_counts(mentions, per=["flush_no"], count_first=False)
                run_concurrently(
                    job.spark,
                    lambda: append_batch(
                        distinct_mentions, job.path("mentions"), batch_id
                    ),
                    lambda: append_batch(counts, job.path("actions"), batch_id),
                    lambda: append_batch(
                        _compute_flush_sizes(to_flush), job.path("flushes"), batch_id
                    ),
                )
        flush_log.write(batch_id, last_complete_flush)

    with open_archive(job, feed) as archive:
        feed.run(job, process_batch)


def read_mentions(job: StreamJob) -> DataFrame:
    """Read the mention table, with one row per flush, distinct record and ticker."""
    return read_batches(
        job.spark, job.path("mentions"), MENTION_SCHEMA, len(job.notes("flushed"))
    )


def read_actions(job: StreamJob) -> DataFrame:
    """Read action counts per flush, day and ticker. A first mention only initializes the counter."""
    return read_batches(
        job.spark, job.path("actions"), ACTION_SCHEMA, len(job.notes("flushed"))
    )


def read_summary(job: StreamJob) -> DataFrame:
    """Summarize each flush's output per day and ticker.

    Flushes without tickers, and the one still buffered, each get one row with a null day and ticker.
    """
    num_batches = len(job.notes("flushed"))
    flushes = read_batches(job.spark, job.path("flushes"), FLUSH_SCHEMA, num_batches)
    ticker_counts = (
        read_mentions(job)
        .groupBy("flush_no", day_of("created_utc").alias("publish_date"), "ticker")
        .agg(count("*").alias("mention_rows"))
        .join(read_actions(job), GROUP, "left")
    )
    return (
        flushes.unionByName(_compute_flush_sizes(_read_buffer(job, num_batches - 1)))
        .join(ticker_counts, "flush_no", "left")
        .fillna(0, "mention_rows")
        .select(*GROUP, "deliveries", "last_seq", "mention_rows", *ACTION_COUNTS)
    )


def _read_buffer(job: StreamJob, batch_id: int) -> DataFrame:
    return read_batch(job.spark, job.path("buffer"), BUFFER_SCHEMA, batch_id)


def _compute_flush_sizes(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("flush_no").agg(
        count("*").cast("int").alias("deliveries"),
        F.max("arrival_seq").alias("last_seq"),
    )
