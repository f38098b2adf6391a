"""Streaming jobs. Each processes the available input, then returns its persisted output.

Rerunning a job with the same locations resumes it from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from buzztape.functions.times import EPOCH, timestamp_literal, seconds_between
from buzztape.models.nouns import noun_mentions
from buzztape.operators.alerts import ALERT_THRESHOLD
from buzztape.operators.comments import decode_events
from buzztape.operators.joins import estimated_bytes
from buzztape.operators.mentions import FLUSH_SIZE, build_ticker_dictionary
from buzztape.plans.common import (
    read_comment_bodies,
    read_dictionary,
    load_or_train_tagger,
)
from buzztape.sources.folders import exists
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.tables import read_table, table_path
from buzztape.sources.workspace import job_folder
from buzztape.streaming import (
    bursts,
    comment_state,
    daily_close,
    event_log,
    evidence,
    flushes,
    ingest,
    mention_counts,
    order_board,
    outbox,
    parent_join,
    velocity,
)
from buzztape.streaming.archive import CommentFeed
from buzztape.streaming.replay import replay_in_order
from buzztape.streaming.runner import StreamJob, read_landing_stream

COLLECTOR_RESTARTS = 6


@dataclass(frozen=True)
class StreamOptions:
    """Input, output, trigger and retry options for a streaming job.

    landing_dir: the directory of incoming Parquet files; defaults to the input table.
    output_dir: the directory of the job's tables; defaults to a new one in the shared directory.
    restart_dir: the checkpoint location for offsets and state; defaults to `output_dir`/restart.
    interval: the trigger interval, such as '5 minutes'; if set, the job keeps running.
    files_per_batch: the maximum files per micro-batch; by default batches are limited by size.
    restarts: the maximum retries of a failed batch; defaults to 0, except in the collector.
    """

    landing_dir: str | None = None
    output_dir: str | None = None
    restart_dir: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None
    restarts: int | None = None


DEFAULTS = StreamOptions()


def comment_stream_ingest(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Run the comment collector: append mentions, action counts and an event log."""
    job, feed = _open_comment_feed(spark, data_dir, options)
    ingest.collect_all(job, feed, read_dictionary(spark, data_dir))
    return ingest.read_mentions(job)


def stream_ticker_actions(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Append put, call, pump and dump counts from the comment stream, and return the totals."""
    job, feed = _open_comment_feed(spark, data_dir, options)
    ingest.collect_actions(job, feed, read_dictionary(spark, data_dir))
    return ingest.read_action_totals(job)


def keyed_json_events(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Publish every valid comment and its parent as a JSON record keyed by the parent's id."""
    job, feed = _open_comment_feed(spark, data_dir, options)
    ingest.collect_events(job, feed)
    events = ingest.read_events(job)
    return decode_events(events).select(
        *events.columns,
        "comment_id",
        "comment_body",
        "comment_permalink",
        "created_utc",
        "submission_id",
        "submission_body",
    )


def stream_comments_to_outbox(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Stream raw comments and write an outbox alert when a held ticker reaches the threshold."""
    job, feed = _open_comment_feed(spark, data_dir, options)
    tables = ("positions", "analyst_contacts", "alert_log")
    recipients = outbox.Recipients(
        *(partial(read_table, spark, data_dir, name) for name in tables)
    )
    outbox.send_alerts(
        job, feed, read_dictionary(spark, data_dir), recipients, threshold
    )
    return outbox.read_raised(job)


def stream_collector_flushes(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    flush_size: int = FLUSH_SIZE,
) -> DataFrame:
    """Run the collector, flushing mentions and action counts every `flush_size` comments.

    Remaining comments stay buffered across batches and restarts. The stream restarts automatically
    on failure. Returns a summary of each flush per day and ticker.
    """
    job, feed = _open_collector_feed(spark, data_dir, options)
    flushes.collect(job, feed, read_dictionary(spark, data_dir), flush_size)
    return flushes.read_summary(job)


def stream_noun_collector(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    flush_size: int = FLUSH_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the buffered collector with the part-of-speech model in place of the word list.

    Loads the latest model from `model_dir`, by default `output_dir`/tagger. If none exists, one is
    trained on the stored comments and saved there, so a resumed job uses the same model.
    """
    job, feed = _open_collector_feed(spark, data_dir, options)
    model = load_or_train_tagger(
        read_comment_bodies(spark, data_dir), model_dir or job.path("tagger")
    )
    dictionary = build_ticker_dictionary(read_table(spark, data_dir, "ticker_listings"))
    flushes.collect(
        job, feed, dictionary, flush_size, partial(noun_mentions, model=model)
    )
    return flushes.read_summary(job)


def stream_daily_close(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Finalise daily ticker counts at midnight, and record late comments as corrections."""
    received_seconds = seconds_between(timestamp_literal(EPOCH), col("received_at"))
    job, feed = _open_comment_feed(spark, data_dir, options, received_seconds)
    daily_close.update_ledger(job, feed, read_dictionary(spark, data_dir))
    return daily_close.read_ledger(job)


def ordered_event_replay(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    shards: int = event_log.SHARDS,
    log_dir: str | None = None,
) -> DataFrame:
    """Deliver comment events through a sharded log, exactly once and in order per parent.

    The log is stored in `log_dir`, by default `output_dir`/log. A consumer reads it after each
    batch and stores its offsets and tables in `output_dir`/consumer. Returns the consumed events.
    """
    job, feed = _open_comment_feed(spark, data_dir, options, col("arrival_seq"))
    log = event_log.EventLog(spark, log_dir or job.path("log"))
    consumer = event_log.Consumer(log, job.path("consumer"))
    event_log.publish_deliveries(job, feed, log, shards, consumer.catch_up)
    events = consumer.received()
    return decode_events(events).select(
        *events.drop("event_value").columns,
        "comment_id",
        "comment_body",
        "submission_id",
    )


def stream_comment_dedup(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Deduplicate redelivered comments, emitting each version of a comment once."""
    job, deliveries = _open_stream(spark, data_dir, "forum_comments", options)
    comment_state.append_versions(job, deliveries)
    return comment_state.read_versions(job)


def comment_state_upsert(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Upsert each comment's latest text and votes as redeliveries and edits arrive."""
    job, deliveries = _open_stream(spark, data_dir, "forum_comments", options)
    comment_state.upsert_state(job, deliveries)
    return comment_state.state_table(job).read()


def stream_parent_join(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Join replies to their parent comments within the stream, avoiding per-comment lookups."""
    job, deliveries = _open_stream(spark, data_dir, "forum_comments", options)
    parent_join.pair_replies(job, deliveries)
    return parent_join.read_pairs(job)


def stream_distinct_comments(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Maintain exact running counts of distinct comments and authors per ticker and day."""
    job, mentions = _open_stream(spark, data_dir, "stored_mentions", options)
    mention_counts.update_daily_counts(job, mentions)
    return mention_counts.daily_table(job).read()


def stream_mention_alerts(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Raise each analyst's once-a-day alert as soon as streamed mentions reach the threshold."""
    job, mentions = _open_stream(spark, data_dir, "stored_mentions", options)
    read_positions = partial(read_table, spark, data_dir, "positions")
    read_alert_log = partial(read_table, spark, data_dir, "alert_log")
    mention_counts.raise_alerts(
        job, mentions, read_positions, read_alert_log, threshold
    )
    return mention_counts.read_alerts(job)


def stream_mention_velocity(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    min_comments: int = 5,
) -> DataFrame:
    """Count comments per ticker over a one-hour window that slides every five minutes."""
    job, mentions = _open_stream(spark, data_dir, "stored_mentions", options)
    velocity.update_velocity(job, mentions)
    return velocity.read_velocity(job, min_comments)


def stream_ticker_bursts(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = DEFAULTS,
    min_mentions: int = 5,
) -> DataFrame:
    """Sessionise each ticker's streamed mentions into bursts separated by inactivity gaps."""
    job, mentions = _open_stream(spark, data_dir, "stored_mentions", options)
    bursts.update_bursts(job, mentions)
    return bursts.read_bursts(job, min_mentions)


def stream_alert_evidence(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Maintain the top ten distinct comments per ticker and day from the mention stream."""
    job, mentions = _open_stream(spark, data_dir, "stored_mentions", options)
    evidence.update_evidence(job, mentions)
    return evidence.evidence_table(job).read()


def stream_order_board(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULTS
) -> DataFrame:
    """Maintain a table of each symbol's latest rank and order counts as order pages arrive."""
    job, pages = _open_stream(spark, data_dir, "order_pages", options)
    order_board.update_board(job, pages)
    return order_board.board_table(job).read()


def _open_stream(
    spark: SparkSession, data_dir: str, table: str, options: StreamOptions
) -> tuple[StreamJob, DataFrame]:
    output_dir = job_folder(spark, f"{table}_stream", options.output_dir)
    checkpoint_dir = options.restart_dir or f"{output_dir}/restart"
    landing_dir = options.landing_dir or table_path(spark, data_dir, table)
    stream = read_landing_stream(
        spark, landing_dir, SCHEMAS[table], options.files_per_batch
    )
    job = StreamJob(
        spark, output_dir, checkpoint_dir, options.interval, options.restarts or 0
    )
    return job, stream


def _open_comment_feed(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions,
    order: Column | None = None,
) -> tuple[StreamJob, CommentFeed]:
    """Open a comment feed that reads parents from the input table and the landing directory.

    If `order` is given, the input table is replayed in that order, unless `options` sets
    `landing_dir`, `interval` or `files_per_batch`, in which case files are read as they arrive.
    """
    job, deliveries = _open_stream(spark, data_dir, "forum_comments", options)
    input_path = table_path(spark, data_dir, "forum_comments")
    paths = sorted(
        path
        for path in {input_path, options.landing_dir or input_path}
        if exists(spark, path)
    )
    sources = (
        read_landing_stream(spark, path, SCHEMAS["forum_comments"]) for path in paths
    )
    if (
        order is None
        or options.landing_dir
        or options.interval
        or options.files_per_batch
    ):
        runs = [deliveries]
    else:
        stored_comments = read_table(spark, data_dir, "forum_comments")
        runs = replay_in_order(job, stored_comments, order, "arrival_seq")
    input_dfs = (read_table(spark, data_dir, "forum_comments", path) for path in paths)
    input_bytes = sum(map(estimated_bytes, input_dfs))
    return job, CommentFeed(runs, reduce(DataFrame.union, sources), input_bytes)


def _open_collector_feed(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> tuple[StreamJob, CommentFeed]:
    if options.restarts is None:
        options = replace(options, restarts=COLLECTOR_RESTARTS)
    return _open_comment_feed(spark, data_dir, options, col("arrival_seq"))
