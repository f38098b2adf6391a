"""Sessionization of ticker mentions into bursts separated by an inactivity gap.

Spark's session windows either need a watermark or rewrite all sessions in every batch. Instead,
each batch is merged into the stored bursts for its days, so an arbitrarily late mention can still
bridge two bursts. A burst that crosses midnight is stored as one row per day and merged on read.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from buzztape.functions.times import time_bucket
from buzztape.operators.rollup import valid_mentions
from buzztape.sources.day_table import DayTable
from buzztape.streaming.dedup import run_deduplicated
from buzztape.streaming.runner import StreamJob

# An inactivity gap longer than this ends a burst.
BURST_GAP = timedelta(minutes=30)

BURST_SCHEMA = """
    day date, ticker string, burst_start timestamp_ntz, burst_end timestamp_ntz,
    mention_count bigint
"""


def update_bursts(job: StreamJob, mentions_df: DataFrame) -> None:
    """Deduplicate mentions and merge each batch into the stored bursts."""

    def handle_batch(new_df: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        with job.detached(_aggregate_by_slot(new_df)) as slots_df:
            _burst_table(job).merge(
                slots_df, batch_id, partial(_merge_spans, per=["day", "ticker"])
            )

    keys = ["day", "ticker", "comment_id", "created_utc"]
    run_deduplicated(job, valid_mentions(mentions_df).select(*keys), keys, handle_batch)


def read_bursts(job: StreamJob, min_mentions: int = 1) -> DataFrame:
    """Return all bursts with at least `min_mentions` mentions, including those still open."""
    bursts_df = _merge_spans(_burst_table(job).read(), per=["ticker"])
    return bursts_df.filter(col("mention_count") >= min_mentions)


def _burst_table(job: StreamJob) -> DayTable:
    return DayTable(job.spark, job.path("bursts"), BURST_SCHEMA)


def _aggregate_by_slot(mentions_df: DataFrame) -> DataFrame:
    """Aggregate mentions into BURST_GAP time slots, giving at most 48 rows per ticker and day."""
    slot = time_bucket(col("created_utc"), BURST_GAP).alias("slot")
    slots_df = mentions_df.groupBy("day", "ticker", slot).agg(
        F.min("created_utc").alias("burst_start"),
        F.max("created_utc").alias("burst_end"),
        count("*").alias("mention_count"),
    )
    return slots_df.drop("slot")


def _merge_spans(spans: DataFrame, per: list[str]) -> DataFrame:
    """Merge intervals that are at most BURST_GAP apart, grouping by the `per` columns."""
    window = Window.partitionBy(*per).orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = coalesce(
        col("burst_start") > prev_max_end + lit(BURST_GAP), lit(True)
    )
    return (
        spans.withColumn("opens", is_new_burst)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*per, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("mention_count").alias("mention_count"),
        )
        .drop("burst")
    )
