"""Count distinct comments per ticker over a one-hour sliding window.

Deduplicating per window would store twelve rows per mention. Instead, windows that start in the
same clock hour share a row, with a bitmask of the five-minute slots in which the comment was seen.
A batch increments only the windows covered by its slots and by no previously seen slot. Seen slots
are stored in a bucketed table, so mentions can arrive arbitrarily late and the stream is stateless.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from buzztape.functions.times import EPOCH, day_of, timestamp_literal, time_bucket
from buzztape.operators.rollup import valid_mentions
from buzztape.sources.bucketed import open_bucketed
from buzztape.sources.day_table import DayTable
from buzztape.streaming.runner import StreamJob

WINDOW = timedelta(hours=1)
SLIDE = timedelta(minutes=5)
SLOTS = WINDOW // SLIDE

WINDOW_KEY = ["day", "window_start", "ticker"]
HOUR_KEY = ["comment_id", "ticker", "base_slot"]
SLOT_SCHEMA = "comment_id string, ticker string, base_slot bigint, slots int"
COUNT_SCHEMA = (
    "day date, window_start timestamp_ntz, ticker string, comment_count bigint"
)


def update_velocity(job: StreamJob, mentions: DataFrame) -> None:
    """Add every batch's new comments to the stored window counts."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*WINDOW_KEY).agg(
            F.sum("comment_count").alias("comment_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job.scratch() as materialize:
            masks = materialize(_build_slot_bitmasks(batch_df))
            deltas = materialize(
                _compute_count_deltas(masks, seen_slots.look_up(masks, batch_id))
            )
            _count_table(job).merge(deltas, batch_id, sum_counts)
            seen_slots.add(masks, batch_id)

    slot = time_bucket(col("created_utc"), SLIDE).alias("slot")
    with open_bucketed(
        job.spark, job.path("seen"), SLOT_SCHEMA, "comment_id"
    ) as seen_slots:
        job.run(
            valid_mentions(mentions).select("ticker", "comment_id", slot), process_batch
        )


def read_velocity(job: StreamJob, min_comments: int = 1) -> DataFrame:
    """Return windows, including open ones, where a ticker has at least `min_comments` comments."""
    counts = _count_table(job).read().filter(col("comment_count") >= min_comments)
    window_end = (col("window_start") + lit(WINDOW)).alias("window_end")
    return counts.select("window_start", window_end, "ticker", "comment_count")


def _count_table(job: StreamJob) -> DayTable:
    return DayTable(job.spark, job.path("velocity"), COUNT_SCHEMA)


def _build_slot_bitmasks(mentions: DataFrame) -> DataFrame:
    """Build `slots` bitmasks relative to the `base_slot` of a mention's hour and the prior hour."""
    hour_start = col("slot") - pmod("slot", lit(SLOTS))
    exploded_df = mentions.withColumn(
        "base_slot", explode(array(hour_start, hour_start - SLOTS))
    )
    bit = call_function(
        "shiftleft", lit(1), (col("slot") - col("base_slot")).cast("int")
    )
    return exploded_df.groupBy(*HOUR_KEY).agg(bit_or(bit).alias("slots"))


def _compute_count_deltas(batch_masks: DataFrame, stored_masks: DataFrame) -> DataFrame:
    """Count the previously unseen comments per window and ticker."""

    def overlaps_window(mask: Column) -> Column:
        shifted_mask = call_function("shiftright", mask, col("offset"))
        return shifted_mask.bitwiseAND(2**SLOTS - 1) != 0

    previous_masks = stored_masks.groupBy(*HOUR_KEY).agg(
        bit_or("slots").alias("before")
    )
    start = timestamp_literal(EPOCH) + lit(SLIDE) * col("first_slot")
    return (
        batch_masks.join(previous_masks, HOUR_KEY, "left")
        .withColumn("offset", explode(sequence(lit(0), lit(SLOTS - 1))))
        .filter(overlaps_window(col("slots")) & ~overlaps_window(zeroifnull("before")))
        .groupBy("ticker", (col("base_slot") + col("offset")).alias("first_slot"))
        .agg(count("*").alias("comment_count"))
        .select(
            day_of(start).alias("day"),
            start.alias("window_start"),
            "ticker",
            "comment_count",
        )
    )
