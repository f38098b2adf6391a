"""Jobs that detect signals in ticker mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import price_moves, signals, sketches, tips
from buzztape.plans.common import read_dictionary
from buzztape.sources.sinks import read_output, replace_partitions
from buzztape.sources.tables import read_rollup, read_table
from buzztape.sources.workspace import job_folder


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a ticker's post count spikes above its trailing two-week baseline."""
    return signals.detect_spikes(read_rollup(spark, data_dir))


def rollup_day_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rollup days with missing data or abnormally low or high volume that may skew reports."""
    return signals.check_daily_volume(read_rollup(spark, data_dir))


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's put and call tips against the ticker's next daily return."""
    deliveries = read_table(spark, data_dir, "forum_comments")
    author_tips = tips.find_tips(deliveries, read_dictionary(spark, data_dir))
    daily_returns = price_moves.daily_returns(read_table(spark, data_dir, "order_flow"))
    return tips.score_author_tips(author_tips, daily_returns)


def put_call_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticker's rolling seven-day put/call ratio and flag changes in directional bias."""
    return signals.put_call_bias(read_rollup(spark, data_dir))


def mention_flow_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's lead/lag correlation between post count and retail order volume."""
    return signals.lagged_correlation(
        read_rollup(spark, data_dir), read_table(spark, data_dir, "order_flow")
    )


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly author concentration per ticker; high values can indicate pumping."""
    return signals.concentration(read_table(spark, data_dir, "stored_mentions"))


def approx_ticker_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct authors per ticker over rolling weekly windows.

    Summing daily distinct counts would overcount, so one sketch per day and ticker is stored in
    `output_dir` and the sketches are merged for each window.
    """
    daily_sketches = sketches.author_sketches(
        read_table(spark, data_dir, "stored_mentions")
    )
    path = job_folder(spark, "approx_ticker_reach", output_dir)
    replace_partitions(daily_sketches, path, "day")
    return sketches.rolling_distinct_authors(
        read_output(spark, path, daily_sketches.schema)
    )
