"""Compute rollup sentiment and popularity from the external feed, fetched items or a model.

The three sources use different units, so one is never used to fill another's columns.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from buzztape.functions.times import LOCAL_OFFSET, day_of
from buzztape.operators.hot_posts import flatten_listings
from buzztape.operators.joins import lookup_join
from buzztape.operators.mentions import ACTION_COUNTS, find_tickers_in_long_text
from buzztape.operators.rollup import POPULARITY_COLUMNS, TEXT_COUNTS, to_typed_rollup
from buzztape.operators.rows import last_per_key
from buzztape.operators.signals import day_range_window

KEYS = ["day", "ticker"]
SENTIMENT_COLUMNS = ("avg_sentiment_score", *POPULARITY_COLUMNS)

# Scores a text column and adds `bullish_probability` to the DataFrame.
Scorer = Callable[[DataFrame, Column], DataFrame]


def aggregate_stored_sentiment(rollup: DataFrame) -> DataFrame:
    """Return total counts, post-weighted sentiment and latest popularity per day and ticker."""
    post_count = col("post_count")
    score = col("avg_sentiment_score")
    weighted_score = try_divide(
        F.sum(score * post_count), F.sum(when(score.isNotNull(), post_count))
    )
    snapshot = struct(
        "process_date", "end_popularity", "start_popularity", "popularity_change"
    )
    latest_snapshot = F.max(when(isnotnull("end_popularity"), snapshot))
    return (
        to_typed_rollup(rollup)
        .dropna(subset=KEYS)
        .groupBy(*KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in (*TEXT_COUNTS, *ACTION_COUNTS)),
            weighted_score.alias("avg_sentiment_score"),
            *(latest_snapshot[name].alias(name) for name in POPULARITY_COLUMNS),
        )
    )


def aggregate_fetched_sentiment(
    listings: DataFrame,
    dictionary: DataFrame,
    scorer: Scorer,
    target_date: date | None = None,
) -> DataFrame:
    """Compute mean sentiment and popularity of fetched items per day and mentioned ticker.

    Posts and comments are deduplicated to their latest fetch and assigned to their local creation
    date, falling back to the fetch date. Each item adds one plus its upvotes to popularity. Start
    popularity is the previous day's end value, or null if nothing was fetched for that day. If
    `target_date` is set, only text from that day and the previous day is processed.
    """
    day = day_of(coalesce("created_utc", "run_at") + lit(LOCAL_OFFSET)).alias("day")
    content_hash = xxhash64("full_name", "author", "created_utc", "body").cast("string")
    item_key = coalesce("item_id", content_hash).alias("item")
    items = flatten_listings(listings).filter(isnotnull("body"))
    dedup_keys = ["post_type", "item", "created_utc"]
    in_date_range = (
        col("day").between(target_date - timedelta(days=1), target_date)
        if target_date
        else lit(True)
    )
    versions = items.select(
        "post_type", item_key, "created_utc", day, "run_at", "ups", "body"
    )
    # Items without created_utc are dated by their latest fetch, so filter them after deduplication.
    versions = versions.filter(in_date_range | isnull("created_utc"))
    latest = last_per_key(versions, dedup_keys, struct("run_at", "ups", "body", "day"))
    scored = scorer(latest.filter(in_date_range), col("body"))
    daily_metrics = (
        find_tickers_in_long_text(scored, col("body"), dictionary)
        .groupBy(*KEYS)
        .agg(
            count("*").alias("fetched_items"),
            avg(2 * col("bullish_probability") - 1).alias("avg_sentiment_score"),
            F.sum(greatest("ups", lit(0)).cast("long") + 1).alias("end_popularity"),
        )
    )
    days_with_baseline = versions.select(date_add("day", 1).alias("day")).distinct()
    previous_popularity = F.max("end_popularity").over(
        day_range_window("ticker", -1, -1)
    )
    start = col("start_popularity")
    end = col("end_popularity")
    return (
        daily_metrics.join(
            days_with_baseline.withColumn("unnamed", lit(0)), "day", "left"
        )
        .withColumn("start_popularity", coalesce(previous_popularity, "unnamed"))
        .withColumn("popularity_change", try_divide(end - start, start))
        .filter(col("day") == target_date if target_date else lit(True))
        .select(*KEYS, "fetched_items", *SENTIMENT_COLUMNS)
    )


def with_fetched_sentiment(
    rollup: DataFrame, fetched_sentiment: DataFrame
) -> DataFrame:
    """Join fetched sentiment to the rollup, prefixing the external feed's metrics with `feed_`."""
    feed_sentiment = aggregate_stored_sentiment(rollup).withColumnsRenamed(
        {name: f"feed_{name}" for name in SENTIMENT_COLUMNS}
    )
    return feed_sentiment.join(fetched_sentiment, KEYS, "full").fillna(
        0, ["fetched_items"]
    )


def with_model_sentiment(
    rollup: DataFrame, mentions: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add `scored_comments` and their mean `model_sentiment` (-1 to 1) to the rollup.

    `scores` provides the `bullish_probability` for each comment_id.
    """
    mention_keys = mentions.select(
        day_of("created_utc").alias("day"), "ticker", "comment_id"
    )
    distinct_mentions = mention_keys.dropna(subset=KEYS).distinct()
    model_sentiment = (
        lookup_join(
            distinct_mentions,
            scores.select("comment_id", "bullish_probability"),
            ["comment_id"],
        )
        .groupBy(*KEYS)
        .agg(
            count("comment_id").alias("scored_comments"),
            avg(2 * col("bullish_probability") - 1).alias("model_sentiment"),
        )
    )
    return (
        aggregate_stored_sentiment(rollup)
        .join(model_sentiment, KEYS, "full")
        .fillna(0, ["scored_comments"])
    )
