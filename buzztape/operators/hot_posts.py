"""Transformations for the daily fetch of each board's hot posts and their comments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from buzztape.functions.text import digest
from buzztape.functions.times import day_of, format_path_timestamp, epoch_to_utc
from buzztape.operators.comments import is_valid
from buzztape.operators.joins import lookup_join
from buzztape.operators.mentions import find_tickers_in_long_text

MAX_HOT_POSTS = 10
MAX_COMMENT_AGE = timedelta(hours=24)

# Fields common to posts and comments, excluding the creation timestamp.
ITEM_FIELDS = (
    "item_id",
    "full_name",
    "body",
    "author",
    "permalink",
    "likes",
    "ups",
    "downs",
    "score",
)


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Return one row per post or comment, with run_at, post_type, ITEM_FIELDS and created_utc."""
    fields = (*ITEM_FIELDS, "created_epoch")
    items = array_prepend(coalesce("comments", array()), struct(*fields))
    return listings.select(
        "run_at", posexplode(items).alias("position", "item")
    ).select(
        "run_at",
        when(col("position") == 0, "post").otherwise("comment").alias("post_type"),
        *(col(f"item.{name}") for name in ITEM_FIELDS),
        epoch_to_utc(col("item.created_epoch")).alias("created_utc"),
    )


def recent_items(listings: DataFrame, max_hot_posts: int = MAX_HOT_POSTS) -> DataFrame:
    """Return top posts created since the day before the run, and the last 24 hours' comments."""
    previous_day_start = date_sub(day_of("run_at"), 1).cast("timestamp_ntz")
    is_post = col("post_type") == "post"
    cutoff = when(is_post, previous_day_start).otherwise(
        col("run_at") - lit(MAX_COMMENT_AGE)
    )
    items = flatten_listings(listings.filter(col("hot_rank") <= max_hot_posts))
    return items.filter(col("created_utc") >= cutoff)


def with_run_folder(df: DataFrame) -> DataFrame:
    """Prepend a `run_folder` column with the directory name derived from `run_at`."""
    return df.select(format_path_timestamp(col("run_at")).alias("run_folder"), "*")


def explode_archived_comments(archive: DataFrame) -> DataFrame:
    """Explode archived comments, numbered in array order. Posts without comments keep one row."""
    exploded = archive.select(
        "*", posexplode_outer("comments").alias("position", "comment")
    )
    return exploded.select(
        "run_folder",
        "board",
        "hot_rank",
        col("item_id").alias("post_id"),
        (col("position") + 1).alias("comment_no"),
        col("comment.item_id").alias("comment_id"),
        col("comment.body").alias("comment_body"),
        col("comment.ups").alias("comment_ups"),
    )


def count_mentions(listings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the distinct recent posts, comments and authors that mention each ticker, per run."""
    items = recent_items(listings).filter(isnotnull("body"))
    # The deduplication shuffle also spreads large threads across tasks before tokenisation.
    items = items.select("run_at", "post_type", "item_id", "author", "body").distinct()
    mentions = find_tickers_in_long_text(items, col("body"), dictionary)
    is_post = col("post_type") == "post"
    return mentions.groupBy("run_at", "ticker").agg(
        count_distinct(when(is_post, col("item_id"))).alias("post_count"),
        count_distinct(when(~is_post, col("item_id"))).alias("comment_count"),
        count_distinct("author").alias("author_count"),
    )


def reconcile(listings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count fetched comments per post that the stream missed or has only with a different body.

    Both sides key each comment twice: by id alone, and by id and body digest. A single join then
    detects both missing and changed comments without shuffling the bodies.
    """

    def explode_version_keys(df: DataFrame, body_column: str) -> DataFrame:
        version_keys = array_compact(array(lit(b""), digest(col(body_column))))
        return df.withColumn("version", explode(version_keys)).drop(body_column)

    fetched = listings.select(
        col("item_id").alias("post_id"),
        inline(arrays_zip("comments.item_id", "comments.body")).alias(
            "comment_id", "body"
        ),
    ).filter(isnotnull("comment_id"))
    valid_comments = deliveries.filter(is_valid()).select("comment_id", "comment_body")
    streamed = (
        explode_version_keys(valid_comments, "comment_body")
        .distinct()
        .withColumn("streamed", lit(True))
    )
    counts_by_post = (
        lookup_join(
            explode_version_keys(fetched, "body"), streamed, ["comment_id", "version"]
        )
        .groupBy("post_id", "comment_id")
        .agg(count("streamed").alias("found"), count("*").alias("sought"))
        .groupBy("post_id")
        .agg(
            count("*").alias("fetched_comments"),
            count_if(col("found") == 0).alias("missed_comments"),
            count_if(col("found").between(1, col("sought") - 1)).alias(
                "changed_comments"
            ),
        )
    )
    posts = listings.select(col("item_id").alias("post_id")).distinct()
    counts = posts.join(counts_by_post, "post_id", "left").fillna(0)
    return counts.withColumn(
        "miss_rate", try_divide("missed_comments", "fetched_comments")
    )
