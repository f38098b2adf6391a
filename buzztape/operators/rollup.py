"""Parse the daily per-ticker rollup's string columns and build upserts for new counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buzztape.functions.evaluation import once
from buzztape.functions.numbers import parse_count, parse_number
from buzztape.functions.times import day_of, leading_date
from buzztape.operators.mentions import ACTION_COUNTS

TEXT_COUNTS = ("post_count", "author_count")
TEXT_COLUMNS = ("stock_match_date", *TEXT_COUNTS, "avg_sentiment_score")
TYPED_COLUMNS = ("day", "ticker", *TEXT_COUNTS, "avg_sentiment_score", *ACTION_COUNTS)
POPULARITY_COLUMNS = ("start_popularity", "end_popularity", "popularity_change")
FEED_COLUMNS = ("process_date", *POPULARITY_COLUMNS)

MERGED_SCHEMA = """
    day date, ticker string, post_count bigint, author_count bigint, put_count bigint,
    call_count bigint, pump_count bigint, dump_count bigint, merge_action string
"""


def sentiment_text() -> Column:
    """Parse the stored sentiment score, returning null unless it is a plain decimal."""
    return parse_number(col("avg_sentiment_score"), r"-?[0-9]+(?:\.[0-9]+)?", "double")


def to_typed_rollup(rollup: DataFrame) -> DataFrame:
    """Return all rows with TYPED_COLUMNS and FEED_COLUMNS, from either the text or typed schema."""
    typed = rollup if _is_typed(rollup) else convert_text_rollup(rollup)
    return typed.select(*TYPED_COLUMNS, *FEED_COLUMNS)


def convert_text_rollup(rollup: DataFrame) -> DataFrame:
    """Convert to the typed schema, adding `load_status` and a `raw` struct of source strings."""
    typed = rollup.select(
        once(leading_date(col("stock_match_date"))).alias("day"),
        "ticker",
        *(parse_count(name).alias(name) for name in TEXT_COUNTS),
        sentiment_text().alias("avg_sentiment_score"),
        *ACTION_COUNTS,
        *FEED_COLUMNS,
        struct(*TEXT_COLUMNS).alias("raw"),
    )
    invalid_post_count, invalid_author_count = (
        isnull(name) & isnotnull(f"raw.{name}") for name in TEXT_COUNTS
    )
    status = (
        when(isnull("day"), "bad_date")
        .when(isnull("ticker"), "no_ticker")
        .when(invalid_post_count | invalid_author_count, "bad_count")
        .otherwise("ok")
    )
    return typed.withColumn("load_status", status)


def filter_from_day(rollup: DataFrame, first_day: date) -> DataFrame:
    """Skip earlier days via predicate pushdown. Date strings sort correctly without parsing."""
    if _is_typed(rollup):
        return rollup.filter(col("day") >= first_day)
    return rollup.filter(col("stock_match_date") >= first_day.isoformat())


def valid_rollup_rows(rollup: DataFrame) -> DataFrame:
    """Return the typed rows that have the valid day and ticker required by reports."""
    valid_rows = to_typed_rollup(rollup).filter(isnotnull("day") & isnotnull("ticker"))
    return valid_rows.select(*TYPED_COLUMNS)


def daily_counts(rollup: DataFrame) -> DataFrame:
    """Sum the six count columns per day and ticker. A sum is null if all its inputs are null."""
    sums = (F.sum(name).alias(name) for name in (*TEXT_COUNTS, *ACTION_COUNTS))
    return valid_rollup_rows(rollup).groupBy("day", "ticker").agg(*sums)


def valid_mentions(mentions: DataFrame) -> DataFrame:
    """Return the stored mentions that have a ticker, comment id and timestamp, adding `day`."""
    has_required_fields = (
        isnotnull("ticker") & isnotnull("comment_id") & isnotnull("created_utc")
    )
    return mentions.filter(has_required_fields).withColumn("day", day_of("created_utc"))


def build_recount_upserts(target: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build the upserts that reconcile the post and author counts in `target` with `mentions`.

    Existing rows keep their action counts and are marked 'updated'; new rows are marked 'inserted'.
    """
    recomputed_counts = (
        valid_mentions(mentions)
        .groupBy("day", "ticker")
        .agg(
            count_distinct("comment_id").alias("post_count"),
            count_distinct("comment_author").alias("author_count"),
        )
    )
    existing = target.select(
        "day", "ticker", *ACTION_COUNTS, lit("updated").alias("merge_action")
    )
    return recomputed_counts.join(existing, ["day", "ticker"], "left").fillna(
        {"merge_action": "inserted"}
    )


def _is_typed(rollup: DataFrame) -> bool:
    return "stock_match_date" not in rollup.columns
