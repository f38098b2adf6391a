"""Batch jobs over the archive of raw comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import (
    action_words,
    comments,
    company_names,
    mentions,
    sketches,
    symbols,
)
from buzztape.plans.common import extract_archive_mentions
from buzztape.sources.tables import read_table


def comment_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw comments, join each to its parent and map them to the storage schema."""
    return comments.build_payloads(read_table(spark, data_dir, "forum_comments"))


def comment_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, duplicate, incomplete and orphaned deliveries per day."""
    return comments.audit_fields(read_table(spark, data_dir, "forum_comments"))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ticker mentions from each archived comment and its parent."""
    mentions_df = extract_archive_mentions(spark, data_dir)
    return mentions_df.select(
        "arrival_seq", "ticker", "comment_id", "created_utc", "occurrences"
    )


def ticker_actions(
    spark: SparkSession, data_dir: str, count_first: bool = False
) -> DataFrame:
    """Count the put, call, pump and dump words next to each ticker, per day.

    A ticker's first mention of the day only initialises its counter, unless `count_first` is set.
    """
    return mentions.action_counts(
        extract_archive_mentions(spark, data_dir), count_first=count_first
    )


def action_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down action counts by the word that matched, such as 'computer' for 'put'."""
    return action_words.audit_action_words(extract_archive_mentions(spark, data_dir))


def flush_action_counts(
    spark: SparkSession, data_dir: str, flush_size: int = mentions.FLUSH_SIZE
) -> DataFrame:
    """Rebuild the collector's action table, resetting the counters every `flush_size` comments."""
    valid_df = read_table(spark, data_dir, "forum_comments").filter(comments.is_valid())
    flushes_df = mentions.assign_flush_numbers(valid_df, flush_size)
    flushed_mentions_df = extract_archive_mentions(spark, data_dir).join(
        flushes_df, "arrival_seq"
    )
    return mentions.action_counts(
        flushed_mentions_df, per=["flush_no"], count_first=False
    )


def first_ticker_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null tickers in stored mentions with the first listed symbol in the comment."""
    filled_df = symbols.fill_missing_tickers(
        read_table(spark, data_dir, "stored_mentions"),
        read_table(spark, data_dir, "ticker_listings"),
    )
    return filled_df.select("full_name", "created_utc", "ticker", "ticker_source")


def company_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company names in comments, headlines and borrow data to tickers."""
    tables = ("forum_comments", "order_flow", "short_interest")
    texts_df = company_names.searchable_texts(
        *(read_table(spark, data_dir, name) for name in tables)
    )
    names_df = company_names.build_name_dictionary(
        read_table(spark, data_dir, "ticker_listings")
    )
    return company_names.find_names(texts_df, ["source", "text_key"], names_df)


def unlisted_cashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cashtags that appear in comments but are missing from the ticker listings."""
    return symbols.find_unlisted_cashtags(
        read_table(spark, data_dir, "forum_comments"),
        read_table(spark, data_dir, "ticker_listings"),
    )


def ambiguous_symbol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often listed symbols are used as ordinary words, to maintain the word lists."""
    return symbols.audit_spellings(
        read_table(spark, data_dir, "forum_comments"),
        read_table(spark, data_dir, "ticker_listings"),
        read_table(spark, data_dir, "word_lists"),
    )


def approx_trending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's most frequent symbol-like tokens, listed or not, with bounded error."""
    return sketches.trending_terms(read_table(spark, data_dir, "forum_comments"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment arrival latency per day, to judge when daily counts are complete."""
    return sketches.arrival_delays(read_table(spark, data_dir, "forum_comments"))
