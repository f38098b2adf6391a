"""Ticker dictionary maintenance: unlisted symbols, ambiguous entries and missing tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    when,
)

from buzztape.functions.evaluation import once
from buzztape.functions.numbers import sum_or_zero
from buzztape.functions.text import ascii_upper, cashtags, digest, tokens
from buzztape.functions.times import local_time
from buzztape.operators.comments import deduplicate_deliveries
from buzztape.operators.joins import dimension_join, lookup_join
from buzztape.operators.mentions import listed_symbols


def fill_missing_tickers(mentions: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill each null ticker with the first listed symbol in the comment body.

    `ticker_source` records where the ticker came from: 'stored', 'text' or 'none'.
    """
    missing = mentions.filter(isnull("ticker")).drop("ticker")
    missing = missing.withColumn("body_key", digest(col("comment_body")))
    body_tokens = missing.select(
        "body_key", posexplode(tokens(col("comment_body"))).alias("position", "ticker")
    )
    first_matches = (
        dimension_join(body_tokens, listed_symbols(listings), ["ticker"])
        .groupBy("body_key")
        .agg(min_by("ticker", "position").alias("ticker"))
    )
    source = when(isnull("ticker"), "none").otherwise("text")
    filled = lookup_join(missing, first_matches, ["body_key"]).withColumn(
        "ticker_source", source
    )
    stored = mentions.filter(isnotnull("ticker")).withColumn(
        "ticker_source", lit("stored")
    )
    return stored.unionByName(filled.drop("body_key"))


def find_unlisted_cashtags(deliveries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return cashtags missing from `listings`, with usage counts and first and last seen times."""
    tagged = deliveries.filter(
        isnotnull("comment_id") & col("comment_body").contains("$")
    )
    usage = (
        tagged.withColumn("symbol", explode(cashtags(col("comment_body"))))
        .withColumn("created", local_time(col("created_epoch")))
        .groupBy("symbol")
        .agg(
            count_distinct("comment_id").alias("comment_count"),
            count_distinct("comment_author").alias("author_count"),
            F.min("created").alias("first_seen"),
            F.max("created").alias("last_seen"),
        )
    )
    return usage.join(listings.select("symbol"), "symbol", "left_anti")


def audit_spellings(
    deliveries: DataFrame, listings: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count how often each alphabetic symbol appears in uppercase, as a cashtag and as a word.

    `already_listed` flags symbols in `stop_words`, the manually maintained exclusion list. Tokens
    are aggregated by spelling first, so only the vocabulary is shuffled and case-folded.
    """
    comments = deduplicate_deliveries(
        deliveries.filter(isnotnull("comment_body")), "comment_body"
    )
    is_cashtag = get("tokens", col("position") - 1) == "$"
    spellings = (
        comments.select(tokens(col("comment_body")).alias("tokens"))
        .select("tokens", posexplode_outer("tokens").alias("position", "spelling"))
        .groupBy("spelling")
        .agg(count("*").alias("uses"), count_if(is_cashtag).alias("tagged"))
        .withColumn("symbol", once(ascii_upper(col("spelling"))))
    )
    candidates = listings.filter(col("symbol").rlike(r"\A[A-Z]+\z")).select("symbol")
    is_exact_match = col("spelling") == col("symbol")
    usage = (
        spellings.join(candidates, "symbol", "left_semi")
        .groupBy("symbol")
        .agg(
            sum_or_zero(when(is_exact_match, col("uses"))).alias("exact_uses"),
            sum_or_zero(when(~is_exact_match, col("uses"))).alias("other_uses"),
            sum_or_zero(when(is_exact_match, col("tagged"))).alias("cashtag_uses"),
        )
    )
    excluded = stop_words.select("word").distinct()
    return usage.join(excluded, col("symbol") == col("word"), "left").select(
        *usage.columns,
        (col("other_uses") / (col("exact_uses") + col("other_uses"))).alias(
            "word_share"
        ),
        isnotnull("word").alias("already_listed"),
    )
