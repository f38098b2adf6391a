"""Extract ticker mentions from comments and count nearby put, call, pump and dump keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    octet_length,
    posexplode_outer,
    size,
    split,
    when,
)

from buzztape.functions.evaluation import once
from buzztape.functions.numbers import sum_or_zero
from buzztape.functions.text import ascii_upper, tokens
from buzztape.functions.times import day_of
from buzztape.operators.joins import dimension_join, exclude_words
from buzztape.operators.rows import add_global_row_number
from buzztape.sources.workspace import stage

# Action keywords, in order of precedence.
ACTIONS = ("put", "call", "pump", "dump")
ACTION_COUNTS = tuple(f"{action}_count" for action in ACTIONS)

# Token offsets of an action keyword relative to its ticker: 'ABC puts', 'put ABC', 'puts on ABC'.
ACTION_OFFSETS = (1, -1, -2)

# 'RH' usually means a broker, so it only counts if the text has a price or the company name.
AMBIGUOUS_SYMBOL = "RH"
STOCK_CONTEXT_PATTERN = "(?i)[$¢]|restoration hardware"

# Number of comments per flush. The action counters reset after each flush.
FLUSH_SIZE = 100


def listed_symbols(listings: DataFrame) -> DataFrame:
    """Return the distinct listed symbols as a `ticker` column, without normalising them."""
    return (
        listings.filter(isnotnull("symbol"))
        .select(col("symbol").alias("ticker"))
        .distinct()
    )


def build_ticker_dictionary(
    listings: DataFrame, non_nouns: DataFrame | None = None
) -> DataFrame:
    """Build the ticker lookup table: listed symbols minus `non_nouns`, plus AMBIGUOUS_SYMBOL."""
    symbols = listings.select("symbol")
    if non_nouns is not None:
        symbols = exclude_words(symbols, "symbol", non_nouns)
    single_row = listings.sparkSession.range(1, numPartitions=1)
    ambiguous_symbol = single_row.select(lit(AMBIGUOUS_SYMBOL).alias("symbol"))
    return listed_symbols(symbols.unionByName(ambiguous_symbol))


def passes_context_check(ticker: Column, text: Column) -> Column:
    """Return false for AMBIGUOUS_SYMBOL when the text does not match STOCK_CONTEXT_PATTERN."""
    return (ticker != AMBIGUOUS_SYMBOL) | text.rlike(STOCK_CONTEXT_PATTERN)


def find_tickers(df: DataFrame, text: Column, dictionary: DataFrame) -> DataFrame:
    """Return one row per input row and mentioned ticker, with `ticker`, `occurrences` and `action`.

    Occurrences are counted case-insensitively, but the first must match the dictionary exactly
    ('abc ABC' yields no match), and its neighbours determine the action. The dictionary is
    broadcast if small enough, so tokens are matched without a shuffle.
    """
    ticker = col("ticker")
    mentions = (
        match_ticker_tokens(df, tokens(text), dictionary)
        .withColumn("spellings", once(F.filter("tokens", is_same_word)))
        .filter((col("spellings")[0] == ticker) & passes_context_check(ticker, text))
        .withColumn("position", array_position("tokens", ticker).cast("int") - 1)
        .withColumn("occurrences", size("spellings"))
    )
    return with_action(mentions).select(*df.columns, "ticker", "occurrences", "action")


def with_action(df: DataFrame) -> DataFrame:
    """Add an `action` column based on the keywords near the zero-based `position` in `tokens`."""
    neighbours = [get("tokens", col("position") + offset) for offset in ACTION_OFFSETS]
    action = coalesce(
        *(when(col("near").contains(word.upper()), word) for word in ACTIONS)
    )
    with_context = df.withColumn("near", ascii_upper(concat_ws(" ", *neighbours)))
    return with_context.withColumn("action", action).drop("near")


def is_same_word(token: Column) -> Column:
    """Return whether a token equals the `folded` column, ignoring case."""
    # Case folding is expensive, so rule out most tokens by length and first letter beforehand.
    same_length = octet_length(token) == octet_length("folded")
    same_initial = (
        F.ascii(token).bitwiseXOR(F.ascii("folded")).isin(0, ord("a") - ord("A"))
    )
    return same_length & same_initial & (ascii_upper(token) == col("folded"))


def match_ticker_tokens(
    df: DataFrame, text_tokens: Column, dictionary: DataFrame
) -> DataFrame:
    """Explode to one row per distinct dictionary match, adding `ticker`, `folded` and `tokens`."""
    tokenised = df.withColumn("tokens", text_tokens)
    candidates = tokenised.withColumn("ticker", explode(array_distinct("tokens")))
    return _filter_by_dictionary(candidates, dictionary)


def find_tickers_in_long_text(
    df: DataFrame, text: Column, dictionary: DataFrame
) -> DataFrame:
    """Find the same tickers as `find_tickers` in text of any length, without counts or actions.

    `find_tickers` scans a text's tokens once per ticker, which is faster at the stored column
    width. This variant case-folds the distinct tokens once and never copies them.
    """
    folded_words = split(ascii_upper(array_join("words", " ")), " ")
    candidates = (
        df.withColumn("words", array_distinct(tokens(text)))
        .withColumn("folded_words", folded_words)
        .select("*", posexplode_outer("words").alias("position", "ticker"))
    )
    # With plain equality, Spark would infer a not-null filter and tokenise again to apply it.
    is_first = array_position("folded_words", col("folded")).eqNullSafe(
        col("position") + 1
    )
    matches = _filter_by_dictionary(candidates, dictionary).filter(
        is_first & passes_context_check(col("ticker"), text)
    )
    return matches.select(*df.columns, "ticker")


def text_with_parent() -> Column:
    """Concatenate a `with_parents` row's parent and comment bodies, so replies inherit mentions."""
    return concat_ws(" ", "submission_body", "comment_body")


def comment_mentions(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Apply `find_tickers` to the output of `with_parents`."""
    return find_tickers(records, text_with_parent(), dictionary)


def action_counts(
    mentions: DataFrame, per: Sequence[str] = (), count_first: bool = True
) -> DataFrame:
    """Count actions by publish_date, ticker and any additional grouping columns in `per`.

    If `count_first` is false, each group's first mention is excluded. To avoid a window function,
    the first delivery's action is found in the same aggregation and subtracted.
    """
    count_exprs = []
    for action, name in zip(ACTIONS, ACTION_COUNTS):
        count = _sum_action_occurrences(action)
        if not count_first:
            count -= min_by(col("action").eqNullSafe(action).cast("int"), "arrival_seq")
        count_exprs.append(count.alias(name))
    dated_mentions = mentions.filter(isnotnull("created_utc"))
    return dated_mentions.groupBy(
        *per, day_of("created_utc").alias("publish_date"), "ticker"
    ).agg(*count_exprs)


def assign_flush_numbers(
    deliveries: DataFrame, flush_size: int = FLUSH_SIZE
) -> DataFrame:
    """Assign a `flush_no` to each arrival_seq, dropping deliveries in an incomplete final batch."""
    arrivals = stage(deliveries.select("arrival_seq")).rows
    numbered, row_count = add_global_row_number(arrivals, "arrival_seq", "place")
    flushed = numbered.filter(col("place") <= row_count // flush_size * flush_size)
    return flushed.select(
        "arrival_seq", ceil(col("place") / flush_size).alias("flush_no")
    )


def daily_rollup(mentions: DataFrame) -> DataFrame:
    """Count distinct comments, distinct authors and actions per day and ticker."""
    dated_mentions = mentions.filter(isnotnull("created_utc"))
    return dated_mentions.groupBy(day_of("created_utc").alias("day"), "ticker").agg(
        count_distinct("comment_id").alias("post_count"),
        count_distinct("comment_author").alias("author_count"),
        *action_sums(),
    )


def action_sums() -> list[Column]:
    """Return expressions that sum occurrences per action, aliased to the ACTION_COUNTS names."""
    return [
        _sum_action_occurrences(action).alias(name)
        for action, name in zip(ACTIONS, ACTION_COUNTS)
    ]


def _filter_by_dictionary(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    ticker_lookup = dictionary.withColumn("folded", ascii_upper(col("ticker")))
    return dimension_join(candidates, ticker_lookup, ["ticker"])


def _sum_action_occurrences(action: str) -> Column:
    return sum_or_zero(when(col("action") == action, col("occurrences")))
