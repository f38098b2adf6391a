"""Extract ticker mentions from text by matching company names.

Matching uses joins, so the query plan does not grow with the number of companies. Each token is
joined to the first words of the names, and n-grams are built and looked up only where one matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    upper,
    when,
    zeroifnull,
)

from buzztape.operators.comments import deduplicate_deliveries
from buzztape.operators.joins import dimension_join
from buzztape.sources.workspace import stage

# Commonly used company names that are missing from the listings. Keys must be lowercase.
ALIASES = {"restoration hardware": "RH"}

WORD_PATTERN = r"[\p{L}\p{Nd}]++"


def tokenise_name(text: Column) -> Column:
    """Split text into alphanumeric tokens, lowercasing last because it can add combining marks."""
    joined = array_join(regexp_extract_all(text, lit(WORD_PATTERN), 0), " ")
    return array_remove(split(lower(joined), " "), "")


def build_name_dictionary(listings: DataFrame) -> DataFrame:
    """Build a lookup table of distinct (`name`, `ticker`) pairs.

    Includes aliases, full company names and every name prefix that is unique to one ticker. Names
    are space-separated tokens, and tickers are trimmed, uppercase symbols.
    """
    companies = listings.select(
        upper(trim("symbol")).alias("ticker"),
        tokenise_name(col("company_name")).alias("words"),
    )
    prefix_length = col("pos") + 1
    name_window = Window.partitionBy("name")
    names = (
        companies.filter(col("ticker") != "")
        .select("*", posexplode("words"))
        .groupBy(
            array_join(F.slice("words", 1, prefix_length), " ").alias("name"), "ticker"
        )
        .agg(bool_or(prefix_length == size("words")).alias("is_full"))
        .withColumn("is_unique", count("*").over(name_window) == 1)
        .filter(col("is_full") | col("is_unique"))
    )
    alias_literals = (lit(text) for pair in ALIASES.items() for text in pair)
    single_row = listings.sparkSession.range(1, numPartitions=1)
    aliases = single_row.select(explode(create_map(*alias_literals)))
    return names.select("name", "ticker").union(aliases).distinct()


def searchable_texts(
    deliveries: DataFrame, order_flow: DataFrame, short_interest: DataFrame
) -> DataFrame:
    """Return `source`, `text_key` and full `text` for comments, headlines and borrow descriptions.

    Comments use their first delivered body. The other sources use the text itself as the key.
    """
    comments = deduplicate_deliveries(
        deliveries.dropna(subset="comment_body"), "comment_body"
    )
    headlines = order_flow.select(lit("headline"), col("news_title").alias("text"))
    borrows = short_interest.select(lit("borrow"), "description")
    market_texts = headlines.union(borrows).dropna().distinct().select("*", "text")
    return (
        comments.select(lit("comment"), "*")
        .union(market_texts)
        .toDF("source", "text_key", "text")
    )


def find_names(texts: DataFrame, keys: Sequence[str], names: DataFrame) -> DataFrame:
    """Return `keys`, `word_no`, `ticker` and `word_count` for each company name in `text`.

    `keys` must uniquely identify a text. Matches are leftmost-longest and non-overlapping. Only
    overlapping candidates affect each other, so they are collected and resolved per cluster.
    """
    start = col("word_no")
    stop = col("word_no") + col("word_count")
    text_window = Window.partitionBy(*keys).orderBy("word_no", "word_count")
    max_previous_stop = F.max(stop).over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match = struct("word_no", (-stop).alias("longest_first"), "word_count", "tickers")

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        last_match = element_at(acc, -1)
        is_disjoint = (
            candidate["word_no"] >= last_match["word_no"] + last_match["word_count"]
        )
        return when(is_disjoint, concat(acc, array(candidate))).otherwise(acc)

    return (
        _candidates(texts, keys, names)
        .withColumn("stands_clear", start >= zeroifnull(max_previous_stop))
        .withColumn("cluster", count_if("stands_clear").over(text_window))
        .groupBy(*keys, "cluster")
        .agg(sort_array(collect_list(match)).alias("matches"))
        .select(
            *keys,
            inline(aggregate("matches", F.slice("matches", 1, 1), append_if_disjoint)),
        )
        .select(*keys, "word_no", explode("tickers").alias("ticker"), "word_count")
    )


def _candidates(texts: DataFrame, keys: Sequence[str], names: DataFrame) -> DataFrame:
    """Return every name match, including overlapping ones, with its position and `tickers`."""
    staged_names = stage(
        names.withColumn("word_count", size(split("name", " "))),
        longest=F.max("word_count"),
    )
    first_words = staged_names.rows.groupBy(
        substring_index("name", " ", 1).alias("word")
    ).agg(collect_set("word_count").alias("word_counts"))
    tickers = collect_set("ticker").alias("tickers")
    tickers_by_name = staged_names.rows.groupBy("name", "word_count").agg(tickers)
    word_no = col("place") + 1
    words = (
        texts.select(*keys, tokenise_name(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select(
            *keys,
            "word",
            word_no.alias("word_no"),
            F.slice("words", word_no, staged_names.totals["longest"] or 0).alias(
                "ahead"
            ),
        )
    )
    ngrams = (
        dimension_join(words, first_words, ["word"], elements=staged_names.rows)
        .withColumn("word_count", explode("word_counts"))
        .withColumn("name", array_join(F.slice("ahead", 1, col("word_count")), " "))
        .select(*keys, "word_no", "word_count", "name")
    )
    return dimension_join(
        ngrams, tickers_by_name, ["name", "word_count"], elements=staged_names.rows
    )
