"""Noun filter: a listed symbol counts as a ticker only where it is tagged as a noun."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    equal_null,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from buzztape.functions.evaluation import once
from buzztape.functions.text import ascii_upper
from buzztape.models.tagger import Tagger
from buzztape.operators.joins import dimension_join, fits_broadcast, exclude_words
from buzztape.operators.mentions import (
    is_same_word,
    match_ticker_tokens,
    passes_context_check,
    text_with_parent,
    with_action,
)
from buzztape.sources.workspace import stage

# Columns that identify a hand-labelled example.
EXAMPLE_KEY = ["comment_id", "ticker"]


def tag_symbols(
    df: DataFrame, text: Column, dictionary: DataFrame, model: Tagger
) -> DataFrame:
    """Return one row per dictionary `ticker` occurrence, with `is_noun` and `noun_probability`."""
    tagged = _tag_tokens(df, text, model, _collect_symbols(dictionary))
    candidates = tagged.withColumnRenamed("word", "ticker")
    return dimension_join(candidates, dictionary, ["ticker"]).filter(
        passes_context_check(col("ticker"), text)
    )


def noun_filtered_actions(
    df: DataFrame, text: Column, dictionary: DataFrame, model: Tagger
) -> DataFrame:
    """Return the noun filter results for each input row and dictionary `ticker` in its text.

    `noun_positions` holds the 1-based positions of nouns that match the ticker case-insensitively.
    The ticker is `kept` if the first of these matches exactly. That token's neighbours determine
    the `action`; if there is one, `action_count` is the number of noun positions.
    """

    def position_if_noun(token: Column, index: Column) -> Column:
        return when(
            col("is_noun")[index].eqNullSafe(True) & is_same_word(token), index + 1
        )

    positions = array_compact(transform("tokens", position_if_noun))
    first_noun_index = get("noun_positions", 0) - 1
    tagged = model.with_nouns(
        df, text, _collect_symbols(dictionary), probabilities=False
    )
    matches = (
        match_ticker_tokens(tagged, col("search_tokens"), dictionary)
        .filter(passes_context_check(col("ticker"), text))
        .withColumn("noun_positions", once(positions))
        .withColumn("kept", equal_null(get("tokens", first_noun_index), "ticker"))
        .withColumn("position", when(col("kept"), first_noun_index))
    )
    action_count = when(isnull("action"), 0).otherwise(size("noun_positions"))
    result_cols = (
        "ticker",
        "noun_positions",
        "kept",
        "action",
        action_count.alias("action_count"),
    )
    return with_action(matches).select(*df.columns, *result_cols)


def noun_mentions(
    records: DataFrame, dictionary: DataFrame, model: Tagger
) -> DataFrame:
    """Extract mentions like `comment_mentions`, counting only occurrences tagged as nouns."""
    mentions = noun_filtered_actions(
        records, text_with_parent(), dictionary, model
    ).filter("kept")
    occurrences = size("noun_positions").alias("occurrences")
    return mentions.select(*records.columns, "ticker", occurrences, "action")


def evaluate_noun_filter(
    mentions: DataFrame, model: Tagger, word_lists: dict[str, DataFrame]
) -> DataFrame:
    """Count `examples` per ticker and hand-labelled `sense`, and how many pass each filter.

    An example is a (comment, ticker) pair. Each entry in `word_lists` adds a column with its name.
    `tagger_kept` counts the examples in which the ticker, ignoring case, is tagged as a noun.
    """
    texts = (
        mentions.dropna(subset=EXAMPLE_KEY)
        .select(*EXAMPLE_KEY, text_with_parent().alias("text"))
        .distinct()
    )
    word, ticker = col("word"), col("ticker")
    same_length = octet_length(word) == octet_length(ticker)
    is_ticker = same_length & (ascii_upper(word) == ascii_upper(ticker))
    nouns = _tag_tokens(texts, col("text"), model).filter(is_ticker & col("is_noun"))
    return evaluate_filter(mentions, nouns, "tagger_kept", word_lists)


def evaluate_filter(
    mentions: DataFrame,
    passed: DataFrame,
    filter_name: str,
    word_lists: dict[str, DataFrame],
) -> DataFrame:
    """Build the scorecard for a filter. Column `filter_name` counts the examples in `passed`."""
    label = F.max("stock_label")
    sense = when(label == 1, "stock").when(label == 0, "word").otherwise("unlabelled")
    example_counts = stage(
        mentions.dropna(subset=EXAMPLE_KEY)
        .select(*EXAMPLE_KEY, "stock_label")
        .unionByName(
            passed.select(*EXAMPLE_KEY, lit(True).alias("passed")),
            allowMissingColumns=True,
        )
        .groupBy(*EXAMPLE_KEY)
        .agg(sense.alias("sense"), bool_or("passed").alias("passed"))
        .groupBy("ticker", "sense")
        .agg(count("*").alias("examples"), count_if("passed").alias(filter_name))
    ).rows
    scorecard = example_counts
    for name, words in word_lists.items():
        filtered_counts = exclude_words(
            example_counts, "ticker", words
        ).withColumnRenamed("examples", name)
        scorecard = scorecard.join(
            filtered_counts.select("ticker", "sense", name), ["ticker", "sense"], "left"
        )
    return scorecard.fillna(0).select(
        "ticker", "sense", "examples", *word_lists, filter_name
    )


def _tag_tokens(
    df: DataFrame, text: Column, model: Tagger, symbols: list[str] | None = None
) -> DataFrame:
    """Return one row per ticker search token, with `word`, `is_noun` and `noun_probability`."""
    tagged = model.with_nouns(df, text, symbols).withColumn(
        "word", col("search_tokens")
    )
    return tagged.select(
        *df.columns, inline(arrays_zip("word", "is_noun", "noun_probability"))
    )


def _collect_symbols(dictionary: DataFrame) -> list[str] | None:
    """Collect the tickers to ship with the model, or return None (tag all tokens) if too many."""
    tickers = dictionary.select("ticker")
    return (
        [row.ticker for row in tickers.collect()] if fits_broadcast(tickers) else None
    )
