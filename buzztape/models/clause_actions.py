"""Extract put, call, pump and dump actions per clause, using lemmas and negation detection.

The collector's rule matches actions as substrings in three tokens around a ticker. It finds a put
in 'my computer says ABC', misses the one in 'puts on $ABC', and counts 'never dump ABC' as a dump.
This module splits sentences into clauses by part-of-speech tag, and links each ticker tagged as a
noun to the nearest word in its clause whose lemma is an action. Each row is processed on its own.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count,
    count_if,
    create_map,
    exists,
    get,
    greatest,
    lit,
    map_contains_key,
    posexplode_outer,
    sequence,
    try_element_at,
)

from buzztape.functions.evaluation import once
from buzztape.models.grammar import NOUN_TAGS
from buzztape.models.lemmas import lowercase_token
from buzztape.operators.joins import dimension_join
from buzztape.operators.mentions import ACTION_COUNTS, ACTIONS, passes_context_check

# Maximum distance in tokens from an action word to its ticker, or back to a preceding negation.
MAX_TOKEN_DISTANCE = 4

CLAUSE_ENDS = (",", ".", "WH")
CONTRASTS = ("but", "yet")
NEGATIONS = ("not", "n't", "cannot", "never", "no", "without")


def get_action_forms(lemmas: DataFrame) -> dict[str, str]:
    """Map each word form of an action to its lemma, using the output of `learn_lemmas`.

    Spelling rules map only a few words to each lemma, so at most a few dozen rows are collected.
    """
    forms = (
        lemmas.filter(col("lemma").isin(*ACTIONS)).select("word", "lemma").distinct()
    )
    return {**dict(forms.collect()), **dict(zip(ACTIONS, ACTIONS))}


def extract_actions(
    sentences: DataFrame, tickers: DataFrame, forms: dict[str, str]
) -> DataFrame:
    """Explode sentences into one row per known `ticker` used as a noun.

    Replaces `tokens` and `tags` with the ticker's 1-based `position`, its `action` (or null) and a
    `negated` flag. If two action words are equally close, the one after the ticker is used. The
    symbol that requires a context check must have its stock context in the same sentence.
    """
    position = col("position")
    action_map = create_map(*map(lit, chain(*forms.items())))

    def get_word(index: Column) -> Column:
        return lowercase_token(get("tokens", index))

    def is_same_clause(start: Column, end: Column) -> Column:
        def is_clause_boundary(index: Column) -> Column:
            return get("tags", index).isin(*CLAUSE_ENDS) | get_word(index).isin(
                *CONTRASTS
            )

        return ~exists(sequence(start, end), is_clause_boundary)

    def is_action(index: Column) -> Column:
        return map_contains_key(action_map, get_word(index)) & is_same_clause(
            index, position
        )

    def is_negation(index: Column) -> Column:
        return get_word(index).isin(*NEGATIONS) & is_same_clause(index, col("trigger"))

    neighbors = (
        position + sign * offset
        for offset in range(1, MAX_TOKEN_DISTANCE + 1)
        for sign in (1, -1)
    )
    negation_window = sequence(
        col("trigger") - MAX_TOKEN_DISTANCE, greatest("trigger", position)
    )
    words = sentences.select(
        "*", posexplode_outer("tokens").alias("position", "ticker")
    )
    return (
        dimension_join(words, tickers, ["ticker"], "left_semi")
        .filter(get("tags", position).isin(*NOUN_TAGS))
        .filter(passes_context_check(col("ticker"), array_join("tokens", " ")))
        .withColumn("trigger", once(get(F.filter(array(*neighbors), is_action), 0)))
        .select(
            *sentences.drop("tokens", "tags").columns,
            (position + 1).alias("position"),
            "ticker",
            try_element_at(action_map, get_word(col("trigger"))).alias("action"),
            exists(array_remove(negation_window, position), is_negation)
            .eqNullSafe(True)
            .alias("negated"),
        )
    )


def daily_counts(mentions: DataFrame) -> DataFrame:
    """Count `noun_uses`, each non-negated action and all negations per publish_date and ticker."""
    conditions = (~col("negated") & (col("action") == action) for action in ACTIONS)
    return mentions.groupBy("publish_date", "ticker").agg(
        count("*").alias("noun_uses"),
        *(
            count_if(condition).alias(name)
            for condition, name in zip(conditions, ACTION_COUNTS)
        ),
        count_if("negated").alias("negated_count"),
    )
