"""Audit the tokens that contribute to action counts.

Actions are matched as substrings of tokens near a ticker, so 'computer' counts as a put and
'basically' as a call. The audit traces each count to its token to measure these false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat,
    count_distinct,
    get,
    lit,
    rlike,
    upper,
)

from buzztape.functions.evaluation import once
from buzztape.functions.text import ascii_upper, tokens
from buzztape.operators.mentions import ACTION_OFFSETS, text_with_parent
from buzztape.sources.workspace import stage

# Optional suffixes for inflected forms of an action, e.g. 'puts', 'called', 'putting'.
_SUFFIX_PATTERN = "(?:S|ED|T?ING)?"


def audit_action_words(mentions: DataFrame) -> DataFrame:
    """Aggregate `comment_mentions` rows by `action` and the upper-cased `word` that matched it.

    Returns `occurrences`, their `share` of the action's total, the count of distinct `tickers`, and
    `is_form`, which is true for the action itself or an inflection of it. If several neighbouring
    tokens contain the action, the first one checked by the collector is reported.
    """
    action = upper("action")
    ticker_idx = array_position("tokens", col("ticker")).cast("int") - 1
    neighbours = array(
        *(ascii_upper(get("tokens", ticker_idx + n)) for n in ACTION_OFFSETS)
    )
    matched_word = get(F.filter(neighbours, lambda token: token.contains(action)), 0)
    word_counts = stage(
        mentions.dropna(subset="action")
        .withColumn("tokens", once(tokens(text_with_parent())))
        .groupBy("action", matched_word.alias("word"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct("ticker").alias("tickers"),
        )
    ).rows
    # Safe to broadcast: one row for each of the four actions.
    totals = broadcast(
        word_counts.groupBy("action").agg(F.sum("occurrences").alias("total"))
    )
    return word_counts.join(totals, "action").select(
        *word_counts.columns,
        (col("occurrences") / col("total")).alias("share"),
        rlike("word", concat(lit(r"\A"), action, lit(rf"{_SUFFIX_PATTERN}\z"))).alias(
            "is_form"
        ),
    )
