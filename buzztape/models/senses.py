"""Word sense disambiguation between tickers and ordinary words, without labels or word lists.

Grammar alone is not enough: CASH is a noun in both "no CASH needed" and "CASH earnings tomorrow".
Most symbols are not words, so their contexts seed the stock sense, while capitalized occurrences
of symbols that are usually typed in lowercase seed the word sense. From these seed labels,
expectation maximisation fits a naive Bayes mixture over each occurrence's features (`clues`): the
symbol and its surrounding tokens. This also detects jargon that is only ever typed in capitals.

The model is a table and both EM steps are joins and aggregations, so it scales to any vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from buzztape.functions.text import ascii_upper, tokens
from buzztape.operators.joins import dimension_join
from buzztape.sources.workspace import StagedTable, stage

ITERATIONS = 4

# Context window: offsets of the feature tokens relative to the symbol.
OFFSETS = (-2, -1, 0, 1, 2)

# Minimum probability for classifying an occurrence as a stock.
STOCK_THRESHOLD = 0.5

_COUNTS_SCHEMA = "clue bigint, stock double, contexts bigint"


@dataclass(frozen=True)
class SenseModel:
    """Naive Bayes model. Per `clue`, `counts` holds distinct `contexts` and their `stock` count."""

    counts: DataFrame
    stock_share: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SenseModel:
        """Load a model written by `save`."""
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(path)
        return cls(counts, counts.agg(_stock_prior()).first()[0])

    def save(self, path: str) -> None:
        """Write the model as a Parquet table."""
        self.counts.write.parquet(path)

    def judge(
        self, df: DataFrame, keys: Sequence[str], dictionary: DataFrame
    ) -> DataFrame:
        """Classify the dictionary tickers in the `text` column, grouped by `keys` and `ticker`.

        Returns total `uses`, the `stock_uses` among them, and the maximum `stock_probability`.
        Symbols must match the dictionary exactly. Texts are not truncated, null texts produce no
        rows, and unseen features do not affect the score.
        """
        occurrences = _extract_ticker_contexts(df, keys, dictionary).withColumn(
            "use", monotonically_increasing_id()
        )
        scored = self.with_probability(stage(occurrences.drop("is_cashtag")).rows)
        return scored.groupBy(*keys, "ticker").agg(
            count("*").alias("uses"),
            count_if(F.round("stock", 6) >= STOCK_THRESHOLD).alias("stock_uses"),
            F.round(F.max("stock"), 6).alias("stock_probability"),
        )

    def with_probability(self, contexts: DataFrame) -> DataFrame:
        """Add the `stock` probability given `clues`. Rows must be distinct and materialized."""
        prior = self.stock_share
        stock_count = col("stock")
        prior_log_odds = math.log(prior / (1 - prior))
        # Additive smoothing: one pseudocount per feature, split between the senses by the prior.
        odds = (stock_count + prior) / (col("contexts") - stock_count + (1 - prior))
        features = contexts.withColumn("clue", explode("clues"))
        log_odds = prior_log_odds + zeroifnull(F.sum(log(odds) - prior_log_odds))
        return (
            dimension_join(features, self.counts, ["clue"], "left")
            .groupBy(*contexts.columns)
            .agg((1 / (1 + exp(-log_odds))).alias("stock"))
        )


def train_sense_model(
    texts: DataFrame, dictionary: DataFrame, iterations: int = ITERATIONS
) -> SenseModel:
    """Train on every occurrence of a dictionary `ticker` in the `text` column.

    Contexts are deduplicated, so spam and redelivered records add no weight. If there are no
    occurrences, the model assigns every symbol a probability of 0.5.
    """
    contexts = stage(_extract_ticker_contexts(texts, [], dictionary).distinct())
    common_words = stage(_find_common_word_tickers(texts, dictionary))
    seed_label = (col("is_cashtag") | isnull("is_word")).cast("double")
    seeded = dimension_join(
        contexts.rows, common_words.rows, ["ticker"], "left"
    ).withColumn("stock", seed_label)
    counts = _stage_feature_counts(seeded)
    for _ in range(iterations):
        model = SenseModel(counts.rows, counts.totals["stock_share"])
        previous_counts = counts
        counts = _stage_feature_counts(model.with_probability(contexts.rows))
        previous_counts.discard()
    contexts.discard()
    common_words.discard()
    return SenseModel(counts.rows, counts.totals["stock_share"])


def review_word_list(
    predictions: DataFrame, stopwords: DataFrame, min_uses: int
) -> DataFrame:
    """Return per-ticker counts by sense, with `advice` for a list of non-ticker `word`s.

    The advice is 'add' or 'remove' if a ticker has at least `min_uses` occurrences and the list
    misclassifies most of them, and null otherwise. `misjudged_uses` counts the current errors.
    """
    totals = predictions.groupBy("ticker").agg(
        *(F.sum(name).alias(name) for name in ("uses", "stock_uses"))
    )
    excluded_tickers = stopwords.select(
        col("word").alias("ticker"), lit(True).alias("on_list")
    ).distinct()
    uses = col("uses")
    stock_uses = col("stock_uses")
    on_list = col("on_list")
    error_count = when(on_list, stock_uses).otherwise(uses - stock_uses)
    recommendation = when(on_list, "remove").otherwise("add")
    return (
        totals.join(excluded_tickers, "ticker", "left")
        .fillna(False, "on_list")
        .withColumn("misjudged_uses", error_count)
        .withColumn(
            "advice",
            when((uses >= min_uses) & (2 * error_count > uses), recommendation),
        )
    )


def _extract_ticker_contexts(
    df: DataFrame, keys: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Return one row per `ticker` token with hashed features in `clues`. Numbers normalize to 0."""

    def token_at(offset: int) -> Column:
        return get("tokens", col("position") + offset)

    features = (
        xxhash64(lit(n), regexp_replace(token_at(n), r"\d+", "0")) for n in OFFSETS
    )
    candidates = df.select(*keys, tokens(col("text")).alias("tokens")).select(
        "*", posexplode_outer("tokens").alias("position", "ticker")
    )
    return dimension_join(candidates, dictionary, ["ticker"], "left_semi").select(
        *keys,
        "ticker",
        array(*features).alias("clues"),
        token_at(-1).eqNullSafe("$").alias("is_cashtag"),
    )


def _find_common_word_tickers(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the tickers that occur in lower or mixed case more often than in uppercase."""
    token_counts = (
        texts.select(explode(tokens(col("text"))).alias("word")).groupBy("word").count()
    )
    signed_count = when(col("word") == col("ticker"), -1).otherwise(1) * col("count")
    return (
        token_counts.withColumn("ticker", ascii_upper(col("word")))
        .join(dictionary, "ticker", "left_semi")
        .groupBy("ticker")
        .agg((F.sum(signed_count) > 0).alias("is_word"))
        .filter("is_word")
    )


def _stage_feature_counts(contexts: DataFrame) -> StagedTable:
    counts = (
        contexts.select(explode("clues").alias("clue"), "stock")
        .groupBy("clue")
        .agg(F.sum("stock").alias("stock"), count("*").alias("contexts"))
    )
    return stage(counts, stock_share=_stock_prior())


def _stock_prior() -> Column:
    """Return the fraction of contexts with the stock sense, using add-one smoothing."""
    stock_count, context_count = (
        zeroifnull(F.sum(name)) / len(OFFSETS) for name in ("stock", "contexts")
    )
    return (stock_count + 1) / (context_count + 2)
