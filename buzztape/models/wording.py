"""Stance and word-sense (stock or ordinary word) classifiers trained on hand-labelled comments.

Both use logistic regression on hashed terms, so no vocabulary is collected and the model size is
independent of the number of comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from buzztape.functions.text import ascii_upper, tokens
from buzztape.functions.times import start_of_day, timestamp_literal

HASH_BUCKETS = 2**17
L2_PENALTY = 0.002
ITERATIONS = 15

# Token offsets, relative to the ticker, that make up each context feature.
CONTEXT_SPANS = ((-1,), (1,), (-2,), (2,), (-2, -1), (1, 2), (-1, 1))


def stance_examples(mentions: DataFrame, test_start: date) -> DataFrame:
    """Build one stance classification example per comment."""
    examples = _build_examples(
        mentions, ["comment_id"], "stance_label", ["comment_body"], test_start
    )
    return _with_stance_terms(examples, col("texts.comment_body")).drop("texts")


def score_stance(model: PipelineModel, rows: DataFrame, text: Column) -> DataFrame:
    """Add the `bullish_probability` of `text`, using a model trained on `stance_examples`."""
    return score(model, _with_stance_terms(rows, text), "bullish_probability")


def sense_examples(mentions: DataFrame, test_start: date) -> DataFrame:
    """Build one example per comment and ticker, with the ticker and its context as `terms`."""
    body_cols = ["submission_body", "comment_body"]
    examples = _build_examples(
        mentions, ["comment_id", "ticker"], "stock_label", body_cols, test_start
    )
    text = concat_ws(" | ", *(col(f"texts.{name}") for name in body_cols))
    words = col("words")

    def extract_context(word: Column, index: Column) -> Column:
        spans = [
            concat_ws(
                " ", lit(str(span)), *(get(words, index + offset) for offset in span)
            )
            for span in CONTEXT_SPANS
        ]
        return when(word == col("symbol"), array(*spans))

    context_terms = flatten(array_compact(transform(words, extract_context)))
    uppercase_cols = {
        "words": tokens(ascii_upper(text)),
        "symbol": ascii_upper(col("ticker")),
    }
    return (
        examples.withColumns(uppercase_cols)
        .withColumn("terms", array_append(context_terms, col("ticker")))
        .drop("texts", *uppercase_cols)
    )


def train(
    examples: DataFrame, label_col: str, iterations: int = ITERATIONS
) -> PipelineModel:
    """Fit a model on the 'train' split.

    One example with no terms is added per class for add-one smoothing of the base rate. This keeps
    the model defined when one class is missing, and predicts 0.5 when both are.
    """
    labelled = examples.filter(col("data_split") == "train").select(
        "terms", (col(label_col) == 1).cast("double").alias("label")
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>").alias("terms"),
        col("id").cast("double").alias("label"),
    )
    hashing = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS, binary=True
    )
    regression = LogisticRegression(
        regParam=L2_PENALTY, maxIter=iterations, standardization=False, tol=1e-4
    )
    return PipelineModel(
        [hashing, regression.fit(hashing.transform(labelled.unionByName(prior)))]
    )


def score(model: PipelineModel, examples: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col` and drop `terms`."""
    probability = vector_to_array(col("probability"))[1].alias(output_col)
    return model.transform(examples).select(
        *examples.drop("terms").columns, probability
    )


def _with_stance_terms(rows: DataFrame, text: Column) -> DataFrame:
    """Add unigrams and bigrams as `terms`. Bigrams distinguish 'no bubble' from 'bubble'."""
    words = col("words")
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    tokenised = rows.withColumn("words", tokens(ascii_upper(text)))
    return tokenised.withColumn("terms", concat(words, bigrams)).drop("words")


def _build_examples(
    mentions: DataFrame,
    keys: list[str],
    label_col: str,
    text_cols: Sequence[str],
    test_start: date,
) -> DataFrame:
    """Return one row per key with its label, time-based `data_split` and `texts` from one row."""
    split = (
        when(F.max(label_col).isNull(), "unlabelled")
        .when(
            F.min("created_utc") < timestamp_literal(start_of_day(test_start)), "train"
        )
        .otherwise("test")
    )
    return (
        mentions.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            split.alias("data_split"),
            F.max(label_col).alias(label_col),
            F.min(struct(*text_cols)).alias("texts"),
        )
    )
