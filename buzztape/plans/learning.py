"""Jobs that train and apply models.

Jobs that take a `model_dir` save the model there as a new version and score with the saved copy.
When `retrain` is false, the job scores with the latest version from a previous run. Jobs without
that option train a model only if the directory has none.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull

from buzztape.functions.times import day_of, local_time
from buzztape.models import (
    clause_actions,
    clusters,
    forecast,
    lemmas,
    nouns,
    senses,
    topics,
    wording,
)
from buzztape.operators import mood
from buzztape.operators.comments import deduplicate_deliveries, is_valid, with_parents
from buzztape.operators.mentions import (
    action_sums,
    listed_symbols,
    text_with_parent,
    build_ticker_dictionary,
)
from buzztape.operators.rows import repartition_evenly
from buzztape.plans.common import read_comment_bodies, load_or_train_tagger
from buzztape.sources.model_store import has_version, latest_version, save_version
from buzztape.sources.sinks import read_output, replace_partitions
from buzztape.sources.tables import read_rollup, read_table, read_word_list
from buzztape.sources.workspace import job_folder, stage

# Examples on or after these dates are held out as the test set.
DEFAULT_COMMENT_TEST_DAY = date(2021, 1, 27)
DEFAULT_ORDER_TEST_DAY = date(2021, 1, 25)


def ticker_sense_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_COMMENT_TEST_DAY,
    model_dir: str | None = None,
    retrain: bool = True,
    iterations: int = wording.ITERATIONS,
) -> DataFrame:
    """Train a classifier to distinguish tickers from ordinary words, and score each match."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    examples = stage(wording.sense_examples(mentions, test_from)).rows
    path = job_folder(spark, "ticker_sense_model", model_dir)
    if retrain:
        save_version(spark, wording.train(examples, "stock_label", iterations), path)
    model = PipelineModel.load(latest_version(spark, path))
    return wording.score(model, examples, "stock_probability")


def comment_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_COMMENT_TEST_DAY,
    model_dir: str | None = None,
    retrain: bool = True,
    iterations: int = wording.ITERATIONS,
) -> DataFrame:
    """Train a bullish/bearish classifier on labelled comments, and score every comment."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    examples = stage(wording.stance_examples(mentions, test_from)).rows
    path = job_folder(spark, "comment_sentiment_model", model_dir)
    if retrain:
        save_version(spark, wording.train(examples, "stance_label", iterations), path)
    model = PipelineModel.load(latest_version(spark, path))
    return wording.score(model, examples, "bullish_probability")


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: date = DEFAULT_ORDER_TEST_DAY,
    model_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict each symbol's next-day retail order volume from past orders and mentions."""
    order_flow = read_table(spark, data_dir, "order_flow")
    rollup = read_rollup(spark, data_dir)
    examples = stage(forecast.build_order_examples(order_flow, rollup, test_from)).rows
    path = job_folder(spark, "order_volume_forecast", model_dir)
    if retrain:
        save_version(spark, forecast.train(examples), path)
    return forecast.predict(
        LinearRegressionModel.load(latest_version(spark, path)), examples
    )


def ticker_chatter_clusters(
    spark: SparkSession, data_dir: str, cluster_count: int = 4
) -> DataFrame:
    """Cluster tickers by their put, call, pump and dump mention rates."""
    rates = clusters.compute_action_rates(read_rollup(spark, data_dir))
    return clusters.cluster(rates, cluster_count)


def discussion_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 10
) -> DataFrame:
    """Extract topics from each ticker's comments to explain why it is being discussed."""
    return topics.ticker_topics(
        read_table(spark, data_dir, "stored_mentions"), topic_count
    )


def comment_sentence_tags(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Train a sentence segmenter and part-of-speech tagger, then apply them to every comment.

    Other jobs that detect nouns reuse the model saved here when given the same `model_dir`.
    """
    bodies = read_comment_bodies(spark, data_dir)
    return load_or_train_tagger(bodies, model_dir, retrain).tag_sentences(
        bodies, "comment_body"
    )


def comment_lemmas(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Learn the lemma of every (word, part of speech) pair in the comments."""
    bodies = read_comment_bodies(spark, data_dir)
    sentences = load_or_train_tagger(bodies, model_dir).tag_sentences(
        bodies, "comment_body"
    )
    return lemmas.learn_lemmas(sentences)


def clause_ticker_actions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count put, call, pump and dump mentions by lemma and clause, separating out negations.

    Returns one row per day and ticker. Comments are deduplicated to their first delivery and read
    in full, without their parent. Comments with no id or timestamp are dropped.
    """
    valid_deliveries = read_table(spark, data_dir, "forum_comments").filter(is_valid())
    day = day_of(local_time(col("created_epoch"))).alias("publish_date")
    comments = repartition_evenly(
        deduplicate_deliveries(valid_deliveries, day, "comment_body").dropna(),
        "comment_id",
    )
    model = load_or_train_tagger(read_comment_bodies(spark, data_dir), model_dir)
    sentences = stage(model.tag_sentences(comments, "comment_body")).rows
    action_forms = clause_actions.get_action_forms(lemmas.learn_lemmas(sentences))
    dictionary = build_ticker_dictionary(read_table(spark, data_dir, "ticker_listings"))
    return clause_actions.daily_counts(
        clause_actions.extract_actions(sentences, dictionary, action_forms)
    )


def noun_tagged_actions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count put, call, pump and dump mentions only next to tickers tagged as nouns.

    Totals per day and ticker overwrite their day partitions in `output_dir`. Returns the detail
    rows: one per delivery and listed token, whether or not it passed the noun filter.
    """
    model = load_or_train_tagger(read_comment_bodies(spark, data_dir), model_dir)
    dictionary = build_ticker_dictionary(read_table(spark, data_dir, "ticker_listings"))
    records = with_parents(
        read_table(spark, data_dir, "forum_comments"), fields=("body",)
    ).select(
        "arrival_seq",
        day_of("created_utc").alias("publish_date"),
        text_with_parent().alias("text"),
    )
    actions = nouns.noun_filtered_actions(
        repartition_evenly(records, "arrival_seq"), col("text"), dictionary, model
    )
    details = stage(actions.drop("text")).rows
    totals = (
        details.filter(col("kept") & isnotnull("publish_date"))
        .withColumnRenamed("action_count", "occurrences")
        .groupBy("publish_date", "ticker")
        .agg(*action_sums())
    )
    path = job_folder(spark, "noun_tagged_actions", output_dir)
    replace_partitions(totals, path, "publish_date", asked=records)
    return details.select(
        "arrival_seq", "ticker", *details.drop("arrival_seq", "ticker").columns
    )


def noun_tagged_mentions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the tickers that a part-of-speech model tags as nouns in context.

    Returns one row per delivery and ticker. `occurrences` counts the uses tagged as nouns, and
    `noun_probability` is the maximum among them. Comment and parent bodies are not truncated.
    """
    deliveries = read_table(spark, data_dir, "forum_comments")
    model = load_or_train_tagger(read_comment_bodies(spark, data_dir), model_dir)
    dictionary = build_ticker_dictionary(read_table(spark, data_dir, "ticker_listings"))
    records = with_parents(deliveries, fields=("body",), whole_bodies=True)
    return (
        nouns.tag_symbols(
            repartition_evenly(records, "arrival_seq"),
            text_with_parent(),
            dictionary,
            model,
        )
        .filter("is_noun")
        .groupBy("arrival_seq", "ticker", "comment_id", "created_utc")
        .agg(
            count("*").cast("int").alias("occurrences"),
            F.max("noun_probability").alias("noun_probability"),
        )
    )


def noun_gate_scorecard(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the noun filter and the curated word lists against manual labels."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    model = load_or_train_tagger(mentions.select("comment_body").distinct(), model_dir)
    list_names = {"list_kept": "non_noun", "skip_kept": "skip_wide"}
    word_lists = {
        column: read_word_list(spark, data_dir, name)
        for column, name in list_names.items()
    }
    return nouns.evaluate_noun_filter(mentions, model, word_lists)


def sense_gated_mentions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract stock mentions by word-sense disambiguation, without labels or a word list.

    Returns one row per delivery and ticker used as a stock in the full comment or parent body.
    """
    dictionary = listed_symbols(read_table(spark, data_dir, "ticker_listings"))
    model = _load_or_train_sense_model(
        read_comment_bodies(spark, data_dir), dictionary, model_dir
    )
    deliveries = read_table(spark, data_dir, "forum_comments")
    records = with_parents(deliveries, fields=("body",), whole_bodies=True)
    keys = ["arrival_seq", "comment_id", "created_utc"]
    predictions = model.judge(
        records.select(*keys, _explode_bodies()), keys, dictionary
    )
    return predictions.filter(col("stock_uses") > 0)


def sense_gate_scorecard(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the word-sense filter against manual labels, which are not used in training."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    dictionary = stage(mentions.select("ticker").dropna().distinct()).rows
    model = _load_or_train_sense_model(
        mentions.select("comment_body").distinct(), dictionary, model_dir
    )
    texts = mentions.select(
        "comment_id", col("ticker").alias("stored"), _explode_bodies()
    ).dropna()
    stock_mentions = model.judge(
        texts.distinct(), ["comment_id", "stored"], dictionary
    ).filter((col("ticker") == col("stored")) & (col("stock_uses") > 0))
    word_lists = {"list_kept": read_word_list(spark, data_dir, "non_noun")}
    return nouns.evaluate_filter(mentions, stock_mentions, "model_kept", word_lists)


def word_list_review(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "non_noun",
    min_uses: int = 20,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest symbols to add to or remove from a list of ordinary words, based on their usage."""
    dictionary = listed_symbols(read_table(spark, data_dir, "ticker_listings"))
    bodies = read_comment_bodies(spark, data_dir)
    model = _load_or_train_sense_model(bodies, dictionary, model_dir)
    predictions = model.judge(
        bodies.withColumnRenamed("comment_body", "text"), [], dictionary
    )
    return senses.review_word_list(
        predictions, read_word_list(spark, data_dir, list_name), min_uses
    )


def rollup_sentiment_popularity(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Populate the daily rollup's sentiment and popularity from all fetched posts and comments.

    Sentiment is scored with the model from comment_sentiment_model. The external feed's values are
    kept in columns prefixed with feed_. The result is written to `output_dir`, where the reports
    can read it. If `day` is given, only that partition is overwritten.
    """
    path = job_folder(spark, "comment_sentiment_model", model_dir)
    if not has_version(spark, path):
        comment_sentiment_model(spark, data_dir, model_dir=path)
    score_fn = partial(
        wording.score_stance, PipelineModel.load(latest_version(spark, path))
    )
    dictionary = build_ticker_dictionary(read_table(spark, data_dir, "ticker_listings"))
    sentiment = mood.aggregate_fetched_sentiment(
        read_table(spark, data_dir, "hot_listings"), dictionary, score_fn, day
    )
    enriched = mood.with_fetched_sentiment(read_rollup(spark, data_dir), sentiment)
    return _write_day_partitions(
        enriched, day, job_folder(spark, "rollup_sentiment_popularity", output_dir)
    )


def rollup_mood_enrichment(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output_dir: str | None = None,
    model_dir: str | None = None,
    retrain: bool | None = None,
) -> DataFrame:
    """Store each ticker's predicted comment sentiment alongside the feed's score and popularity.

    The result is written to `output_dir` with the rollup's counts so the reports can read it. If
    `day` is given, only that partition is overwritten, by default reusing the model that scored
    the other days.
    """
    if retrain is None:
        retrain = not (day and model_dir and has_version(spark, model_dir))
    scores = comment_sentiment_model(
        spark, data_dir, model_dir=model_dir, retrain=retrain
    )
    mentions = read_table(spark, data_dir, "stored_mentions")
    enriched = mood.with_model_sentiment(read_rollup(spark, data_dir), mentions, scores)
    stored = _write_day_partitions(
        enriched, day, job_folder(spark, "rollup_mood_enrichment", output_dir)
    )
    return stored.select(
        *mood.KEYS,
        "post_count",
        *mood.SENTIMENT_COLUMNS,
        "scored_comments",
        "model_sentiment",
    )


def _load_or_train_sense_model(
    comments: DataFrame, dictionary: DataFrame, model_dir: str | None
) -> senses.SenseModel:
    """Load the latest sense model, first training one on the comments if none is saved."""
    spark = comments.sparkSession
    path = job_folder(spark, "symbol_senses", model_dir)
    if not has_version(spark, path):
        texts = comments.select(col("comment_body").alias("text"))
        save_version(spark, senses.train_sense_model(texts, dictionary), path)
    return senses.SenseModel.load(spark, latest_version(spark, path))


def _explode_bodies() -> Column:
    return explode(array("submission_body", "comment_body")).alias("text")


def _write_day_partitions(rows: DataFrame, day: date | None, path: str) -> DataFrame:
    """Overwrite the `day` partition, or every day in `rows`, and return the full table."""
    rows_to_write = rows.filter(col("day") == day) if day else rows
    replace_partitions(rows_to_write, path, "day", asked=[day] if day else [])
    return read_output(rows.sparkSession, path, rows.schema)
