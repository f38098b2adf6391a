"""Test model accuracy on held-out data and behaviour with little or no training data.

The forum comments in this module are synthetic.
"""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buzztape.models import grammar, nouns, wording
from buzztape.models.clusters import RATE_COLUMNS
from buzztape.models.tagger import train_tagger
from buzztape.operators import mood
from buzztape.operators.mentions import text_with_parent, build_ticker_dictionary
from buzztape.plans import learning
from buzztape.sources.model_store import latest_version
from buzztape.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.helpers import NOON, delivery, to_epoch_seconds, make_listings, mention

CLASSIFIERS = [
    pytest.param(
        learning.ticker_sense_model, "comment_id, ticker", "stock_label", id="sense"
    ),
    pytest.param(
        learning.comment_sentiment_model, "comment_id", "stance_label", id="stance"
    ),
]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(("job", "keys", "label"), CLASSIFIERS)
def test_classifiers_generalise_without_label_leakage(
    spark, sample_dir, tables, job, keys, label
):
    scored_df = job(spark, sample_dir)
    probability_col = scored_df.columns[-1]
    examples_sql = f"""
        SELECT {keys}, CASE WHEN max({label}) IS NULL THEN 'unlabelled'
                            WHEN min(created_utc) < '2021-01-27' THEN 'train' ELSE 'test'
                       END AS data_split, max({label}) AS {label}
        FROM stored_mentions WHERE {keys.replace(",", " ||")} IS NOT NULL GROUP BY {keys}
    """
    assert_matches_sql(scored_df.drop(probability_col), sample_dir, examples_sql)
    test_pdf = scored_df.where("data_split = 'test'").toPandas()
    assert area_under_roc(test_pdf[label], test_pdf[probability_col]) >= 0.85

    rows = read_rows(sample_dir, "stored_mentions")
    key_cols = keys.split(", ")
    test_keys = set(test_pdf[key_cols].itertuples(index=False))
    for row in rows:
        if (
            tuple(row[name] for name in key_cols) in test_keys
            and row[label] is not None
        ):
            row[label] = 1 - row[label]
    assert_rows(
        job(spark, tables(stored_mentions=rows)).drop(label),
        scored_df.drop(label).collect(),
    )


@pytest.mark.parametrize(("job", "keys", "label"), CLASSIFIERS)
def test_classifiers_score_all_rows_when_label_classes_are_missing(
    spark, tables, job, keys, label
):
    rows = [mention("AB", 1, comment_body="", created_utc=None), mention("A(", 2)]
    assert [row[-1] for row in job(spark, tables(stored_mentions=rows)).collect()] == [
        0.5,
        0.5,
    ]
    rows.append(mention("AB", 3, created_utc=datetime(2021, 1, 5), **{label: 0}))
    assert all(
        0 < row[-1] <= 0.51
        for row in job(spark, tables(stored_mentions=rows)).collect()
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir, tables):
    forecast_df = learning.order_volume_forecast(spark, sample_dir)
    for _, split in forecast_df.toPandas().groupby("data_split"):
        errors = (
            split[["predicted_level", "previous_level"]].sub(split.actual_level, axis=0)
            ** 2
        )
        assert (
            len(split) >= 200
            and errors.predicted_level.mean() < errors.previous_level.mean()
        )

    order_flow = read_rows(sample_dir, "order_flow")
    rollup = read_rows(sample_dir, "mention_rollup")
    for row in order_flow:
        if (
            row["process_datetime"] >= datetime(2021, 1, 28)
            and row["buy_order_quantity"]
        ):
            row["buy_order_quantity"] *= 9
    prior_rollup = [
        row for row in rollup if (row["stock_match_date"] or "") < "2021-01-28"
    ]
    perturbed_df = learning.order_volume_forecast(
        spark, tables(order_flow=order_flow, mention_rollup=prior_rollup)
    )
    expected_df, actual_df = (
        df.where("day <= '2021-01-28'").drop("actual_level")
        for df in (forecast_df, perturbed_df)
    )
    assert_rows(actual_df, expected_df.collect())


def test_forecast_falls_back_to_previous_day_without_training_data(
    spark, sample_dir, tables, tmp_path
):
    quantities = {"symbol": "AB", "buy_order_quantity": 5, "sell_order_quantity": 2}
    order_flow = [
        {"process_datetime": NOON + timedelta(day), **quantities} for day in (0, 1, 3)
    ]
    options = {"model_dir": f"{tmp_path}/model"}
    (row,) = learning.order_volume_forecast(
        spark, tables(order_flow=order_flow), **options
    ).collect()
    assert row.predicted_level == row.previous_level == pytest.approx(np.log(8))

    rescored = learning.order_volume_forecast(
        spark, sample_dir, retrain=False, **options
    ).collect()
    assert rescored and all(
        row.predicted_level == row.previous_level for row in rescored
    )


def test_tickers_are_assigned_to_nearest_centroid(spark, sample_dir):
    clusters_pdf = learning.ticker_chatter_clusters(spark, sample_dir).toPandas()
    centroids = clusters_pdf.groupby("cluster_id")[list(RATE_COLUMNS)].mean()
    distances = np.linalg.norm(
        clusters_pdf[list(RATE_COLUMNS)].to_numpy()[:, None] - centroids.to_numpy(),
        axis=2,
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(clusters_pdf.distance, distances.min(axis=1))


@pytest.mark.parametrize("points", [0, 1, 3, 4])
def test_cluster_count_is_capped_by_distinct_points(spark, tables, points):
    rollup = [
        {"ticker": f"T{point}{suffix}", "post_count": "10", "put_count": 1000**point}
        for point in range(points)
        for suffix in "ab"
    ]
    rollup += [
        {"ticker": "FEW", "post_count": "9"},
        {"ticker": "NONE", "post_count": "0"},
    ]
    actual = learning.ticker_chatter_clusters(
        spark, tables(mention_rollup=rollup)
    ).collect()
    assert sorted(row.cluster_id for row in actual) == sorted([*range(points)] * 2)


def test_tickers_in_same_sector_share_a_topic(spark, tables):
    sector_words = {
        "M": "copper ore smelter shaft".split(),
        "D": "vaccine dose clinic trial".split(),
    }
    rng = random.Random(0)
    rows = [
        mention(
            f"{sector}{n % 8}",
            (sector, n),
            comment_body=f"the market {rng.sample(words, 2)}",
        )
        for sector, words in sector_words.items()
        for n in range(200)
    ]
    topics_df = learning.discussion_topics(
        spark, tables(stored_mentions=rows), topic_count=2
    )
    top_topics = topics_df.where("topic_rank = 1").collect()
    assert len(top_topics) == 16
    assert all(
        set(row.top_words[:4]) == set(sector_words[row.ticker[0]]) for row in top_topics
    )
    assert learning.discussion_topics(spark, tables()).count() == 0


def test_topics_handle_rare_words_and_many_equally_frequent_words(spark, tables):
    tied_words = [
        "word" + "".join(suffix)
        for suffix in islice(product(ascii_lowercase, repeat=3), 700)
    ]
    rows = [mention("WIDE", n, comment_body=" ".join(tied_words)) for n in range(12)]
    rows += [mention("RARE", "r", comment_body="zirconium kiln")]
    rows += [mention("BUSY", f"b{n}", comment_body="copper ore") for n in range(3000)]
    topics_df = learning.discussion_topics(
        spark, tables(stored_mentions=rows), topic_count=3
    )
    top_topics = {
        row.ticker: row for row in topics_df.where("topic_rank = 1").collect()
    }
    assert top_topics["RARE"].ticker_words == ["kiln", "zirconium"]
    assert top_topics["WIDE"].topic_share > 0.5 and set(
        top_topics["WIDE"].top_words
    ) & set(tied_words)
    assert {"copper", "ore"} <= set(top_topics["BUSY"].top_words)


def test_tagger_accuracy_on_hand_labelled_out_of_lexicon_words(spark, tables):
    noun_examples = """the PLAN failed | my GAIN was small | a RIDE in the park | shares of ZINC fell
        | their CASH is gone | we talked about the TEAM | every STEP counts | FUEL is cheap
        | she bought GOLD yesterday | no HOPE for us | with CARE and luck | WELL has run dry
        | your LOAN will grow | the old SHIP sank | money for FOOD | that is a good DEAL
        | after LUNCH we left | its GROWTH slowed | he lost the RACE | two of our JOBS were cut"""
    non_noun_examples = """they will GROW quickly | this is very NICE | please SAVE your money
        | it moves so FAST | we should SWIM home | it is very TALL | they PLAN to sell
        | I HOPE you win | you can RIDE it | that looks SAFE | we don't CARE | he is too CALM
        | she wants to GAIN weight | never LEND them money | it was really COOL | FUEL the car
        | they are not WELL | we always WALK there | who OWNS it | a rather WILD idea"""
    labels = {noun_examples: True, non_noun_examples: False}
    cases = [
        (text.strip(), labels[group]) for group in labels for text in group.split("|")
    ]
    symbols = {word for text, _ in cases for word in re.findall("[A-Z]{3,}", text)}
    assert not symbols & {word.upper() for word in grammar.lexicon()}
    feed = [delivery(seq, text) for seq, (text, _) in enumerate(cases)]
    data_dir = tables(forum_comments=feed, ticker_listings=make_listings(*symbols))
    noun_seqs = {
        row.arrival_seq
        for row in learning.noun_tagged_mentions(spark, data_dir).collect()
    }
    misclassified = [
        seq for seq, (_, is_noun) in enumerate(cases) if is_noun != (seq in noun_seqs)
    ]
    assert len(misclassified) <= len(cases) // 10 and not noun_seqs & set(range(20, 27))


def test_corpus_usage_disambiguates_words_without_context(spark, tables):
    corpus = ["we will SOAR", "shares of ABC"] * 100
    cases = ["SOAR", "ABC", "word " * 1000 + "and $ABC"]
    feed = [delivery(seq, body) for seq, body in enumerate(cases + corpus)]
    data_dir = tables(forum_comments=feed, ticker_listings=make_listings("SOAR", "ABC"))
    actual_df = learning.noun_tagged_mentions(spark, data_dir).where(
        f"arrival_seq < {len(cases)}"
    )
    assert_rows(actual_df.select("arrival_seq", "ticker"), [(1, "ABC"), (2, "ABC")])


def test_scorecard_counts_examples_passing_each_filter(spark, tables, sample_dir):
    rows = [
        mention("PLAN", 1, comment_body="they PLAN to sell", stock_label=0),
        mention(
            "PLAN",
            2,
            comment_body="hm",
            submission_body="THE plan FAILED",
            stock_label=0,
        ),
        mention("PLAN", 2, comment_body="hm", stock_label=1),
        mention("TALL", 3, comment_body="it is very TALL"),
        mention(None, 4),
    ]
    word_lists = [
        {"list_name": "non_noun", "word": "TALL"},
        {"list_name": "skip_wide", "word": "PLAN"},
    ]
    assert_rows(
        learning.noun_gate_scorecard(
            spark, tables(stored_mentions=rows, word_lists=word_lists * 2)
        ),
        [
            ("PLAN", "word", 1, 1, 0, 0),
            ("PLAN", "stock", 1, 1, 0, 1),
            ("TALL", "unlabelled", 1, 0, 1, 0),
        ],
    )
    totals_pdf = (
        learning.noun_gate_scorecard(spark, sample_dir)
        .toPandas()
        .groupby("sense")
        .sum()
    )
    pass_rate = totals_pdf.tagger_kept / totals_pdf.examples
    assert pass_rate["stock"] > 0.85 and pass_rate["stock"] > pass_rate["word"]


def test_enrichment_adds_model_sentiment_and_supports_single_day_refresh(
    spark, tables, tmp_path
):
    train_time = datetime(2021, 1, 5)
    base_row = {"stock_match_date": "2021-01-05", "ticker": "AB"}
    newer_row = base_row | {"process_date": NOON}
    rollup = [
        base_row | {"post_count": "3", "avg_sentiment_score": "1", "end_popularity": 7},
        newer_row
        | {"post_count": "1", "avg_sentiment_score": "-1", "end_popularity": 2},
        base_row | {"post_count": "6"},
    ]
    rows = [
        mention(
            ticker,
            (ticker, n),
            comment_body=body,
            stance_label=label,
            created_utc=train_time,
        )
        for ticker, body, label in (("AB", "liftoff", 1), ("CD", "sinking", 0))
        for n in range(20)
    ]
    options = {"output_dir": f"{tmp_path}/rollup", "model_dir": f"{tmp_path}/model"}
    null_id_row = mention("EF", 0) | {"comment_id": None}
    initial_dir = tables(mention_rollup=rollup, stored_mentions=[*rows, null_id_row])
    ab, cd, ef = sorted(
        learning.rollup_mood_enrichment(spark, initial_dir, **options).collect()
    )
    assert ab[2:8] == (10, 0.5, None, 2, None, 20) and ab.model_sentiment > 0.8
    assert cd[2:8] == (None, None, None, None, None, 20) and cd.model_sentiment < -0.8
    assert ef[-2:] == (0, None)
    refresh_dir = tables(stored_mentions=rows[:3])
    assert_rows(
        learning.rollup_mood_enrichment(spark, refresh_dir, NOON.date(), **options),
        [ab, cd],
    )
    assert {path.name for path in (tmp_path / "model").iterdir()} == {"version=0"}


def test_context_determines_whether_symbol_is_noun(spark, tables):
    corpus = [
        "we will know it",
        "we can know more",
        "bought $ABC at 5",
        "sold $XYZ at 9",
    ] * 40
    cases = ["we ALL know it", "bought $ALL at 5", "ABC", "RH is down", "", None]
    feed = [delivery(seq, body) for seq, body in enumerate(cases + corpus)]
    data_dir = tables(forum_comments=feed, ticker_listings=make_listings("ALL", "ABC"))
    actual_df = learning.noun_tagged_mentions(spark, data_dir).where(
        f"arrival_seq < {len(cases)}"
    )
    assert_rows(actual_df.select("arrival_seq", "ticker"), [(1, "ALL"), (2, "ABC")])


def test_noun_probability_predicts_human_stock_labels(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "forum_comments")
    model = train_tagger(corpus_df, col("comment_body"))
    dictionary_df = build_ticker_dictionary(
        read_table(spark, sample_dir, "ticker_listings")
    )
    labelled_df = read_table(spark, sample_dir, "stored_mentions").dropna(
        subset="stock_label"
    )
    test_df = labelled_df.withColumnRenamed("ticker", "labelled_word")
    tagged_df = nouns.tag_symbols(test_df, text_with_parent(), dictionary_df, model)
    scored_pdf = tagged_df.where("ticker = labelled_word").toPandas()
    assert area_under_roc(scored_pdf.stock_label, scored_pdf.noun_probability) >= 0.7


def test_sentiment_model_handles_negation(spark, sample_dir, tmp_path):
    learning.comment_sentiment_model(spark, sample_dir, model_dir=str(tmp_path))
    model = PipelineModel.load(latest_version(spark, str(tmp_path)))
    texts = [
        "Bullish 🚀",
        "not a bargain at all",
        "no bubble here",
        "the bubble will pop",
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    scored_df = wording.score_stance(model, df, col("text"))
    assert [row.bullish_probability > 0.5 for row in scored_df.collect()] == [
        True,
        False,
        True,
        False,
    ]


def test_single_day_sentiment_scores_only_target_and_previous_day(spark, tables):
    def stub_scorer(df, text):
        assert_rows(df.select(text), [("AB 4",), ("AB 5",)])
        return df.withColumn("bullish_probability", lit(1.0))

    base_post = {"run_at": NOON, "board": "b", "hot_rank": 1}
    created_epochs = {
        day: to_epoch_seconds(datetime(2021, 1, day)) for day in range(1, 9)
    }
    posts = [
        base_post
        | {"item_id": str(day), "body": f"AB {day}", "ups": day, "created_epoch": epoch}
        for day, epoch in created_epochs.items()
    ]
    listings_df = read_table(spark, tables(hot_listings=posts), "hot_listings")
    dictionary_df = spark.createDataFrame([("AB",)], "ticker string")
    actual_df = mood.aggregate_fetched_sentiment(
        listings_df, dictionary_df, stub_scorer, date(2021, 1, 5)
    )
    assert_rows(actual_df, [(date(2021, 1, 5), "AB", 1, 1.0, 5, 6, 0.2)])


def test_fetched_items_are_deduplicated_and_grouped_by_creation_day(
    spark, tables, tmp_path
):
    def make_post(day, body, ups, fetch_day=20, rank=1):
        created_epoch = to_epoch_seconds(datetime(2021, 1, day, 23))
        fields = {
            "item_id": f"k{day}",
            "body": body,
            "ups": ups,
            "created_epoch": created_epoch,
        }
        return {
            "run_at": datetime(2021, 1, fetch_day, 5),
            "board": "b",
            "hot_rank": rank,
            **fields,
        }

    train_time = datetime(2021, 1, 2)
    rollup_row = {
        "stock_match_date": "2021-01-05",
        "post_count": "2",
        "avg_sentiment_score": "0.25",
    }
    posts = [
        make_post(4, "AB will soar", 9, rank=11),
        make_post(5, "AB puts", 2, 6),
        make_post(5, "AB puts", 14),
    ]
    data_dir = tables(
        hot_listings=posts + posts,
        stored_mentions=[
            mention(
                "AB",
                (body, n),
                comment_body=body,
                stance_label=label,
                created_utc=train_time,
            )
            for label, body in enumerate(["puts", "will soar"])
            for n in range(20)
        ],
        ticker_listings=make_listings("AB"),
        mention_rollup=[
            rollup_row | {"ticker": x, "end_popularity": 7} for x in ("AB", "CD", None)
        ],
    )
    learning.rollup_sentiment_popularity(spark, data_dir, output_dir=str(tmp_path))
    computed_cols = (
        F.round("avg_sentiment_score"),
        "end_popularity",
        "popularity_change",
    )
    feed_cols = ("feed_avg_sentiment_score", "feed_end_popularity")
    assert_rows(
        spark.read.parquet(str(tmp_path)).select(
            "day", "ticker", *computed_cols, *feed_cols
        ),
        [
            (date(2021, 1, 4), "AB", 1.0, 10, None, None, None),
            (date(2021, 1, 5), "AB", -1.0, 15, 0.5, 0.25, 7),
            (date(2021, 1, 5), "CD", None, None, None, 0.25, 7),
        ],
    )
