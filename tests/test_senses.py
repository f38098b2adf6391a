"""Tests for unsupervised disambiguation of tickers and ordinary words, using synthetic comments."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest

from buzztape.models import senses
from buzztape.plans import learning
from tests.compare import assert_rows
from tests.helpers import delivery, make_listings

STOCKS = ["ZVQX", "KRT", "BLM", "QQD"]
WORDS = ["CASH", "PLAN", "TEAM"]
JARGON = "YOLO"
SYMBOLS = [*STOCKS, *WORDS, JARGON]
STOCK_TEMPLATES = [
    "{} earnings next week",
    "bought shares of {} today",
    "sold my {} calls",
    "$ {} is up",
]
WORD_TEMPLATES = ["no {} needed haha", "on the {} thing lol", "what a {} kind of day"]
SAMPLE_TEXTS = [
    *(template.format(symbol) for template, symbol in product(STOCK_TEMPLATES, STOCKS)),
    *(
        template.format(symbol)
        for template, symbol in product(WORD_TEMPLATES, [*WORDS, JARGON])
    ),
    *["the team has a plan for the cash"] * 9,
    "$ CASH is up",
    "bought shares of CASH today",
]


def compute_reference_probabilities(texts: list[str]) -> list[float]:
    """Run expectation maximisation in pure Python on texts with whitespace-separated tokens."""
    token_counts, contexts = Counter(" ".join(texts).split()), []
    for text in texts:
        padded = [None, None, *text.split(), None, None]
        positions = (pos for pos, word in enumerate(padded) if word in SYMBOLS)
        contexts += (tuple(padded[pos - 2 : pos + 3]) for pos in positions)
    stock_probs = {
        context: context[1] == "$"
        or token_counts[context[2].lower()] <= token_counts[context[2]]
        for context in contexts
    }
    for _ in range(senses.ITERATIONS + 1):
        prior, stock_counts, word_counts = (
            (sum(stock_probs.values()) + 1) / (len(stock_probs) + 2),
            Counter(),
            Counter(),
        )
        for context, prob in stock_probs.items():
            stock_counts.update(dict.fromkeys(enumerate(context), prob))
            word_counts.update(dict.fromkeys(enumerate(context), 1 - prob))
        for context in stock_probs:
            ratios = (
                (stock_counts[feature] + prior) / (word_counts[feature] + 1 - prior)
                for feature in enumerate(context)
            )
            odds = math.prod(ratios) * ((1 - prior) / prior) ** (len(context) - 1)
            stock_probs[context] = odds / (1 + odds)
    return [stock_probs[context] for context in contexts]


def test_model_matches_reference_implementation_without_broadcasts(large_spark):
    texts = [*SAMPLE_TEXTS, *[SAMPLE_TEXTS[0]] * 20]
    texts_df = large_spark.createDataFrame(
        enumerate([*texts, None, ""]), "number int, text string"
    )
    tickers_df = large_spark.createDataFrame(zip(SYMBOLS), "ticker string")
    predictions = senses.train_sense_model(texts_df, tickers_df).judge(
        texts_df, ["number"], tickers_df
    )
    actual = [row.stock_probability for row in sorted(predictions.collect())]
    assert actual == pytest.approx(compute_reference_probabilities(texts), abs=1e-6)


def test_model_disambiguates_symbol_and_suggests_word_list_changes(
    spark, tables, tmp_path
):
    comments = [delivery(seq, text) for seq, text in enumerate(SAMPLE_TEXTS)]
    comments.append(
        delivery(100, "no CASH needed haha", parent_id=str(len(SAMPLE_TEXTS) - 1))
    )
    data_dir = tables(
        forum_comments=comments,
        ticker_listings=make_listings(*SYMBOLS),
        word_lists=[
            {"list_name": "non_noun", "word": word} for word in (*WORDS, "KRT", "KRT")
        ],
    )
    mentions = learning.sense_gated_mentions(spark, data_dir, str(tmp_path)).collect()
    assert Counter(row.ticker for row in mentions) == {
        **dict.fromkeys(STOCKS, 4),
        "CASH": 3,
    }
    assert [
        (row.uses, row.stock_uses) for row in mentions if row.arrival_seq == 100
    ] == [(2, 1)]
    review = learning.word_list_review(
        spark, data_dir, min_uses=3, model_dir=str(tmp_path)
    )
    suggestions = review.dropna().select("ticker", "misjudged_uses", "advice")
    assert_rows(suggestions, [(JARGON, 3, "add"), ("KRT", 4, "remove")])
    assert [path.name for path in tmp_path.iterdir()] == ["version=0"]


def test_model_accuracy_on_held_out_labels(spark, sample_dir):
    scorecard = learning.sense_gate_scorecard(spark, sample_dir)
    totals = scorecard.groupBy("sense").sum("examples", "model_kept").collect()
    positive_rates = {sense: count / examples for sense, examples, count in totals}
    assert positive_rates["stock"] > 0.9 and positive_rates["word"] < 0.2
