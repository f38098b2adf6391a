"""Tests for sentence segmentation and part-of-speech tagging. Inline texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract_all,
    size,
    spark_partition_id,
    split,
    transform,
)

from buzztape.functions.text import TOKEN
from buzztape.models import grammar, hmm, nouns
from buzztape.models.sentences import SentenceModel, train_sentence_model
from buzztape.models.tagger import Tagger, train_tagger
from buzztape.operators.comments import is_valid, with_parents
from buzztape.operators.mentions import ACTION_COUNTS, ACTIONS, FLUSH_SIZE
from buzztape.plans import files, learning, streams
from buzztape.sources.model_store import latest_version
from buzztape.sources.tables import read_table
from tests.compare import assert_rows
from tests.helpers import delivery, evaluate, make_listings, get_physical_plan

# Expected values delimit tokens with spaces and sentences with pipes.
EXPECTED_TOKENIZATIONS = {
    "Zorel Inc. fell at 9:30. We sold!": "Zorel Inc. fell at 9:30 . | We sold !",
    "I like Zorel Inc. We bought 3.5 lots.": "I like Zorel Inc. | We bought 3.5 lots .",
    "Dr. Who can't, and I DON'T": "Dr. Who ca n't , and I DO N'T",
    "It's Ann’s café... isn’t it?! Yes": "It 's Ann ’s café ... | is n’t it ? ! | Yes",
    'He said "sell." Then (NYSE:BRK.B) rose': 'He said " sell . " | Then ( NYSE : BRK.B ) rose',
    "the U.S. market, e.g. $1,204.50": "the U.S. market , e.g. $ 1,204.50",
    "one\r\ntwo \n \n three ": "one | two | three",
    "well-known née 👩🏽\u200d🚀🚀 да": "well-known née 👩🏽\u200d🚀 🚀 да",
    "上がる。買う": "上がる 。 | 買う",
    "  \u3000\n": "",
    "": "",
}

# Nouns are labeled with a trailing slash.
UNKNOWN_WORDS = [
    "we switched to ZVQX/ after a HUGE loss/",
    "a NICE day/",
    "stocks/ GROW slowly",
    "my pick/ is GME/",
    "I switched to TSLA/",
    "we should SWIM home/",
    "it is very TALL",
    "they PLAN to sell",
    "the PLAN/ failed",
]
LABELED_SENTENCES = """
    the board/ approved a modest dividend/ on Friday/ | my brother/ thinks the rally/ will fade
    | investors/ dumped their bonds/ after the announcement/ | she never checks her portfolio/
    | those margins/ look terrible | we trimmed the position/ and paid the tax/
    | a sudden shortage/ of copper/ hurt the miners/ | he is waiting for a better entry/
    | they raised guidance/ but the shares/ barely moved | nobody knows why the deal/ collapsed
    | I would rather keep my cash/ | revenue/ doubled while costs/ stayed flat
    | the new factory/ opens in March/ | you should read the filing/ before you buy
    | it was a painful lesson/ | analysts/ expect weak demand/ for trucks/
    | our broker/ halted the symbol/ twice | this chart/ is ugly but the business/ is solid
    | did you see the volume/ on that spike/ ? | patience/ pays when the crowd/ panics
""".split("|")


@pytest.fixture(scope="module")
def sample_tags(spark, sample_dir, tmp_path_factory) -> tuple[list, str]:
    """Train on the sample data and return its tagged sentences and the model directory."""
    model_dir = str(tmp_path_factory.mktemp("tagger"))
    return (
        learning.comment_sentence_tags(spark, sample_dir, model_dir).collect(),
        model_dir,
    )


@pytest.fixture(scope="module")
def nouns_in(spark, sample_tags):
    """Return a function that uses the sample model to predict whether each token is a noun."""
    model = Tagger.load(latest_version(spark, sample_tags[1]))

    def predict_nouns(texts: list[str]) -> list[list[bool]]:
        df = spark.createDataFrame(enumerate(texts), "number int, text string")
        tagged = model.tag_sentences(df, "text").orderBy("number").collect()
        return [[tag in grammar.NOUN_TAGS for tag in row.tags] for row in tagged]

    return predict_nouns


def parse_labels(sentences: list[str]) -> list[list[bool]]:
    return [[word.endswith("/") for word in sentence.split()] for sentence in sentences]


def generate_random_texts(count: int) -> list[str]:
    """Generate random strings that exercise the sentence and token boundary rules."""
    words = "PLAN plan A a the We Inc Dr U.S. n't don 's 3 5 café 🚀 BRK.B".split()
    fragments = [*words, *" " * 8, *".!?,:()-'’\"\n\r\t\v\x85\xa0\u3000\u0301。」…"]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def test_viterbi_and_forward_backward_match_brute_force():
    rng, num_states = np.random.default_rng(0), 3
    lengths = np.array([3, 1, 5, 2, 5])
    weights = rng.random(5)
    transitions = rng.dirichlet(np.ones(num_states + 1), num_states + 1)
    emissions = rng.random((lengths.sum(), num_states))
    best_states = []
    likelihoods = []
    posteriors = []
    counts = np.zeros_like(transitions)
    for sequence, weight in zip(np.split(emissions, np.cumsum(lengths)[:-1]), weights):
        paths = np.array(list(product(range(num_states), repeat=len(sequence))))
        padded_paths = np.pad(paths, [(0, 0), (1, 1)], constant_values=num_states)
        state_pairs = padded_paths[:, :-1], padded_paths[:, 1:]
        path_probs = transitions[state_pairs].prod(axis=1) * sequence[
            np.arange(len(sequence)), paths
        ].prod(axis=1)
        best_states += list(paths[path_probs.argmax()])
        likelihoods.append(path_probs.sum())
        posteriors += [
            np.bincount(column, path_probs) / path_probs.sum() for column in paths.T
        ]
        np.add.at(counts, state_pairs, weight * path_probs[:, None] / path_probs.sum())
    actual = hmm.Posteriors(transitions, emissions, lengths)
    assert list(hmm.best_states(transitions, emissions, lengths)) == best_states
    assert np.allclose(actual.log_likelihood, np.log(likelihoods))
    assert np.allclose(actual.states, posteriors)
    assert np.allclose(actual.transition_counts(weights), counts)


def test_state_pruning_preserves_viterbi_paths():
    rng = np.random.default_rng(0)
    transitions = grammar.transitions()
    lengths = rng.integers(1, 40, 400)
    tag_probs = grammar.compute_tag_probabilities(sorted(grammar.lexicon()))
    emissions = rng.choice(tag_probs, lengths.sum())
    sequences = np.split(emissions, np.cumsum(lengths)[:-1])
    unbatched_paths = [
        hmm.best_states(transitions, seq, np.array([len(seq)])) for seq in sequences
    ]
    assert list(hmm.best_states(transitions, emissions, lengths)) == list(
        np.concatenate(unbatched_paths)
    )


def test_tokenizer_fast_path_matches_full_rule_set(spark):
    model = SentenceModel()
    texts = [*generate_random_texts(3000), "a, b " * 20_000]

    def tokenize_with_all_rules(text):
        token_pattern = lit(rf"(?U)\G\s*+({model._token().partition('|')[2]})")
        segments = split(text, model._boundary())
        sentences = transform(
            segments, lambda segment: regexp_extract_all(segment, token_pattern)
        )
        return F.filter(sentences, lambda tokens: size(tokens) > 0)

    assert evaluate(spark, texts, model.cut) == evaluate(
        spark, texts, tokenize_with_all_rules
    )
    assert "split(" not in get_physical_plan(
        spark.range(1).select(model.cut(col("id").cast("string")))
    )


def test_lines_match_space_joined_sentence_tokens(spark):
    model = SentenceModel()
    texts = [
        *generate_random_texts(3000),
        *EXPECTED_TOKENIZATIONS,
        "a b " * 20_000,
        None,
    ]
    expected = [
        list(map(" ".join, sentences))
        for sentences in evaluate(spark, texts, model.cut)
    ]
    assert evaluate(spark, texts, model.lines) == expected


def test_symbol_filtered_tagging_matches_full_text_tagging(spark, sample_tags):
    model = Tagger.load(latest_version(spark, sample_tags[1]))
    symbols = ["PLAN", "A", "\u3000"]
    df = spark.createDataFrame(
        enumerate([*generate_random_texts(500), ""]), "number int, text string"
    )
    full_rows, filtered_rows = (
        model.with_nouns(df, col("text"), x).collect() for x in (None, symbols)
    )
    for full_row, filtered_row in zip(
        sorted(full_rows), sorted(filtered_rows), strict=True
    ):
        matched_symbols = set(full_row.search_tokens) & set(symbols)
        for name in ("is_noun", "noun_probability"):
            pairs = zip(full_row.search_tokens, full_row[name], strict=True)
            assert filtered_row[name] == [
                value if word.upper() in matched_symbols else None
                for word, value in pairs
            ]


@pytest.mark.parametrize(
    "job", [learning.noun_tagged_mentions, learning.noun_tagged_actions]
)
def test_replies_to_one_parent_are_tagged_across_partitions(
    spark, tables, sample_tags, monkeypatch, job
):
    partition_counts = []
    original_with_nouns = Tagger.with_nouns

    def with_nouns_spy(model, df, *args, **kwargs):
        partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return original_with_nouns(model, df, *args, **kwargs)

    monkeypatch.setattr(Tagger, "with_nouns", with_nouns_spy)
    comment_rows = [
        delivery(seq, "shares of ZVQX", parent_id="0") for seq in range(100)
    ]
    data_dir = tables(
        forum_comments=comment_rows, ticker_listings=make_listings("ZVQX")
    )
    assert job(spark, data_dir, sample_tags[1]).count() == 100
    assert min(partition_counts) > 1


def test_tokenization_matches_hand_labeled_examples(spark):
    expected = [
        [sentence.split() for sentence in text.split("|") if sentence]
        for text in EXPECTED_TOKENIZATIONS.values()
    ]
    assert evaluate(spark, [*EXPECTED_TOKENIZATIONS, None], SentenceModel().cut) == [
        *expected,
        [],
    ]


def test_learns_abbreviations_and_sentence_starters_from_counts(spark):
    corpus = [
        "up five pct. over the week. ok",
        "Honestly a long week for all of us",
    ] * 40
    trained_model = train_sentence_model(
        spark.createDataFrame(zip(corpus), "text string")
    )
    text = "Down 3 pct. this week. Up 1 pct. Honestly fine"
    before, after = (
        evaluate(spark, [text], model.cut)[0]
        for model in (SentenceModel(), trained_model)
    )
    assert len(before) == 4
    assert list(map(" ".join, after)) == [
        "Down 3 pct. this week .",
        "Up 1 pct.",
        "Honestly fine",
    ]


def test_tagging_preserves_text_and_is_consistent_for_identical_bodies(
    spark, sample_dir, sample_tags
):
    sentences_by_seq = defaultdict(list)
    sentences_by_body = {}
    for row in sorted(sample_tags[0]):
        assert row.sentence_no == len(sentences_by_seq[row.arrival_seq]) + 1
        assert len(row.tokens) == len(row.tags) > 0 and set(row.tags) <= set(
            grammar.TAGS
        )
        sentences_by_seq[row.arrival_seq].append((row.tokens, row.tags))
    for row in (
        read_table(spark, sample_dir, "forum_comments").filter(is_valid()).collect()
    ):
        sentences = sentences_by_seq[row.arrival_seq]
        assert "".join("".join(tokens) for tokens, _ in sentences) == "".join(
            row.comment_body.split()
        )
        assert sentences_by_body.setdefault(row.comment_body, sentences) == sentences


def test_unknown_words_are_tagged_by_context_regardless_of_case(nouns_in):
    uppercase_words = re.findall("[A-Z]{2,}", " ".join(UNKNOWN_WORDS))
    assert not {word.lower() for word in uppercase_words} & set(grammar.lexicon())
    texts = [sentence.replace("/", "") for sentence in UNKNOWN_WORDS]
    case_variants = [*texts, *map(str.upper, texts), *map(str.lower, texts)]
    assert nouns_in(case_variants) == parse_labels(UNKNOWN_WORDS) * 3


def test_trading_terms_after_ticker_are_tagged_as_nouns(nouns_in):
    phrases = ["ZVQX/ puts/", "ZVQX/ calls/ for Friday/", "ZVQX/ earnings/ next week/"]
    assert nouns_in([phrase.replace("/", "") for phrase in phrases]) == parse_labels(
        phrases
    )


def test_accuracy_on_hand_tagged_sentences(nouns_in):
    labels = np.concatenate(parse_labels(LABELED_SENTENCES))
    predictions = np.concatenate(
        nouns_in([sentence.replace("/", "") for sentence in LABELED_SENTENCES])
    )
    assert predictions[labels].mean() >= 0.9 and predictions[~labels].mean() <= 0.1


def test_training_is_independent_of_partitioning(spark, tmp_path):
    corpus = ["we will glorp it", "the snark is here"] * 60
    df = spark.createDataFrame(zip(corpus), "text string")
    baseline, repartitioned = (
        train_tagger(df.repartition(n), col("text"), iterations=2) for n in (1, 5)
    )
    repartitioned.save(f"{tmp_path}/model")
    reloaded = Tagger.load(f"{tmp_path}/model")
    assert (baseline.sentences, baseline.rows) == (reloaded.sentences, reloaded.rows)
    assert np.allclose(baseline.chances, reloaded.chances)
    assert np.allclose(baseline.transitions, reloaded.transitions)
    top_tags = [
        grammar.STATES[baseline.chances[baseline.rows[x]].argmax()]
        for x in ("glorp", "snark")
    ]
    assert top_tags == ["VB", "NN"]
    for state_pair in pairwise(map(grammar.STATES.index, ("PRP", "MD", "VB"))):
        assert baseline.transitions[state_pair] > grammar.transitions()[state_pair]


def test_tag_text_table_preserves_passthrough_columns(spark, sample_tags, tmp_path):
    rows = [(1, "a dip " * 4000, "x"), (2, None, "x"), (3, "Go. Stop.", "x")]
    df = spark.createDataFrame(rows, "`row` int, `a.b` string, tags string")
    df.write.parquet(f"{tmp_path}/t")
    tagged = files.tag_text_table(spark, f"{tmp_path}/t", sample_tags[1], "a.b")
    assert tagged.columns == ["row", "sentence_no", "tokens", "tags"]
    tag_counts = tagged.select("row", "sentence_no", size("tags"))
    assert_rows(tag_counts, [(1, 1, 8000), (3, 1, 2), (3, 2, 2)])


def test_actions_are_counted_only_for_noun_mentions(
    spark, tables, sample_tags, tmp_path
):
    comment_rows = [
        delivery(1, "WHAT A DAY"),
        delivery(2, "they PLAN to sell (café: don't) my PLAN puts on the plan "),
        delivery(3, "the plan is dead, so dump the PLAN"),
        delivery(4, "calls $A", parent_id="1"),
        delivery(5, "pump $RH", created_epoch=None),
        delivery(6, "RH calls"),
        delivery(7, "shares of ZVQX"),
    ]
    data_dir = tables(
        forum_comments=comment_rows, ticker_listings=make_listings("A", "PLAN", "ZVQX")
    )
    for _ in range(2):
        evidence = learning.noun_tagged_actions(
            spark, data_dir, sample_tags[1], str(tmp_path)
        )
    day = date(2021, 1, 28)
    assert_rows(
        evidence,
        [
            (1, "A", day, [], False, None, 0),
            (2, "PLAN", day, [11, 15], True, "put", 2),
            (3, "PLAN", day, [2, 9], False, None, 0),
            (4, "A", day, [6], True, "call", 1),
            (5, "RH", None, [3], True, "pump", 1),
            (7, "ZVQX", day, [3], True, None, 0),
        ],
    )
    expected_totals = [
        ("A", 0, 1, 0, 0, day),
        ("PLAN", 2, 0, 0, 0, day),
        ("ZVQX", 0, 0, 0, 0, day),
    ]
    assert_rows(spark.read.parquet(str(tmp_path)), expected_totals)


def test_unicode_whitespace_inherits_tag_of_next_token(spark, sample_tags):
    model = Tagger.load(latest_version(spark, sample_tags[1]))
    df = spark.createDataFrame([("the \xa0  \u3000PLAN (failed) \xa0",)], "text string")
    tagged_row = model.with_nouns(df, col("text")).first()
    assert tagged_row.is_noun == [False, True, True, True, False, False]


def test_noun_mentions_passes_joined_sentences_to_udf(spark, tables, sample_tags):
    model = Tagger.load(latest_version(spark, sample_tags[1]))
    df = read_table(spark, tables(forum_comments=[delivery(1)]), "forum_comments")
    mentions = nouns.noun_mentions(
        with_parents(df), spark.sql("SELECT 'ZVQX' AS ticker"), model
    )
    (udf_node,) = (
        node
        for node in get_physical_plan(mentions).split("\n\n")
        if re.match(r"\S+ ArrowEval", node)
    )
    assert "lambdafunction(concat_ws(" in udf_node


def test_actions_search_tickers_once_and_skip_probabilities(spark, tables, sample_tags):
    model = Tagger.load(latest_version(spark, sample_tags[1]))
    df = read_table(spark, tables(forum_comments=[delivery(1)]), "forum_comments")
    tickers_df = spark.sql("SELECT 'ZVQX' AS ticker")
    text_col = col("comment_body")
    assert (
        get_physical_plan(
            nouns.noun_filtered_actions(df, text_col, tickers_df, model)
        ).count(TOKEN)
        == 1
    )
    assert (
        "noun_probability"
        not in model.with_nouns(df, text_col, probabilities=False).columns
    )


def test_stream_noun_collector_matches_batch_counts(
    spark, sample_dir, sample_tags, tmp_path
):
    valid_df = read_table(spark, sample_dir, "forum_comments").filter(is_valid())
    arrival_seqs = sorted(
        row.arrival_seq for row in valid_df.select("arrival_seq").collect()
    )
    flushed_seqs = arrival_seqs[: len(arrival_seqs) // FLUSH_SIZE * FLUSH_SIZE]
    flush_no_by_seq = {seq: n // FLUSH_SIZE + 1 for n, seq in enumerate(flushed_seqs)}
    counters = {}
    evidence = learning.noun_tagged_actions(spark, sample_dir, sample_tags[1]).filter(
        "kept"
    )
    for row in evidence.dropna(subset="publish_date").orderBy("arrival_seq").collect():
        key = flush_no_by_seq.get(row.arrival_seq), row.publish_date, row.ticker
        is_new_key = key not in counters
        counters.setdefault(key, Counter())[row.action] += row.action_count - is_new_key
    expected = [
        (*key, *(counter[x] for x in ACTIONS))
        for key, counter in counters.items()
        if key[0]
    ]
    options = streams.StreamOptions(output_dir=str(tmp_path))
    for _ in range(2):
        result = streams.stream_noun_collector(
            spark, sample_dir, options, model_dir=sample_tags[1]
        )
        counts = result.select(
            "flush_no", "publish_date", "ticker", *ACTION_COUNTS
        ).dropna()
        assert_rows(counts, expected)
