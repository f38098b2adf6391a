"""Tests for lemmas, clause-level actions, and the action word audit. All comments are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest

from buzztape.models import clause_actions, lemmas
from buzztape.models.lemmas import learn_lemmas
from buzztape.plans import comments, learning
from buzztape.sources.workspace import stage
from tests.compare import assert_rows
from tests.helpers import delivery, make_listings, get_physical_plan

# word/tag/lemma cases that resolve without the lemma appearing in the corpus.
RULE_BASED_LEMMAS = """
    puts/NNS/put losses/NNS/loss rallies/NNS/rally boxes/NNS/box notes/NNS/note ties/NNS/tie
    hoping/VBG/hope hopping/VBG/hop putting/VBG/put called/VBD/call adding/VBG/add dying/VBG/die
    died/VBD/die tried/VBD/try agreed/VBD/agree squeezed/VBD/squeeze doubled/VBD/double
    buying/VBG/buy dumped/VBD/dump bought/VBD/buy 's/BE/be 's/HV/have 's/POS/'s seemed/VBL/seem
    women/NNS/woman thing/NN/thing news/NN/news going/VBG/go quoted/VBD/quote people/NNS/people
    decided/VBD/decide deleted/VBD/delete diluting/VBG/dilute gained/VBD/gain
""".split()

# The first spelling rule yields the wrong lemma for these, so they need corpus evidence.
CORPUS_BASED_LEMMAS = """
    movies/NNS/movie buses/NNS/bus wolves/NNS/wolf heroes/NNS/hero changed/VBD/change
    travelled/VBD/travel niches/NNS/niche welcomed/VBD/welcome
""".split()

FORMS = {"puts": "put", "calls": "call", "dump": "dump"}


def sentences(spark, texts: list[str]):
    tagged = ([token.split("/")[:2] for token in text.split()] for text in texts)
    rows = [(i, *map(list, zip(*tokens))) for i, tokens in enumerate(tagged)]
    return spark.createDataFrame(
        rows, "number int, tokens array<string>, tags array<string>"
    )


def collect_lemmas(spark, texts: list[str]) -> set[str]:
    return {
        "/".join(row[:3]) for row in learn_lemmas(sentences(spark, texts)).collect()
    }


def read(spark, texts: list[str]):
    tickers_df = spark.sql("SELECT 'ABC' AS ticker")
    return clause_actions.extract_actions(sentences(spark, texts), tickers_df, FORMS)


def reference_actions(text: str) -> list[tuple]:
    clauses, actions = [{}], []
    for pos, token in enumerate(text.split(), 1):
        if token in (",/,", "but/CC"):
            clauses.append({})
        else:
            clauses[-1][pos] = token.split("/")
    for clause in clauses:
        for pos in (pos for pos in clause if clause[pos] == ["ABC", "NNP"]):
            candidates = [
                i for i in clause if clause[i][0] in FORMS and abs(i - pos) <= 4
            ]
            action_pos = min(candidates, key=lambda i: (abs(i - pos), -i), default=None)
            negated = bool(action_pos) and ["no", "DT"] in map(
                clause.get, range(action_pos - 4, max(action_pos, pos))
            )
            actions.append(
                (pos, "ABC", action_pos and FORMS[clause[action_pos][0]], negated)
            )
    return actions


def test_lemmatizes_with_spelling_rules_only(spark):
    assert collect_lemmas(spark, [*RULE_BASED_LEMMAS, "PUTS/NNS 42/CD !/."]) == set(
        RULE_BASED_LEMMAS
    )


def test_corpus_disambiguates_candidate_stems(spark):
    assert not collect_lemmas(spark, CORPUS_BASED_LEMMAS) & set(CORPUS_BASED_LEMMAS)
    stems = [f"{entry.split('/')[2]}/NN" for entry in CORPUS_BASED_LEMMAS]
    distractors = ["hop/VB us/PRO hoping/VBG uses/VBZ"]
    result = collect_lemmas(spark, CORPUS_BASED_LEMMAS + stems + distractors)
    assert result >= {*CORPUS_BASED_LEMMAS, "hoping/VBG/hope", "uses/VBZ/use"}


def test_lemmas_include_occurrence_counts(spark):
    lemmas_df = learn_lemmas(
        sentences(spark, ["Dump/VB dumps/NNS dump/NN", "dumps/NNS"])
    )
    expected = [("dump", "VB", 1), ("dump", "NN", 1), ("dumps", "NNS", 2)]
    assert_rows(
        lemmas_df, [(word, tag, "dump", count, 2) for word, tag, count in expected]
    )
    assert clause_actions.get_action_forms(lemmas_df)["dumps"] == "dump"
    assert learn_lemmas(sentences(spark, [])).isEmpty()


def test_lowercasing_and_regex_filter_run_only_on_distinct_tokens(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        lemmas, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    assert collect_lemmas(spark, ["Puts/NNS PUTS/NNS 42/CD"]) == {"puts/NNS/put"}
    (explode_plan,) = (plan for plan in plans if "Generate" in plan)
    assert "lower(" not in explode_plan and "RLIKE" not in explode_plan


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_clause_actions_match_reference(request, session):
    rng = random.Random(0)
    tokens = "ABC/NNP ABC/VB puts/NNS calls/NNS dump/VB no/DT ,/, but/CC on/IN the/DT x/NN".split()
    texts = [
        " ".join(rng.choices(tokens, k=length)) for length in (*range(1, 60), 3000)
    ]
    expected = [
        (i, *action)
        for i, text in enumerate(texts)
        for action in reference_actions(text)
    ]
    assert_rows(read(request.getfixturevalue(session), texts), expected)


def test_action_extraction_does_not_shuffle(spark):
    assert "hashpartitioning" not in get_physical_plan(
        read(spark, ["ABC/NNP puts/NNS"])
    )


FEED = [
    delivery(1, "my computer says ZVQX"),
    delivery(2, "I bought puts on $ZVQX"),
    delivery(3, "we will never dump ZVQX"),
    delivery(4, "They pumped ZVQX. Calls are cheap."),
    delivery(5, "They pumped ZVQX. Calls are cheap.", comment_id="4"),
    delivery(6, "ZVQX puts", created_epoch=None),
    delivery(7, None),
]


def test_daily_counts_by_clause(spark, tables):
    data_dir = tables(forum_comments=FEED, ticker_listings=make_listings("ZVQX", "I"))
    expected = [(date(2021, 1, 28), "ZVQX", 4, 1, 0, 1, 0, 1)]
    assert_rows(learning.clause_ticker_actions(spark, data_dir), expected)


def test_comments_are_repartitioned_and_tagged_without_extra_staging(
    spark, tables, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        learning, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    learning.clause_ticker_actions(spark, tables(forum_comments=FEED))
    (tagging_plan,) = plans
    assert "REPARTITION_BY_NUM" in tagging_plan and "ArrowEvalPython" in tagging_plan


def test_audit_reports_matched_word_for_each_count(spark, tables):
    data_dir = tables(forum_comments=FEED, ticker_listings=make_listings("ZVQX"))
    assert_rows(
        comments.action_word_audit(spark, data_dir),
        [
            ("put", "COMPUTER", 1, 1, 0.5, False),
            ("put", "PUTS", 1, 1, 0.5, True),
            ("dump", "DUMP", 1, 1, 1.0, True),
            ("pump", "PUMPED", 2, 1, 1.0, True),
        ],
    )
