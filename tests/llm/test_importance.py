"""Test importance weights against a reference, and the distribution of Gumbel top-k samples."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from buzztape.llm.documents import deterministic_uniform
from buzztape.llm.importance import resample
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
    words_of,
)


def log_weights(
    raw: list[str], target: list[str], num_buckets: int
) -> dict[str, float]:
    """Compute each raw text's log weight, assuming no unigram or bigram hash collisions."""

    def extract_features(text):
        return [*words_of(text), *pairwise(words_of(text))]

    raw_counts, target_counts = (
        Counter(f for text in x for f in extract_features(text)) for x in (raw, target)
    )

    def likelihood_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return (
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    return {
        text: sum(
            math.log(likelihood_ratio(feature)) for feature in extract_features(text)
        )
        for text in set(raw)
    }


def test_weights_and_ranks_match_reference(spark):
    rng = random.Random(0)
    raw, target = (
        [
            " ".join(rng.choices("abcde", word_weights, k=rng.randint(1, 30)))
            for _ in range(300)
        ]
        for word_weights in ([1] * 5, [5, 3, 1, 1, 0])
    )
    weights = log_weights(raw, target, 100_000)
    sample = resample(
        table(spark, make_document_rows(raw)),
        table(spark, make_document_rows(target)),
        0.2,
        100_000,
    )
    rows = sample.withColumn(
        "luck", deterministic_uniform("doc_id", "text_hash", lit(0))
    ).collect()
    assert all(
        row.log_weight == pytest.approx(weights[raw[row.doc_id]]) for row in rows
    )
    rows.sort(key=lambda row: math.log(-math.log(row.luck)) - weights[raw[row.doc_id]])
    assert [(row.rank, row.kept) for row in rows] == [
        (rank, rank <= 60) for rank in range(1, 301)
    ]


def test_samples_in_proportion_to_likelihood_ratio_weights(spark):
    raw = ["a b"] * 10_000 + ["a c"] * 10_000
    target = ["a b"] * 4000 + ["a c"] * 2000
    num_buckets = 999
    weights = {
        text: math.exp(weight)
        for text, weight in log_weights(raw, target, num_buckets).items()
    }
    docs = table(spark, make_document_rows(raw))
    target_docs = table(spark, make_document_rows(target))
    rows = resample(docs, target_docs, 0.05, num_buckets).collect()
    assert all(
        row.log_weight == pytest.approx(math.log(weights[raw[row.doc_id]]))
        for row in rows
    )
    sample_counts = Counter(raw[row.doc_id] for row in rows if row.kept)
    assert sample_counts.total() == 1000
    assert sample_counts["a b"] / 1000 == pytest.approx(
        weights["a b"] / sum(weights.values()), abs=0.04
    )


def test_selects_unseen_texts_similar_to_target(spark):
    rng = random.Random(0)
    docs = make_document_rows(
        [generate_text(rng, 80, "en" if i % 2 else "de") for i in range(200)]
    )
    target = make_document_rows([generate_text(rng, 80) for _ in range(300)])
    sample = (
        resample(table(spark, docs), table(spark, target), 0.5).filter("kept").collect()
    )
    assert sorted(row.doc_id for row in sample) == list(range(1, 200, 2))


def test_handles_edge_cases_regardless_of_row_order(spark):
    rows = make_edge_case_rows()
    target = table(spark, make_edge_case_rows()[7:])
    sample = resample(table(spark, rows), target, 0.5).collect()
    assert sorted(row.rank for row in sample if row.n_words) == list(range(1, 11))
    assert all(row.rank is row.log_weight is None for row in sample if not row.n_words)
    assert sum(row.kept for row in sample) == len(rows) // 2
    assert_rows(resample(table(spark, rows[::-1]), target, 0.5), sample)


def test_handles_empty_input_and_empty_target(spark):
    empty_df = table(spark, [])
    docs = table(spark, make_document_rows(["a", "b c"]))
    assert resample(empty_df, docs, 0.5).collect() == []
    sample = resample(docs, empty_df, 0.5)
    assert_rows(sample.select("log_weight", "kept"), [(0.0, True), (0.0, False)])
