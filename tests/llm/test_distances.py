"""Test distances computed from contingency tables against textbook formulas on synthetic data."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest

from buzztape.llm.distances import MEASURES, compute_source_distances
from tests.llm.corpus import table

WORDS = list("abcdefghijkl")


def reference_distances(p: np.ndarray, q: np.ndarray) -> dict[str, float]:
    mixture = (p + q) / 2
    return {
        "total_variation": np.abs(p - q).sum() / 2,
        "squared_hellinger": 1 - np.sqrt(p * q).sum(),
        "jensen_shannon": (p @ np.log2(p / mixture) + q @ np.log2(q / mixture)) / 2,
        "kullback_leibler": p @ np.log2(p / q),
    }


def test_each_measure_matches_reference_formula(spark):
    rng = random.Random(0)
    source_words = {
        source: rng.choices(WORDS, [rng.random() for _ in WORDS], k=900)
        for source in "xyz"
    }
    rows = [
        (1, " ".join(words), "en", source) for source, words in source_words.items()
    ]
    rows += [(2, None, "en", None), (3, "", None, "x"), (4, "42", None, "y")]
    counts = {
        source: np.array([source_words.get(source, []).count(x) + 5 for x in WORDS])
        for source in source_words
    }
    probs = {
        source: freqs / freqs.sum()
        for source, freqs in {**counts, "": np.ones(len(WORDS))}.items()
    }
    expected = {
        ("", *pair, measure): 0.0 for pair in permutations("xy") for measure in MEASURES
    }
    for left, right in permutations(probs, 2):
        for measure, value in reference_distances(probs[left], probs[right]).items():
            expected["en", left, right, measure] = value
    actual = compute_source_distances(table(spark, rows), min_documents=1).collect()
    assert {row[:4]: row.value for row in actual} == pytest.approx(expected, abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_distances(table(spark, [])).isEmpty()
