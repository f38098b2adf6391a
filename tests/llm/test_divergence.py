"""Test the source divergence audit against a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from buzztape.llm import divergence
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, table, words_of

MIN_DOCUMENTS = 3


def reference_term_counts(rows: list[tuple]) -> dict[str, dict[str, dict[str, int]]]:
    """Count terms by language and source, keeping those in enough of the language's documents."""
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", " ".join(words_of(text)))
        doc_freqs[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    vocab = {
        lang: [t for t, n in doc_freqs[lang].items() if n >= MIN_DOCUMENTS]
        for lang in counts
    }
    return {
        lang: {
            source: {term: freqs[term] for term in vocab[lang]}
            for source, freqs in by_source.items()
        }
        for lang, by_source in counts.items()
    }


def shares(counts: dict[str, int]) -> dict[str, int]:
    smoothed_total = sum(counts.values()) + 5 * len(counts)
    return {
        term: 1 + 10**9 * (count + 5) // smoothed_total
        for term, count in counts.items()
    }


def reference_audit(rows: list[tuple]) -> list[tuple]:
    result = []
    for lang, sources in reference_term_counts(rows).items():
        for source, source_counts in sources.items():
            p = shares(source_counts)
            q = shares(
                {
                    term: sum(counts[term] for counts in sources.values())
                    for term in source_counts
                }
            )
            parts = {
                "pair": {
                    other: sum(
                        abs(p[term] - prob) for term, prob in shares(counts).items()
                    )
                    for other, counts in sources.items()
                    if other != source
                },
                "term": {
                    t: p[t] - q[t]
                    for t in source_counts
                    if source_counts[t] and p[t] > q[t]
                },
            }
            for part, values in parts.items():
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                reported = enumerate(ranked if part == "pair" else ranked[:50], 1)
                result += [(lang, source, part, *item, rank) for rank, item in reported]
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["a", "B", "é", "\U0001f600", "￮", "", None]
    languages = rng.choices(["en", "de", "ru"], k=150)
    regular_rows = [
        (doc_id, generate_text(rng, 80, lang).title(), lang, rng.choice(sources))
        for doc_id, lang in enumerate(languages)
    ]
    tied_rows = [(200, "Same_same, ÉÉ éé x1y", "tied", source) for source in "abc"]
    out_of_vocab_rows = [
        (300, "123", "en", "digits"),
        (301, "once", "rare", "a"),
        (302, None, "rare", "b"),
    ]
    return regular_rows + tied_rows + out_of_vocab_rows + make_edge_case_rows()


@pytest.fixture(scope="module")
def counts(spark, rows) -> divergence.TermCounts:
    return divergence.count_terms(table(spark, rows), MIN_DOCUMENTS)


def test_audit_matches_reference(spark, rows):
    assert_rows(
        divergence.audit_sources(table(spark, rows), MIN_DOCUMENTS),
        reference_audit(rows),
    )


def test_contingency_tables_are_complete_with_small_blocks_and_panels(counts, rows):
    expected = []
    for lang, sources in reference_term_counts(rows).items():
        count_vectors = [
            sources[name].values() for name in sorted(sources, key=str.encode)
        ]
        for (i, left), (j, right) in combinations(enumerate(count_vectors), 2):
            joint_counts = Counter(zip(left, right))
            expected += [
                (lang, i, j, *levels, num_terms)
                for levels, num_terms in joint_counts.items()
            ]
    tables = divergence.build_contingency_tables(
        counts, block_terms=40, panel_sources=3
    )
    assert_rows(tables.filter("terms > 0"), expected)


def test_computes_jensen_shannon_from_contingency_tables(counts, rows):
    tables = divergence.build_contingency_tables(counts)
    divergences = divergence.compute_divergences(
        tables, counts, 5, divergence.jensen_shannon
    )
    p, q = (
        shares(reference_term_counts(rows)["en"][source]) for source in ("hot", "a")
    )
    expected_bits = (
        sum(x[t] * math.log2(2 * x[t] / (p[t] + q[t])) for x in (p, q) for t in p) / 2e9
    )
    assert_rows(
        divergences.filter("lang = 'en' AND source = 'hot' AND item = 'a'")[["value"]],
        [(expected_bits,)],
    )


def test_probabilities_stay_exact_beyond_64_bits(counts, rows):
    factor = 10**12 + 1

    def scale_columns(df, *columns):
        return df.withColumns({name: col(name) * factor for name in columns})

    scaled_counts = divergence.TermCounts(
        scale_columns(counts.cells, "level", "lang_level"),
        scale_columns(counts.groups, "total", "lang_total"),
    )
    tables = divergence.build_contingency_tables(scaled_counts)
    divergences = divergence.compute_divergences(
        tables, scaled_counts, 5, divergence.absolute_gap
    )
    de_counts = reference_term_counts(rows)["de"]
    p, q = (
        shares({t: n * factor for t, n in de_counts[name].items()})
        for name in ("hot", "a")
    )
    actual = divergences.filter("lang = 'de' AND source = 'hot' AND item = 'a'")
    assert actual.first().value == sum(abs(p[term] - q[term]) for term in p)


@pytest.mark.parametrize(
    "few", [[], [(1, None, None, None)]], ids=["no rows", "one null row"]
)
def test_empty_or_null_input_returns_no_rows(spark, few):
    assert divergence.audit_sources(table(spark, few)).collect() == []
