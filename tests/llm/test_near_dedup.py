"""Tests for the parity-sketch similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from buzztape.llm import near_dedup
from buzztape.llm.near_dedup import group_near_duplicates
from buzztape.llm.parity_sketch import Sketches
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
    words_of,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tuple(words_of(text))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(shingle_sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def brute_force(rows: list[tuple], width: int = 5, percent: int = 80) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    labels = list(range(len(rows)))
    for i, j in similar_pairs(sets, percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    groups = [
        [row[0] for row, other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return [
        (row[0], len(doc_shingles), min(set(ids) - {None}, default=None), len(ids))
        for row, doc_shingles, ids in zip(rows, sets, groups)
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate edit chains above and below the similarity threshold, sized near band boundaries."""
    rng, texts = random.Random(seed), []
    shared_prefix = generate_text(rng, 70)
    for size in [1, 4, 6, 8, 9, 12, 13, 19, 20, 21, 35, 37, 66, 70, 131, 140, 260, 530]:
        variants = [generate_text(rng, size).split()]
        for _ in range(12):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            added, removed = (rng.randint(0, 1 + size // 6) for _ in range(2))
            words[pos : pos + removed] = generate_text(rng, added).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return texts + [
        f"{shared_prefix} {generate_text(rng, rng.randint(4, 30))}" for _ in range(60)
    ]


@pytest.mark.parametrize("percent", [30, 80, 100])
@pytest.mark.parametrize("seed", range(4))
def test_sketches_have_no_false_negatives(seed, percent):
    texts = make_near_duplicate_texts(seed)
    sets = list(map(shingles, texts))
    sketches = Sketches(pa.array(texts), 5, percent)
    counts = np.unique(sketches.parts()[0], return_counts=True)[1]
    listings = sketches.listings(np.where(counts > 1, counts, 0))
    for i, j in similar_pairs(sets, percent):
        assert set(listings[i].signatures) & set(listings[j].signatures)
        differing_bits = (sketches.folded(i) ^ sketches.folded(j)).view(np.uint64)
        assert np.bitwise_count(differing_bits).sum() <= len(sets[i] ^ sets[j])


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h",
        "A b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
        "é",
        "É",
    ]
    groups = group_near_duplicates(table(spark, make_document_rows(texts))).select(
        "n_shingles", "component_id"
    )
    assert_rows(groups, [(4, 0), (5, 0), (3, 2), (4, 3), (1, 4), (1, 5)])


@pytest.mark.parametrize(
    "session, width, percent", [("spark", 5, 80), ("large_spark", 3, 70)]
)
def test_components_match_brute_force(request, session, width, percent):
    rows = make_document_rows(make_near_duplicate_texts(9)) + make_edge_case_rows()
    rows.append((950, make_edge_case_rows()[5][1][20_000:], None, None))
    docs = table(request.getfixturevalue(session), rows)
    result = group_near_duplicates(docs, width, percent, block_bytes=20_000).collect()
    assert_rows([row[:4] for row in result], brute_force(rows, width, percent))
    assert sum(row.group_size for row in result if row.kept) == len(rows)
    assert all(row.doc_id == row.component_id for row in result if row.kept)


def test_pairs_and_degrees_match_brute_force(spark):
    rows = make_document_rows(make_near_duplicate_texts(5)) + make_edge_case_rows()
    sets = [frozenset(shingles(row[1])) for row in rows]
    class_ids = [
        (
            min(
                {row[0] for row, other in zip(rows, sets) if other == doc_shingles}
                - {None},
                default=None,
            )
            if doc_shingles
            else doc_id
        )
        for (doc_id, *_), doc_shingles in zip(rows, sets)
    ]
    edges, expected = similar_pairs(sets, 80), {}
    for i, j in edges:
        if sets[i] != sets[j]:
            endpoints = sorted(
                (class_ids[i], class_ids[j]), key=lambda x: (x is None, x)
            )
            overlap = len(sets[i] & sets[j])
            union_size = len(sets[i] | sets[j])
            expected[frozenset((sets[i], sets[j]))] = (
                *endpoints,
                overlap,
                union_size,
                overlap / union_size,
            )
    degrees = Counter(node for edge in edges for node in edge)

    result = near_dedup.find_similar_pairs(table(spark, rows), block_bytes=20_000)
    assert len(expected) > 50
    assert_rows(result.pairs, list(expected.values()))
    members = [
        (row[0], len(sets[i]), class_ids[i], degrees[i]) for i, row in enumerate(rows)
    ]
    assert_rows(result.members, members)


def test_empty_table_has_no_pairs(spark):
    assert [df.collect() for df in near_dedup.find_similar_pairs(table(spark, []))] == [
        [],
        [],
    ]


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    comparison_counts = []
    verify_pairs = near_dedup._linked
    base = generate_text(rng, 150).split()
    texts = [
        " ".join([*base[: i % 150], f"w{i}", *base[i % 150 + 1 :]]) for i in range(1500)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_linked",
        lambda *a: comparison_counts.append(a[1].count()) or verify_pairs(*a),
    )
    result = group_near_duplicates(
        table(spark, make_document_rows(texts + texts[:1] * 1500))
    ).collect()
    assert Counter(row.component_id for row in result) == {0: 3000}
    assert sum(comparison_counts) < 2 * len(texts)


def test_variants_connected_only_through_original_need_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(0)
    comparison_counts = []
    verify_pairs = near_dedup._linked
    base = generate_text(rng, 150).split()
    edits = [set(rng.sample(range(150), 3)) for _ in range(1000)] + [set()]
    texts = [
        " ".join(
            f"w{i}" if pos in edited_positions else word
            for pos, word in enumerate(base)
        )
        for i, edited_positions in enumerate(edits)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_linked",
        lambda *a: comparison_counts.append(a[1].count()) or verify_pairs(*a),
    )
    result = group_near_duplicates(table(spark, make_document_rows(texts))).collect()
    assert {row.component_id for row in result} == {0}
    assert sum(comparison_counts) < 4 * len(texts)


def make_templated_texts(suffix_lengths: list[int]) -> list[str]:
    """Build texts with a shared 160-word prefix followed by the given number of unique words."""
    shared_prefix = [f"p{pos}" for pos in range(160)]
    suffixes = (
        [f"t{i}x{pos}" for pos in range(n)] for i, n in enumerate(suffix_lengths)
    )
    return [" ".join(shared_prefix + suffix) for suffix in suffixes]


def test_signature_join_scales_linearly_on_templated_texts(spark, monkeypatch):
    match_counts, join = [], near_dedup.salted_join
    monkeypatch.setattr(
        near_dedup,
        "salted_join",
        lambda *a: match_counts.append(join(*a).count()) or join(*a),
    )
    for count in (1000, 2000):
        texts = make_templated_texts([26] * count)
        result = group_near_duplicates(
            table(spark, make_document_rows([*texts, f"{texts[7]} edited"]))
        ).collect()
        assert [(row.doc_id, row.component_id) for row in result if not row.kept] == [
            (count, 7)
        ]
        assert match_counts.pop() <= count


def test_unique_shingle_pruning_keeps_pairs_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PAIRS_PER_LISTING", 0)
    monkeypatch.setattr(near_dedup, "PAIRS_PER_SHINGLE", 0)
    texts = make_templated_texts([*range(9, 36), 19, 20, 20])
    result = near_dedup.find_similar_pairs(
        table(spark, make_document_rows(texts))
    ).pairs
    assert_rows(
        result.select("class_a", "class_b"),
        similar_pairs(list(map(shingles, texts)), 80),
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "], ["all alone"]])
def test_documents_without_matches_are_kept_as_singletons(spark, texts):
    result = group_near_duplicates(table(spark, make_document_rows(texts))).select(
        "component_id", "kept"
    )
    assert_rows(result, [(doc_id, True) for doc_id in range(len(texts))])
