"""Tests for exact top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from buzztape.llm import top_k
from buzztape.llm.runtime import materialize
from tests.compare import assert_rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_stride, k):
    rows = [r for r in rows if r[1] is not None and all(x is not None for x in r[1])]
    rows = [r for r in rows if all(map(math.isfinite, r[1]))]
    for index, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % query_stride == 0:
            candidates = rows[:index] + rows[index + 1 :]
            hits = [
                (i, float(sum(a * b for a, b in zip(query, vector))))
                for i, vector in candidates
            ]
            hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
            yield from ((query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    scales = rng.lognormal(0, 1, (count, 1)) * 0.7 ** np.arange(12)
    return np.round(10 * scales * rng.normal(size=(count, 12)))


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_handles_ties_duplicates_and_invalid_vectors(spark, k):
    rows = list(enumerate(skewed_vectors(400).tolist()))
    rows += [(500 + i, rows[3][1]) for i in range(150)] + [rows[0], (10, rows[1][1])]
    rows += [(700, None), (710, [1.0, None]), (720, [math.nan]), (730, [math.inf, 1.0])]
    rows += [(740, [0.0] * 12), (750, []), (-10, [90.0, 1.0]), (None, rows[3][1])]
    rows += [(760, [0.0] * 12 + [1.0] * 100_000), (761, [0.0] * 50_000 + [3.0] * 9)]
    vectors = table(spark, rows, VECTOR_SCHEMA)
    result = top_k.top_inner_products(
        vectors, col("vec_id") % 10 == 0, k, band_bytes=4000
    )
    assert_rows(result, brute_force(rows, 10, k))


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    vectors, scored_counts = skewed_vectors(5000), []
    compute_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *a: scored_counts.append(len(a[1])) or compute_products(*a),
    )
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    band = pa.table({"row": ids, "vec_id": ids, "vector": list(vectors), "norm": norms})
    queries = band[:100].append_column("floor", [np.full(100, -np.inf)])
    rotation = np.linalg.svd(vectors, full_matrices=False)[2].T
    result = top_k.SearchContext(5, rotation, 4).scan(queries, band)
    assert sum(scored_counts) < 0.02 * 100 * len(vectors)
    thresholds = np.array([hits[-1]["score"] for hits in result["hits"].to_pylist()])
    assert np.median(thresholds - norms[:100]) > 0


def test_rising_score_thresholds_limit_hits_across_bands(spark, monkeypatch):
    search_bands, hit_counts = top_k._meet, []

    def search_and_count_hits(*args):
        result = materialize(search_bands(*args), hits=F.sum(size("hits")))
        hit_counts.append(result.totals["hits"])
        return result.rows

    monkeypatch.setattr(top_k, "_meet", search_and_count_hits)
    rows = list(
        enumerate(np.random.default_rng(0).choice([-1.0, 1.0], (3200, 40)).tolist())
    )
    vectors = table(spark, rows, VECTOR_SCHEMA)
    result = top_k.top_inner_products(
        vectors, col("vec_id") % 100 == 0, 5, band_bytes=16_000
    )
    assert_rows(result, brute_force(rows, 100, 5))
    assert len(hit_counts) == 4 and sum(hit_counts) < 32 * 5 * 16


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    result = top_k.top_inner_products(
        table(spark, rows, VECTOR_SCHEMA), col("vec_id") % 2 == 0
    )
    assert result.collect() == []
