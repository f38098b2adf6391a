"""Tests for source targets, hypergeometric quota splitting, and the resulting data mix."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, when

from buzztape.llm.hypergeometric import (
    sample_hypergeometric,
    permute_index,
    split_quotas,
)
from buzztape.llm.mixing import cyclic_weights, plan_mix
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
    words_of,
)


def sampled(
    spark, total: int, successes: int, draws: int, num_samples: int
) -> list[int]:
    sizes = (lit(size).cast("long") for size in (total, successes, draws))
    return [
        row[0]
        for row in spark.range(num_samples)
        .select(sample_hypergeometric(*sizes, "id"))
        .collect()
    ]


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "Z", "é", None], [20, 5, 1, 5, 5], k=400)
    rows = [
        (i, generate_text(rng, rng.randint(1, 300)), "en", s)
        for i, s in enumerate(sources)
    ]
    return rows + make_edge_case_rows()


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(sampled(spark, 20, 14, 9, 20_000))
    for outcome in range(10):
        probability = (
            math.comb(14, outcome) * math.comb(6, 9 - outcome) / math.comb(20, 9)
        )
        assert observed[outcome] / 20_000 == pytest.approx(
            probability, abs=0.01 if probability else 0
        )
    large_samples = sampled(spark, 4 * 10**8, 10**8, 2 * 10**8, 100)
    assert statistics.mean(large_samples) == pytest.approx(5 * 10**7, abs=1500)
    assert statistics.stdev(large_samples) == pytest.approx(
        math.sqrt(10**8 * 3 / 16), rel=0.25
    )


@pytest.mark.parametrize("shards", [1, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = [(1, 20_000), (2, 0), (3, 1), (4, 10_100)]
    ranges = split_quotas(
        spark.createDataFrame(quotas, "source_no int, quota long"), shards, 0
    )
    assignments = [
        (shard, source_no, block)
        for shard, source_no, first, count in ranges.collect()
        for block in range(first, first + count)
    ]
    assert sorted(block[1:] for block in assignments) == [
        (s, i) for s, n in quotas for i in range(n)
    ]
    shard_sizes = Counter(block[0] for block in assignments)
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    variance = statistics.pvariance(
        Counter(s for s, source_no, _ in assignments if source_no == 1).values()
    )
    assert variance == pytest.approx(
        30_101 / shards * 2 / 9 * (1 - 1 / shards), rel=0.3
    )


def test_shard_distribution_matches_global_shuffle_with_many_sources(spark):
    quotas = spark.range(1, 5001).select(
        col("id").alias("source_no"), lit(64).alias("quota")
    )
    counts = [row["count"] for row in split_quotas(quotas, 16, 0).collect()]
    assert len(counts) / 5000 == pytest.approx(16 * (1 - (15 / 16) ** 64), abs=0.05)
    variance = statistics.pvariance(counts + [0] * (16 * 5000 - len(counts)))
    assert variance == pytest.approx(64 / 16 * 15 / 16, rel=0.05)


@pytest.mark.parametrize("count", [1, 2, 1000, 1024])
def test_permutation_is_bijective_with_varied_strides(spark, count):
    permuted_df = spark.range(count).select(
        permute_index(col("id"), lit(count), lit(7))
    )
    indices = [index for (index,) in permuted_df.collect()]
    assert sorted(indices) == list(range(count))
    assert len({(b - a) % count for a, b in pairwise(indices)}) >= count // 2


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(1)
    sizes = {f"s{i:02}": int(rng.lognormvariate(3, 2)) for i in range(30)}
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sizes)}, {}
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(capped.values()))
        shares = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(shares.values())
            for source, weight in shares.items()
        }
        if not (
            newly_capped := {
                x: 3 * sizes[x] for x in shares if shares[x] > 3 * sizes[x]
            }
        ):
            break
        capped |= newly_capped
    rows = [(0, "w " * size, None, source) for source, size in sizes.items()]
    mix = plan_mix(table(spark, rows), cyclic_weights(1, 2, 3), shards=1)
    expected = [(source, float(target)) for source, target in (capped | shares).items()]
    assert_rows(mix.documents.select("source", "target"), expected)


def test_excess_from_capped_sources_is_redistributed(spark):
    sizes = {"a": 730, "b": 10, "c": 60, None: 200}
    rows = [
        (i, "w " * size, None, source) for i, (source, size) in enumerate(sizes.items())
    ]
    mix = plan_mix(
        table(spark, rows), cyclic_weights(1, 2, 3), trim=True, block_words=7
    )
    expected = [(730, 395.0, 395), (10, 30.0, 30), (60, 180.0, 180), (200, 395.0, 395)]
    assert_rows(mix.report().select("source_size", "target", "taken"), expected)
    lengths = [
        len(words_of(row.text)) for row in mix.rows(table(spark, rows)).collect()
    ]
    assert sorted(lengths) == [10, 10, 10, 60, 60, 60, 195, 200, 395]


def test_untrimmed_mix_approximates_targets_regardless_of_row_order(spark):
    rows = make_corpus()
    weight = cyclic_weights(1, 2, 3)
    docs = table(spark, rows)
    mix = plan_mix(docs, weight, block_words=50)
    report = mix.report().collect()
    mixed = mix.rows(docs).collect()
    assert sorted(row.size for row in report) == sorted(
        len(words_of(row[1])) for row in rows
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in report)
    for source in {row.source for row in report}:
        source_rows = [row for row in report if row.source == source]
        sampled_words = sum(row.taken for row in source_rows)
        assert (
            abs(sampled_words - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert sampled_words == sum(
            len(words_of(row.text)) for row in mixed if row.source == source
        )
    assert set(mixed) <= set(docs.collect())
    reversed_mix = plan_mix(table(spark, rows[::-1]), weight, block_words=50)
    assert_rows(reversed_mix.report(), report)
    assert reversed_mix.rows(docs).collect() == mixed


def test_many_sources_keep_exact_quotas(large_spark):
    # Single-word sources plus a hot key and a null source, both of which sort last.
    names = [f"site{i:04}" for i in range(1026)]
    rows = [
        (i, "w", None, name)
        for i, name in enumerate(names + ["z"] * 1000 + [None] * 29)
    ]
    mix = plan_mix(
        table(large_spark, rows), cyclic_weights(1, 2, 3), shards=4, block_words=1
    )
    report = mix.report().collect()
    sampled_words = Counter()
    for row in report:
        sampled_words[row.source] += row.taken
    assert len(report) == len(rows)
    assert sampled_words == {
        name: i % 3 + 1 for i, name in enumerate([*names, "z", None])
    }
    shard_sizes = Counter(shard for row in report for shard in row.shards)
    assert sorted(shard_sizes.values()) == [513, 514, 514, 514]


def test_blocks_are_never_broadcast(spark, capsys):
    plan_mix(
        table(spark, make_document_rows(["one two", "three"])), cyclic_weights(1)
    ).draws.explain()
    joins = re.findall(r"(\w+Join) \[source_no#\w+, block#", capsys.readouterr().out)
    assert joins == ["SortMergeJoin"]


def test_null_weight_gets_zero_target_and_oversized_share_is_capped(spark):
    rows = [(0, "one two", None, "a"), (1, "three", None, "b")]
    mix = plan_mix(table(spark, rows), when(col("source") == "a", 1), share=10)
    assert_rows(mix.report().select("target", "taken"), [(6.0, 6), (0.0, 0)])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs = table(spark, make_document_rows(texts))
    mix = plan_mix(docs, cyclic_weights(1))
    assert_rows(mix.report().select("target", "taken"), [(0.0, 0)] * len(texts))
    assert mix.rows(docs).collect() == []
