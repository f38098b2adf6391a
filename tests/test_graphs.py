"""Test graph jobs on long chains, cycles and large watchlists, and PageRank against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from buzztape.plans import graphs, graphs_sql
from buzztape.plans.common_sql import FIRST_DELIVERIES
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.helpers import delivery, mention

CHAIN_LENGTH = 700


def brute_force_influence(data_dir: str) -> list[tuple]:
    query = f"SELECT comment_id, parent_id, comment_author FROM {FIRST_DELIVERIES}"
    _, comments = run_sql(data_dir, query)
    author_by_comment = {
        comment_id: author for comment_id, _, author in comments if author is not None
    }
    weights = Counter(
        (author, author_by_comment[parent_id])
        for _, parent_id, author in comments
        if author is not None and author_by_comment.get(parent_id, author) != author
    )
    out_weight, in_weight = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weight[source] += weight
        in_weight[target] += weight
    authors = set(author_by_comment.values())
    ranks = dict.fromkeys(authors, 1 / len(authors))
    for _ in range(20):
        dangling_mass = sum(
            rank for author, rank in ranks.items() if not out_weight[author]
        )
        next_ranks = dict.fromkeys(
            authors, (0.15 + 0.85 * dangling_mass) / len(authors)
        )
        for (source, target), weight in weights.items():
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weight[source]
        ranks = next_ranks
    return [(author, ranks[author], in_weight[author]) for author in authors]


def test_influence_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_rows(
        graphs.author_influence(spark, sample_dir), brute_force_influence(sample_dir)
    )


def test_influence_matches_brute_force_with_author_skew(large_spark, awkward_dir):
    influence_df = graphs.author_influence(large_spark, awkward_dir)
    assert_rows(influence_df, brute_force_influence(awkward_dir))


@pytest.fixture
def chain_and_loops(tables):
    chain_rows = [
        delivery(n, parent_id=str(n - 1), link_id="-1", comment_score=2)
        for n in range(CHAIN_LENGTH)
    ]
    cyclic_parents = {"self": "self", "a": "b", "b": "c", "c": "a", "tail": "a"}
    cycle_rows = [
        delivery(CHAIN_LENGTH + n, comment_id=child, parent_id=parent)
        for n, (child, parent) in enumerate(cyclic_parents.items())
    ]
    return tables(forum_comments=chain_rows + cycle_rows), cyclic_parents


def test_reply_depth_resolves_long_chain_and_is_null_for_cycles(spark, chain_and_loops):
    data_dir, cyclic_parents = chain_and_loops
    rooted_rows = [(str(n), "0", n, True) for n in range(CHAIN_LENGTH)]
    rootless_rows = [(comment_id, None, None, None) for comment_id in cyclic_parents]
    assert_rows(graphs.reply_tree_depth(spark, data_dir), rooted_rows + rootless_rows)


def test_cascade_sizes_cover_long_chain_and_exclude_cycles(spark, chain_and_loops):
    expected = [
        (str(CHAIN_LENGTH - 1 - size), 1, size, size, 2 * size)
        for size in range(1, CHAIN_LENGTH)
    ]
    assert_rows(graphs.reply_cascade_sizes(spark, chain_and_loops[0]), expected)


def test_co_mentions_count_all_pairs_in_large_watchlists(spark, tables):
    watchlists = {
        "a": range(600),
        "b": range(300, 700),
        "c": (1, 599, 650),
        "d": (1, 599, 650),
    }
    rows = [
        mention(f"T{n}", comment_id)
        for comment_id, ticker_ids in watchlists.items()
        for n in ticker_ids
    ]
    data_dir = tables(stored_mentions=rows)
    pairs_df = graphs.ticker_co_mentions(spark, data_dir)
    assert (
        assert_matches_sql(pairs_df, data_dir, graphs_sql.TICKER_CO_MENTIONS)
        > 300 * 299 // 2
    )


def test_communities_span_long_chains(spark, tables):
    tickers = random.Random(0).sample([f"T{n:03}" for n in range(120)], 120)
    edges = [
        pair for n, pair in enumerate(zip(tickers, tickers[1:])) if n not in (0, 70)
    ]
    rows = [
        mention(ticker, (pair, repeat))
        for pair in edges
        for ticker in pair
        for repeat in range(2)
    ]
    data_dir = tables(stored_mentions=[*rows, mention(tickers[0], "alone")])
    communities_df = graphs.ticker_communities(spark, data_dir)
    assert_matches_sql(communities_df, data_dir, graphs_sql.TICKER_COMMUNITIES)
    assert {row.community_size for row in communities_df.collect()} == {1, 70, 49}
