"""Tests for the conversation trie against a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from buzztape.llm import prefix_trie
from tests.compare import assert_rows
from tests.llm.corpus import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_ordered_turns(rows: list[tuple]) -> dict[int, tuple]:
    """Return the ordered (role, text) pairs for each conversation."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(key[2:] for key in sorted(keys))
        for conv_id, keys in turns_by_id.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Compute the expected output rows of `with_ending_digests`."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    bytes_saved = Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            bytes_saved[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    rows = []
    for node, ids in members.items():
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        parent = members[node[:-1]][0] if node else None
        counts = len(ids), children[node], leaves[node], bytes_saved[node]
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                *counts,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return rows


def make_turn_rows() -> list[tuple]:
    rng = random.Random(0)
    ids = rng.sample(range(-50, 2000), 200)
    rows = []
    for conv_id in ids[:130]:
        texts = rng.choices(
            ["hi", "héllo", "", None], [12, 2, 1, 1], k=rng.randint(1, 13)
        )
        rows += [(conv_id, 10 * turn, "user", text) for turn, text in enumerate(texts)]
    for conv_id in ids[130:]:
        rows += [(conv_id, turn, "user", "hi") for turn in range(6)]
    for conv_id, length in ((3000, 70), (3001, 64), (3002, 70), (3003, 33)):
        sparse_turns = ((turn - 20) << 14 for turn in range(length))
        rows += [(conv_id, turn, "user", f"step {turn}") for turn in sparse_turns]
    return rows + [
        (3002, 2**62, "assistant", "x" * 200_000),
        (3003, 2**62, "assistant", "a fork far down"),
        (4000, None, None, None),
        (4000, None, None, None),
        (4001, 1, "ab", "c"),
        (4002, 1, "a", "bc"),
        (4003, 1, "user", "tied b"),
        (4003, 1, "user", "tied a"),
        (4003, None, "user", "hi"),
        (None, 1, "user", "nobody's"),
    ]


def compute_fingerprints(spark, rows: list[tuple]):
    return prefix_trie.fingerprint_turns(
        prefix_trie.number_turns(table(spark, rows, TURN_SCHEMA))
    )


@pytest.mark.parametrize("shard_rows, segment_turns", [(100_000, 16), (13, 3), (90, 1)])
def test_trie_matches_reference_regardless_of_sharding(
    large_spark, shard_rows, segment_turns
):
    rows = make_turn_rows()
    empty_conversations = large_spark.range(-99, -97).toDF("conv_id")
    trie = prefix_trie.build_trie(
        compute_fingerprints(large_spark, rows),
        empty_conversations,
        shard_rows,
        segment_turns,
    )
    expected = reference_trie(group_ordered_turns(rows) | {-99: (), -98: ()})
    assert_rows(prefix_trie.with_ending_digests(trie), expected)
    assert trie.endings.agg(F.max(size("ending_ids"))).first()[0] <= 2 * shard_rows


def test_nodes_join_to_texts_and_support_token_sizes(spark):
    rows = [
        (7, 0, "user", "one two"),
        (7, 1, "assistant", "three"),
        (9, 5, "user", "one two"),
    ]
    numbered_df = prefix_trie.number_turns(table(spark, rows, TURN_SCHEMA))
    trie = prefix_trie.build_trie(
        prefix_trie.fingerprint_turns(numbered_df, size(split("text", " ")))
    )
    assert_rows(
        prefix_trie.with_texts(trie.nodes, numbered_df),
        [
            (7, 0, None, 2, 1, 1, 2, None, None),
            (7, 1, 7, 2, 1, 1, 2, "user", "one two"),
            (7, 2, 7, 1, 0, 1, 0, "assistant", "three"),
        ],
    )


def test_empty_table_has_no_root(spark):
    trie = prefix_trie.build_trie(compute_fingerprints(spark, []))
    assert prefix_trie.with_ending_digests(trie).collect() == []
