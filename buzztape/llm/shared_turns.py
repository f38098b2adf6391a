"""Deduplicate training data with a prefix trie: drop redundant conversations, flag repeated turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from buzztape.llm.prefix_trie import NODE_KEYS, Trie, build_trie, fingerprint_turns
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import lookup_join


def find_redundant_conversations(trie: Trie) -> DataFrame:
    """Return conv_id, `n_turns` and `reason` for conversations that are a prefix or copy of another.

    The reason is 'prefix' if a longer conversation starts with it, otherwise 'copy' if a duplicate
    has a smaller id. The remaining conversations cover every node. An empty trie returns no rows.
    """
    is_duplicate = col("ending_id") != col("conv_id")
    reason = when(col("n_children") > 0, "prefix").when(is_duplicate, "copy")
    endings = trie.endings.withColumn("ending_id", explode("ending_ids")).drop(
        "ending_ids"
    )
    return (
        lookup_join(
            endings, trie.nodes.select(*NODE_KEYS, "n_children"), NODE_KEYS, "inner"
        )
        .select("ending_id", "depth", reason)
        .toDF("conv_id", "n_turns", "reason")
        .dropna(subset="reason")
    )


def select_training_turns(numbered_turns: DataFrame) -> DataFrame:
    """Drop redundant conversations from materialized `number_turns` output and add `is_repeat`.

    Among identical turns with the same prefix, all but the one with the smallest remaining conv_id
    are flagged as repeats. A trainer that masks repeats still uses them as context, but trains on
    each distinct turn once. Empty input returns no rows.
    """
    fingerprints = materialize(fingerprint_turns(numbered_turns)).rows
    redundant_ids = materialize(
        find_redundant_conversations(build_trie(fingerprints)).select("conv_id")
    ).rows
    # Rebuild the trie: each node is keyed by its smallest conv_id, which may have been dropped.
    nodes = build_trie(
        lookup_join(fingerprints, redundant_ids, ["conv_id"], "left_anti")
    ).nodes
    return (
        lookup_join(numbered_turns, redundant_ids, ["conv_id"], "left_anti")
        .join(
            nodes.select(*NODE_KEYS, lit(False).alias("is_repeat")).hint("merge"),
            NODE_KEYS,
            "left",
        )
        .fillna(True, "is_repeat")
    )
