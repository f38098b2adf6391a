"""Test the cuckoo filter, the digest index built on it, and exact deduplication."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from buzztape.llm import exact_dedup
from buzztape.llm.content_store import (
    CO_PARTITION_KEYS_SETTING,
    ContentStore,
    scratch_store,
)
from buzztape.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from buzztape.llm.documents import filter_kept_documents
from buzztape.llm.exact_dedup import DigestIndex, deduplicate, probe_and_insert
from buzztape.llm.runtime import setting
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, make_document_rows, table


def random_keys(count: int) -> np.ndarray:
    return np.random.default_rng(1).integers(-(2**63), 2**63, count)


def holding(spark, *texts):
    return table(spark, make_document_rows(list(texts)))


def test_filter_resizes_and_removes_only_deleted_keys():
    keys = random_keys(7000)
    restored_filter = CuckooFilter.from_bytes(CuckooFilter.holding(keys, 1).to_bytes())
    assert restored_filter.buckets * SLOTS_PER_BUCKET == 8192
    restored_filter.delete(keys[::2])
    assert restored_filter.contains(keys[1::2]).all()
    assert restored_filter.contains(keys[::2]).sum() <= 3


def test_filter_stores_one_entry_per_duplicate_insert():
    key = random_keys(1)
    cuckoo_filter = CuckooFilter.holding(key.repeat(3), 1)
    cuckoo_filter.delete(key.repeat(2))
    assert cuckoo_filter.contains(key).all()
    with pytest.raises(KeyError):
        cuckoo_filter.delete(key.repeat(2))
    with pytest.raises(ValueError, match="more than 8"):
        CuckooFilter.holding(key.repeat(9), 1)


def test_overflow_rebuilds_shard_from_keys():
    stored_keys, duplicate_keys, unique_keys = np.split(random_keys(30_000), [50, 1050])
    incoming_keys = np.concatenate(
        [duplicate_keys, unique_keys, stored_keys, duplicate_keys]
    )
    hits = probe_and_insert(
        CuckooFilter.holding(stored_keys, 1), stored_keys, incoming_keys
    )
    assert np.isin(stored_keys, hits).all() and np.isin(duplicate_keys, hits).all()
    assert np.isin(unique_keys, hits).sum() <= 15


def test_hash_collision_does_not_merge_or_delete_distinct_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: lit(b"all texts collide")
    )
    docs = holding(spark, "one", "two", "o ne")
    assert_rows(
        deduplicate(docs, 2).select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2)]
    )
    index = DigestIndex.create(spark, str(tmp_path), 2)
    index.insert(docs)
    index.delete(holding(spark, "three", "one"))
    assert_rows(index.mark_known(docs).filter("known").select("text"), [("two",)])


def test_persisted_index_reflects_inserts_and_deletes(spark, tmp_path):
    initial_docs = holding(spark, "a b", "c", None, *map(str, range(400)))
    DigestIndex.create(spark, str(tmp_path), 2).insert(initial_docs)
    index = DigestIndex.load(spark, str(tmp_path))
    index.delete(holding(spark, "c ", "7", "unknown"))
    index.insert(holding(spark, "d", "ab"))
    marked = index.mark_known(holding(spark, "a\nb", "c", "d", "", "7", "8", "unknown"))
    expected_known = [True, False, True, True, False, True, False]
    assert_rows(marked.select("doc_id", "known"), enumerate(expected_known))
    assert_rows(index.entries().groupBy("copies").count(), [(1, 401), (2, 1)])


def test_single_delete_rewrites_one_shard_even_when_emptied(spark, tmp_path):
    index = DigestIndex.create(spark, str(tmp_path), 16)
    index.insert(holding(spark, "a", "b", "c"))
    # These two texts hash to the same shard.
    for text, remaining in (("b", 1), ("c", 0)):
        files_before = set(tmp_path.rglob("*.parquet"))
        index.delete(holding(spark, text))
        changed_files = set(tmp_path.rglob("*.parquet")) ^ files_before
        (shard,) = (
            row for file in changed_files for row in pq.read_table(file).to_pylist()
        )
        assert len(shard["entries"]) == remaining
    assert_rows(index.entries().select("doc_id"), [(0,)])


def test_content_is_fetched_for_filter_hits_only(spark, monkeypatch):
    original_fetch = ContentStore.fetch
    fetch_counts = []

    def spy_fetch(store, addresses):
        fetch_counts.append(addresses.count())
        return original_fetch(store, addresses)

    monkeypatch.setattr(ContentStore, "fetch", spy_fetch)
    result = deduplicate(holding(spark, *map(str, range(3000)), "1 7", "17"), 2)
    assert result.filter("kept").count() == 3000
    assert 3 <= sum(fetch_counts) <= 6


def test_fetch_shuffles_only_addresses(large_spark):
    df = large_spark.range(100, numPartitions=5).selectExpr(
        "id", "string(id) AS content"
    )
    with scratch_store(large_spark, "id bigint, content string", 4) as store:
        addresses = store.add(df).filter("id % 40 = 0")
        assert_rows(
            store.fetch(addresses).rows.select("content"), [("0",), ("40",), ("80",)]
        )
        with setting(large_spark, CO_PARTITION_KEYS_SETTING, "false"):
            plan = (
                store._joined(addresses)._jdf.queryExecution().executedPlan().toString()
            )
    content_side, _ = plan.split("FileScan", 1)
    assert "ShuffledHashJoin" in content_side and "Exchange" not in content_side


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    texts = ["ab", "a  b", "\ta b", "Ab", "a\u00a0b", None, " "]
    result = deduplicate(table(spark, make_document_rows(texts)))
    keep_ids = [1, 1, 1, 3, 4, 6, 6]
    group_sizes = [3, 3, 3, 1, 1, 2, 2]
    normalized_texts = ["ab", "ab", "ab", "Ab", "a\u00a0b", "", ""]
    expected = [
        (
            i,
            keep_ids[i],
            group_sizes[i],
            keep_ids[i] == i,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for i, content in enumerate(normalized_texts)
    ]
    assert_rows(result.drop("text_hash"), expected)


def test_duplicate_groups_match_reference(spark):
    rng, groups = random.Random(0), defaultdict(list)
    texts = ["".join(rng.choices("aAé \n", k=rng.randint(0, 9))) for _ in range(3000)]
    rows = make_document_rows(texts) + make_edge_case_rows()
    for doc_id, text, *_ in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        groups[content].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = [
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            hashlib.sha256(text).hexdigest(),
        )
        for text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]
    assert_rows(deduplicate(table(spark, rows), shards=3).drop("text_hash"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(large_spark):
    docs = table(
        large_spark, make_edge_case_rows() + make_document_rows(["the same"] * 200)
    )
    deduplicated = filter_kept_documents(deduplicate(docs, shards=5), docs)
    assert deduplicated.schema.names == docs.schema.names
    expected_ids = [0, 902, 903, 904, 905, 906, 907, 908, 908, None]
    assert_rows(
        deduplicated.select("doc_id", "digest"), [(i, "extra") for i in expected_ids]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate(table(spark, [])).collect() == []
