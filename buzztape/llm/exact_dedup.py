"""Exact deduplication using a sharded cuckoo filter index.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Content is written to a bucketed table as it is read. Only a 64-bit key derived from each
SHA-256 digest is shuffled to the shards, which probe their cuckoo filters in vectorized batches. A
miss means the key is new. On a hit, the content is fetched from its bucket and compared, so hash
collisions never merge different texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from buzztape.llm.content_store import (
    ADDRESS_COLUMNS,
    ContentStore,
    open_store,
    scratch_store,
)
from buzztape.llm.cuckoo import CuckooFilter
from buzztape.llm.documents import WHITESPACE_CHARS, document_key_columns
from buzztape.llm.runtime import (
    unique_column_name,
    list_array,
    map_batches,
    materialize,
)
from buzztape.operators.joins import dimension_join, lookup_join, prepare_salted_join
from buzztape.sources.keyed_table import KeyedTable
from buzztape.sources.sinks import create_empty_df

# Approximate number of keys per shard, and per probe/insert batch.
SHARD_KEYS = 100_000
PROBE_KEYS = 4096

_TEXT_SCHEMA = """
    doc_id bigint, text_hash bigint, length int, content binary, digest binary, key bigint
"""
_ENTRY = ["key", "copies", "length", "doc_id", *ADDRESS_COLUMNS]
_SHARD_SCHEMA = """
    shard bigint, filter binary,
    entries array<struct<
        key bigint, copies bigint, length int, doc_id bigint, load string, block bigint, row bigint
    >>
"""
_KEYS = pa.schema({"key": pa.int64()})


def deduplicate(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Group exact duplicates and flag one row to keep per group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for each row.

    The row with the most code points is kept, with ties broken by lowest `doc_id`, nulls last.
    Exactly one row per group is `kept`, even if rows are identical. Null, empty and blank texts form
    one group. Texts are compared in full regardless of length. Other columns are ignored, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    num_buckets = max(docs.select("text").rdd.getNumPartitions(), 1)
    with scratch_store(spark, _TEXT_SCHEMA, num_buckets) as store:
        metadata = _store_content(docs, store)
        shards = (
            shards
            or metadata.count() // SHARD_KEYS
            + 2 * spark.sparkContext.defaultParallelism
        )
        hits = _probe_filters(
            metadata, create_empty_df(spark, _SHARD_SCHEMA), shards, inserting=True
        )
        candidates = store.fetch(_filter_hits(metadata, hits))
    groups = materialize(_group_duplicates(candidates.rows))
    salted_join = prepare_salted_join(candidates.rows, ["key", "content"], "row")
    verified = materialize(salted_join(groups.rows.hint("merge")).drop("content")).rows
    candidates.discard()
    groups.discard()

    singletons = _filter_misses(metadata, hits).withColumns(
        {"group_size": lit(1), "best": _dedup_sort_key()}
    )
    return verified.unionByName(singletons).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


@dataclass(frozen=True)
class DigestIndex:
    """A persistent index of distinct texts, stored in a directory. Supports one writer at a time.

    Each shard is one row holding its cuckoo filter and the key and address of each indexed text. An
    update rewrites only the affected shards and is committed only once all of them are written.
    Content is append-only, so a deleted text's content remains on disk, unreferenced by the index.
    """

    spark: SparkSession
    path: str
    shards: int

    @classmethod
    def create(cls, spark: SparkSession, path: str, shards: int) -> DigestIndex:
        """Create an empty index in a new directory. Allow one shard per SHARD_KEYS expected texts."""
        spark.range(1).select(lit(shards).alias("shards")).write.parquet(
            f"{path}/layout"
        )
        return cls(spark, path, shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an existing index from `path`."""
        return cls(spark, path, spark.read.parquet(f"{path}/layout").first().shards)

    def entries(self) -> DataFrame:
        """Return each text's `content` and `copies`, and its canonical copy's `length` and `doc_id`."""
        with self._open_store() as store:
            return store.fetch(_explode_entries(self._table.read())).rows.drop(
                "key", *ADDRESS_COLUMNS
            )

    def insert(self, docs: DataFrame) -> None:
        """Insert documents. Duplicates are combined before the shuffle to avoid hot keys."""
        with self._open_store() as store:
            new_entries = _store_content(docs, store).select(*_ENTRY)
            affected_shards = self._shards_of(new_entries)
            hits = _probe_filters(
                new_entries, affected_shards, self.shards, inserting=True
            )
            all_entries = _explode_entries(affected_shards).unionByName(new_entries)
            candidates = store.fetch(_filter_hits(all_entries, hits))
        merged = _group_duplicates(candidates.rows).select(
            "key", col("group_size").alias("copies"), "best.*"
        )
        singletons = _filter_misses(all_entries, hits)
        self._rewrite(affected_shards, singletons.unionByName(merged.select(*_ENTRY)))
        candidates.discard()

    def delete(self, docs: DataFrame) -> None:
        """Remove these documents' texts, including all copies. Texts not in the index are ignored."""
        texts = materialize(
            _add_content_hashes(docs).select("key", "content").distinct()
        ).rows
        to_delete = materialize(
            self._candidates(texts).join(texts, ["key", "content"]).drop("content")
        ).rows
        affected_shards = self._shards_of(to_delete)
        self._rewrite(
            affected_shards,
            _explode_entries(affected_shards).join(
                to_delete, ADDRESS_COLUMNS, "left_anti"
            ),
        )

    def mark_known(self, docs: DataFrame) -> DataFrame:
        """Add a `known` flag for indexed texts. Stored content is fetched only for filter hits."""
        content_col = unique_column_name("content")
        flag_col = unique_column_name("known")
        candidates = self._candidates(
            materialize(_add_content_hashes(docs).select("key")).rows
        )
        candidates = candidates.select(
            col("content").alias(content_col), lit(True).alias(flag_col)
        )
        joined = lookup_join(
            docs.withColumn(content_col, _normalized_content()),
            candidates,
            [content_col],
        )
        return joined.withColumn("known", isnotnull(flag_col)).drop(
            content_col, flag_col
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/shards", _SHARD_SCHEMA, ["shard"])

    def _open_store(self) -> AbstractContextManager[ContentStore]:
        return open_store(
            self.spark, f"{self.path}/contents", _TEXT_SCHEMA, self.shards
        )

    def _shards_of(self, keys: DataFrame) -> DataFrame:
        shard_ids = materialize(keys.select(_shard_id(self.shards)).distinct()).rows
        return materialize(
            dimension_join(self._table.read(), shard_ids, ["shard"], "left_semi")
        ).rows

    def _candidates(self, keys: DataFrame) -> DataFrame:
        """Fetch the index entries and content for keys that hit a cuckoo filter."""
        shard_rows = self._shards_of(keys)
        hits = _probe_filters(keys, shard_rows, self.shards, inserting=False)
        with self._open_store() as store:
            return store.fetch(_filter_hits(_explode_entries(shard_rows), hits)).rows

    def _rewrite(self, affected_shards: DataFrame, live: DataFrame) -> None:
        entries = materialize(
            live.select(_shard_id(self.shards), *_ENTRY)
        ).rows.groupBy("shard")
        updated_shards = entries.cogroup(affected_shards.groupBy("shard")).applyInArrow(
            _update_shard, _SHARD_SCHEMA
        )
        self._table.upsert(updated_shards, self._table.next_version())


def probe_and_insert(
    live: CuckooFilter, stored_keys: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Probe a filter containing `stored_keys`, insert the misses, and return the distinct hits.

    Duplicate keys are probed again in a final batch, so they are always reported as hits.
    """
    unique_keys, counts = np.unique(keys, return_counts=True)
    inserted, hits = [stored_keys], []
    for batch in [
        *np.array_split(unique_keys, len(unique_keys) // PROBE_KEYS + 1),
        unique_keys[counts > 1],
    ]:
        is_hit = live.contains(batch)
        hits.append(batch[is_hit])
        inserted.append(batch[~is_hit])
        if not live.insert(inserted[-1]):
            live = CuckooFilter.holding(np.concatenate(inserted), 2 * live.buckets)
    return np.unique(np.concatenate(hits))


def _probe_filters(
    keys: DataFrame, shard_rows: DataFrame, shards: int, inserting: bool
) -> DataFrame:
    """Return each `key` that hits its shard's filter. If `inserting`, input keys can match each other."""

    def probe_shard(key_table: pa.Table, shard: pa.Table) -> pa.Table:
        (cuckoo_filter, stored_keys), probe_keys = (
            _deserialize_shard(shard),
            key_table["key"].to_numpy(),
        )
        if inserting:
            return pa.table(
                [probe_and_insert(cuckoo_filter, stored_keys, probe_keys)], schema=_KEYS
            )
        return pa.table(
            [np.unique(probe_keys[cuckoo_filter.contains(probe_keys)])], schema=_KEYS
        )

    capped_keys = map_batches(keys.select("key"), _cap_duplicate_keys, _KEYS).select(
        "key", _shard_id(shards)
    )
    by_shard = capped_keys.groupBy("shard").cogroup(shard_rows.groupBy("shard"))
    return materialize(by_shard.applyInArrow(probe_shard, "key bigint")).rows


def _cap_duplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit at most two copies of each key per batch, since two are enough to produce a hit."""
    for batch in batches:
        unique_keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch(
            [np.repeat(unique_keys, np.minimum(counts, 2))], schema=_KEYS
        )


def _deserialize_shard(shard: pa.Table) -> tuple[CuckooFilter, np.ndarray]:
    """Return a shard's cuckoo filter and stored keys. Both are empty if the shard has no row yet."""
    if not len(shard):
        return CuckooFilter(), np.empty(0, np.int64)
    keys = pc.struct_field(pc.list_flatten(shard["entries"]), "key")
    return CuckooFilter.from_bytes(shard["filter"][0].as_py()), keys.to_numpy()


def _update_shard(
    number: tuple[pa.Scalar, ...], entries: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the shard's row with its entries replaced and the key delta applied to its filter."""
    (cuckoo_filter, old_keys), new_keys = (
        _deserialize_shard(shard),
        entries["key"].to_numpy(),
    )
    keys, inverse = np.unique(np.concatenate([old_keys, new_keys]), return_inverse=True)
    delta = np.bincount(
        inverse, np.repeat([-1, 1], [len(old_keys), len(new_keys)])
    ).astype(np.int64)
    cuckoo_filter.delete(np.repeat(keys, np.maximum(-delta, 0)))
    if not cuckoo_filter.insert(np.repeat(keys, np.maximum(delta, 0))):
        cuckoo_filter = CuckooFilter.holding(new_keys, 2 * cuckoo_filter.buckets)
    fields = [entries[name].combine_chunks() for name in _ENTRY]
    entry_list = list_array(
        pa.StructArray.from_arrays(fields, _ENTRY), np.array([len(entries)])
    )
    return pa.table(
        {
            "shard": [number[0].as_py()],
            "filter": [cuckoo_filter.to_bytes()],
            "entries": entry_list,
        }
    )


def _group_duplicates(candidates: DataFrame) -> DataFrame:
    """Group by key and content, returning the `group_size` and the canonical row as `best`."""
    return candidates.groupBy("key", "content").agg(
        F.sum("copies").alias("group_size"), F.min(_dedup_sort_key()).alias("best")
    )


def _dedup_sort_key() -> Column:
    negated_length = (-col("length")).alias("shortness")
    is_null_id = isnull("doc_id").alias("no_id")
    return struct(negated_length, is_null_id, "doc_id", "length", *ADDRESS_COLUMNS)


def _store_content(docs: DataFrame, store: ContentStore) -> DataFrame:
    """Write the documents' content to the store and return their metadata."""
    return materialize(store.add(_add_content_hashes(docs))).rows.withColumn(
        "copies", lit(1)
    )


def _add_content_hashes(docs: DataFrame) -> DataFrame:
    length = zeroifnull(F.length("text"))
    return (
        docs.select(
            *document_key_columns(),
            length.alias("length"),
            _normalized_content().alias("content"),
        )
        .withColumn("digest", _digest(col("content")))
        .withColumn("key", xxhash64("digest"))
    )


def _explode_entries(shards: DataFrame) -> DataFrame:
    return shards.select(inline("entries"))


def _filter_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    return dimension_join(rows, hits, ["key"], "left_semi")


def _filter_misses(rows: DataFrame, hits: DataFrame) -> DataFrame:
    return dimension_join(rows, hits, ["key"], "left_anti")


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("key"), lit(shards)).alias("shard")


def _normalized_content() -> Column:
    return regexp_replace(coalesce("text", lit("")), f"[{WHITESPACE_CHARS}]+", "").cast(
        "binary"
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))
