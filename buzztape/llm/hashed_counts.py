"""Build corpus-wide count tables of hashed keys, such as n-grams, and join them back to documents.

A corpus has several keys per word, so one Spark row per key would be many times larger than the
text. Instead, documents are packed into blocks, and all keys of a block that fall into the same
hash bucket share one row:

    blocks    (block, documents)
    exploded  (bucket, block, keys[], counts[])   the distinct keys of each block
    table     (bucket, keys[], counts[])          exploded, summed by bucket and key
    joined    (block, bucket, counts[])           exploded joined to table on bucket and key

A key appears at most once per block, regardless of its frequency. Buckets are hash ranges, so a
block's joined counts, sorted by bucket, align with its sorted keys and need not store them again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from buzztape.llm.documents import document_key_columns
from buzztape.llm.runtime import (
    list_array,
    map_batches,
    release_memory,
    materialize,
    iter_slices,
)
from buzztape.llm.words import count_total_words
from buzztape.sources.workspace import StagedTable

# Bytes of text per block. There are about as many buckets as blocks, so either fits in one task.
BLOCK_BYTES = 6 << 20

KeyExtractor = Callable[[pa.Array], np.ndarray]

_INT64_LIST = pa.list_(pa.int64())
_BLOCKS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "words": pa.int64(),
        "documents": pa.binary(),
    }
)
_EXPLODED_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "keys": _INT64_LIST,
        "counts": pa.list_(pa.int32()),
    }
)
_COUNT_TABLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "keys": _INT64_LIST, "counts": _INT64_LIST}
)
_JOINED_COUNTS_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "counts": _INT64_LIST}
)


@dataclass(frozen=True)
class DocumentBlocks:
    """Staged documents (`row`, `doc_id`, `text_hash`, `text`), packed into compressed blocks.

    `row` is a unique row id. `buckets` is the number of hash buckets, sized to the volume of text.
    """

    table: StagedTable
    words: int
    buckets: int

    @classmethod
    def pack(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DocumentBlocks:
        """Split each partition into blocks of whole documents, without a shuffle."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], block_bytes):
                    block = batch[row_slice]
                    num_words = count_total_words(block["text"])
                    columns = [
                        block["row"][:1],
                        [block.nbytes],
                        [num_words],
                        [_compress(block)],
                    ]
                    yield pa.record_batch(columns, schema=_BLOCKS_SCHEMA)

        keyed_docs = docs.select(
            monotonically_increasing_id().alias("row"), *document_key_columns(), "text"
        )
        blocks = map_batches(keyed_docs, pack_batches, _BLOCKS_SCHEMA)
        table = materialize(blocks, size=F.sum("size"), words=F.sum("words"))
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            parallelism, math.ceil((table.totals["size"] or 0) / block_bytes)
        )
        return cls(table, table.totals["words"] or 0, num_buckets)

    def explode(self, extract_keys: KeyExtractor, num_buckets: int) -> DataFrame:
        """Return each block's distinct keys and their per-block counts, partitioned by hash bucket."""

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, compressed in zip(batch["block"], batch["documents"]):
                    release_memory()
                    keys, counts = np.unique(
                        extract_keys(_decompress(compressed)["text"]),
                        return_counts=True,
                    )
                    bucket_ids, lengths = np.unique(
                        (keys >> 32) * num_buckets >> 32, return_counts=True
                    )
                    columns = [
                        bucket_ids.view(np.int64),
                        pa.repeat(block_id, len(bucket_ids)),
                        list_array(keys.view(np.int64), lengths),
                        list_array(counts.astype(np.int32), lengths),
                    ]
                    yield pa.record_batch(columns, schema=_EXPLODED_SCHEMA)

        return map_batches(
            self.table.rows, explode_blocks, _EXPLODED_SCHEMA
        ).repartition("bucket")

    def with_counts(
        self,
        joined_counts: Sequence[DataFrame],
        block_fn: Callable[[pa.RecordBatch, list[np.ndarray]], Sequence],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply `block_fn` to each block's documents and the counts looked up for its keys.

        It receives one count array per item of `joined_counts`, aligned with the sorted distinct keys.
        """

        def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            counts = [
                _flatten_to_numpy(
                    block_counts.filter(pc.equal(block_counts["lookup"], i)).sort_by(
                        "bucket"
                    )["counts"]
                )
                for i in range(num_lookups)
            ]
            release_memory()
            columns = block_fn(_decompress(block["documents"][0]), counts)
            return pa.table(list(columns), schema=schema)

        num_lookups = len(joined_counts)
        tagged = (df.withColumn("lookup", lit(i)) for i, df in enumerate(joined_counts))
        counts_by_block = reduce(DataFrame.unionByName, tagged).groupBy("block")
        cogrouped = self.table.rows.groupBy("block").cogroup(counts_by_block)
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Return each bucket's sorted keys and counts, keeping keys seen at least `min_count` times."""

    def sum_counts(bucket_rows: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            _flatten_to_numpy(bucket_rows["keys"]), return_inverse=True
        )
        counts = np.bincount(inverse, _flatten_to_numpy(bucket_rows["counts"])).astype(
            np.int64
        )
        is_frequent = counts >= min_count
        lists = [
            list_array(values[is_frequent], np.array([is_frequent.sum()]))
            for values in (keys, counts)
        ]
        return pa.table([bucket_rows["bucket"][:1], *lists], schema=_COUNT_TABLE_SCHEMA)

    return exploded.groupBy("bucket").applyInArrow(
        sum_counts, from_arrow_schema(_COUNT_TABLE_SCHEMA)
    )


def join_counts(exploded: DataFrame, count_table: DataFrame) -> StagedTable:
    """Look up each exploded key's count in `count_table`, defaulting to 0 for missing keys."""

    def look_up_counts(bucket_rows: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        probe_keys = _flatten_to_numpy(bucket_rows["keys"])
        table_keys = _flatten_to_numpy(bucket_counts["keys"])
        indices = np.searchsorted(table_keys, probe_keys)
        counts = np.append(_flatten_to_numpy(bucket_counts["counts"]), 0)[indices]
        counts[np.append(table_keys, 0)[indices] != probe_keys] = 0
        lists = list_array(counts, pc.list_value_length(bucket_rows["keys"]).to_numpy())
        return pa.table(
            [bucket_rows["block"], bucket_rows["bucket"], lists],
            schema=_JOINED_COUNTS_SCHEMA,
        )

    cogrouped = exploded.groupBy("bucket").cogroup(count_table.groupBy("bucket"))
    return materialize(
        cogrouped.applyInArrow(look_up_counts, from_arrow_schema(_JOINED_COUNTS_SCHEMA))
    )


def count_repeated_keys(
    blocks: DocumentBlocks, extract_keys: KeyExtractor
) -> StagedTable:
    """Join a corpus's keys to their corpus-wide counts. Keys that occur only once get a count of 0."""
    exploded = blocks.explode(extract_keys, blocks.buckets)
    return join_counts(exploded, build_count_table(exploded, min_count=2))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _compress(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)
    return sink.getvalue().to_pybytes()


def _decompress(compressed: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(compressed.as_buffer(), options=options).read_next_batch()
