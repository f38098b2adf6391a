"""Build a trie of shared conversation prefixes and measure the savings from deduplicating them.

Turns are hashed to 128-bit digests, and conversations are split into short segments so that matrix
width stays bounded for very long conversations. Segments are range-partitioned by path and then by
conv_id, which spreads a common prefix, or a heavily duplicated conversation, over many shards. Each
shard is aggregated as a `TurnMatrix`. Only the nodes on a shard's first and last path can span
shards, so only those are merged afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buzztape.llm.runtime import map_batches, prepare_workers, materialize
from buzztape.llm.turn_matrix import (
    ID_BYTES,
    PARTIAL_NODES_SCHEMA,
    CONTRIBUTIONS_SCHEMA,
    TurnMatrix,
)
from buzztape.operators.joins import dimension_join
from buzztape.operators.rows import with_prefix_sums

# A node is keyed by the smallest conv_id among its members and by its depth.
NODE_KEYS = ["conv_id", "depth"]

# Approximate number of rows and columns in a shard's matrix.
SHARD_ROWS = 100_000
SEGMENT_TURNS = 16

# Prefix sums over a conversation are computed in buckets of 2**SLAB_BITS turns.
SLAB_BITS = 16

_DIGESTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie: its `nodes`, and the terminal node of each conversation in `endings`.

    A node is a distinct prefix of turns, and its members are the conversations with that prefix.
    Its columns are conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (leaves in its subtree, including the node itself) and
    saved_tokens (the subtree's sum of each node's last turn size times `n_convs - 1`).

    `endings` has a node's conv_id and depth, and an ascending list `ending_ids`. A node where
    very many conversations end has several rows, with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's conv_id, role and text, with its 1-based `depth` in the conversation.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text
    becomes an empty string, and duplicate rows count as separate turns. Rows with a null conv_id
    are dropped. Other columns are ignored.
    """
    cleaned = turns.where(isnotnull("conv_id")).select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    bucket = shiftright("turn", SLAB_BITS)
    sort_keys = ["turn", "role", "text"]
    numbered = with_prefix_sums(cleaned, ["conv_id"], bucket, sort_keys, earlier=lit(1))
    return numbered.select(
        "conv_id", (col("earlier") + 1).alias("depth"), "role", "text"
    )


def fingerprint_turns(
    numbered_turns: DataFrame, size: Column | None = None
) -> DataFrame:
    """Replace each turn's role and text with a `turn_id` hash and a `size` (bytes by default)."""
    turn_id = _short_digest(concat_ws(":", octet_length("role"), "role", "text"))
    size = octet_length("text") if size is None else zeroifnull(size)
    return numbered_turns.select(
        *NODE_KEYS, turn_id.alias("turn_id"), size.cast("long").alias("size")
    )


def build_trie(
    fingerprints: DataFrame,
    conversations: DataFrame | None = None,
    shard_rows: int = SHARD_ROWS,
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build a trie from `fingerprint_turns` output, comparing turns by their 128-bit digests.

    `conversations` may supply additional conv_ids; those with no turns end at the root. With no
    conversations there are no nodes, not even a root. Shard and segment sizes do not affect results.
    """
    prepare_workers(fingerprints.sparkSession)
    shards = _range_partition_segments(
        _build_segments(fingerprints, conversations, segment_turns), shard_rows
    )
    partial_nodes = materialize(
        shards.join(
            _compute_descendant_contributions(shards, segment_turns),
            ["conv_id", "base"],
            "left",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: TurnMatrix(shard).node_parts(segment_turns),
            from_arrow_schema(PARTIAL_NODES_SCHEMA),
        )
    )
    return _merge_partial_nodes(partial_nodes.rows)


def with_texts(nodes: DataFrame, numbered_turns: DataFrame) -> DataFrame:
    """Add the role and text of each node's last turn. Both are null for the root."""
    return nodes.join(numbered_turns, NODE_KEYS, "left")


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending at each.

    SHA-256 cannot be merged from partial results. A node's id lists are therefore sorted by the
    shards, serialised in parallel and streamed through one hasher; no task holds more than a batch.
    """
    serialised_ids = array_join(col("ending_ids").cast("array<string>"), ",").cast(
        "binary"
    )
    id_lists = (
        trie.endings.select(
            *NODE_KEYS, col("ending_ids")[0].alias("first"), serialised_ids.alias("ids")
        )
        .repartition(*NODE_KEYS)
        .sortWithinPartitions(*NODE_KEYS, "first")
        .drop("first")
    )
    digests = map_batches(id_lists, _digest_lists, _DIGESTS_SCHEMA).hint("merge")
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, NODE_KEYS, "left").fillna(
        empty_digest, "ends_sha256"
    )


def _build_segments(
    fingerprints: DataFrame, conversations: DataFrame | None, width: int
) -> DataFrame:
    """Build each segment's `path` and `sizes`, keyed by conv_id and `base` (its turn offset).

    A full segment is always followed by another, possibly empty. The path starts with a digest of
    all earlier turns, derived from prefix sums to avoid a sequential scan of the conversation.
    """
    depth = col("depth")
    turn = struct("depth", "turn_id", "size")
    bases = array_distinct(
        array(depth - 1 - (depth - 1) % width, depth - depth % width)
    )
    segmented_turns = fingerprints.withColumn("base", explode(bases)).select(
        "conv_id", "base", when(depth > col("base"), turn).alias("step")
    )
    if conversations is not None:
        segmented_turns = segmented_turns.unionByName(
            conversations.select("conv_id", lit(0).alias("base")), True
        )
    segments = materialize(
        segmented_turns.where(isnotnull("conv_id"))
        .groupBy("conv_id", "base")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            "base",
            array_join("steps.turn_id", "").alias("turn_ids"),
            col("steps.size").alias("sizes"),
        )
    ).rows
    hash_halves = {
        half: xxhash64(lit(half), "base", "turn_ids").cast("decimal(28,0)")
        for half in ("high", "low")
    }
    prefix_sums = with_prefix_sums(
        segments, ["conv_id"], shiftright("base", SLAB_BITS), ["base"], **hash_halves
    )
    path = unhex(concat(_short_digest(concat_ws(":", *hash_halves)), "turn_ids"))
    return prefix_sums.select("conv_id", "base", path.alias("path"), "sizes")


def _range_partition_segments(segments: DataFrame, shard_rows: int) -> DataFrame:
    """Assign each segment a `shard`, and add the previous shard's last path to each shard."""
    staged = materialize(segments, rows=count("*"))
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(staged.totals["rows"] / shard_rows), parallelism)
    # Range boundaries are sampled, so materialize the result to keep shard assignments stable.
    partitioned = staged.rows.repartitionByRange(num_shards, "path", "conv_id")
    sharded = materialize(partitioned.withColumn("shard", spark_partition_id())).rows
    staged.discard()
    # This unpartitioned window processes only one row per shard.
    previous_path = lag(F.max("path")).over(Window.orderBy("shard"))
    boundaries = materialize(
        sharded.groupBy("shard").agg(previous_path.alias("path")).dropna()
    ).rows
    return sharded.unionByName(boundaries, allowMissingColumns=True)


def _compute_descendant_contributions(shards: DataFrame, width: int) -> DataFrame:
    """Sum a conversation's contributions below each full segment's last node, by conv_id and base."""
    base = col("base")
    contributions = materialize(
        shards.where((base > 0) | isnull("conv_id"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: TurnMatrix(shard).shares(),
            from_arrow_schema(CONTRIBUTIONS_SCHEMA),
        )
    ).rows
    forks, saved = col("forks"), col("saved")
    bucket = shiftright(-base, SLAB_BITS)
    suffix_sums = with_prefix_sums(
        contributions, ["conv_id"], bucket, [-base], more_forks=forks, more_saved=saved
    )
    return suffix_sums.select(
        "conv_id",
        (base - width).alias("base"),
        "children",
        (forks + col("more_forks")).alias("forks"),
        (saved + col("more_saved")).alias("saved"),
    ).hint("merge")


def _merge_partial_nodes(partials: DataFrame) -> Trie:
    """Merge partial nodes at shard boundaries and propagate their final ids to their children."""
    interior = partials.where(isnull("edge"))
    boundary = partials.where(isnotnull("edge"))
    min_columns = ("conv_id", "depth", "parent_conv_id", "joint", "parent_edge")
    merged = materialize(
        boundary.groupBy("edge").agg(
            *(F.min(name).alias(name) for name in min_columns),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "children", "forks", "saved")
            ),
        )
    ).rows

    def resolve_node_ids(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        id_lookup = merged.select(
            col("edge").alias(join_key), col("conv_id").alias("smallest")
        )
        joined = dimension_join(df, id_lookup, [join_key], "left")
        return joined.withColumn(id_column, coalesce("smallest", id_column))

    nodes = interior.select(*merged.columns).unionByName(merged).where(~col("joint"))
    endings = resolve_node_ids(
        partials.where(F.size("ending_ids") > 0), "edge", "conv_id"
    )
    return Trie(
        resolve_node_ids(nodes, "parent_edge", "parent_conv_id").select(
            *NODE_KEYS,
            "parent_conv_id",
            "n_convs",
            col("children").alias("n_children"),
            (col("forks") + 1).alias("n_leaves"),
            col("saved").alias("saved_tokens"),
        ),
        endings.select(*NODE_KEYS, "ending_ids"),
    )


def _short_digest(text: Column) -> Column:
    return substring(sha2(text, 256), 1, 2 * ID_BYTES)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                hasher.update(b"," + ids)
            yield *node_key, hasher.hexdigest()

    digests = iter_digests()
    while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*digest_batch)), schema=_DIGESTS_SCHEMA)
