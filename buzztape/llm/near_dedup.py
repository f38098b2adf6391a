"""An exact Jaccard self-join on word shingles, returned as groups of documents or as pairs.

1. Split each text's parity sketch into parts and count them across the corpus. A text's rarest
   parts are its blocking keys; most texts share none of them and need no further processing.
2. Deduplicate texts with identical shingle sets into a single node.
3. Verify each node against two pivots from its buckets (a bucket holds the nodes that share a
   blocking key). This connects a near-duplicate group of any size in a linear number of comparisons.
4. Texts generated from one template share buckets without being similar. Where this would require
   many comparisons, count each text's exclusive shingles to prune most pairs without comparing them.
5. Join the remaining nodes that share a bucket but not yet a component, filter by set size and
   sketch Hamming distance, and verify. No edge between components can be missed.

When all pairs are requested, step 3 is skipped and each node is its own component.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from buzztape.llm.hashed_counts import BLOCK_BYTES, DocumentBlocks, count_repeated_keys
from buzztape.llm.parity_sketch import FOLDED_BITS, Sketches
from buzztape.llm.runtime import materialize, with_arrow_columns
from buzztape.operators.components import connected_components
from buzztape.operators.joins import HASH_BYTES, lookup_join, salted_join
from buzztape.sources.workspace import StagedTable

# Approximate cost of a pivot pass, in sketch comparisons per posting (one node in one bucket).
# Passes continue while both the comparisons saved by the last pass and those remaining exceed it.
PAIRS_PER_LISTING = 16

# Approximate cost of counting one shingle across the corpus, in sketch comparisons.
PAIRS_PER_SHINGLE = 8

# Lookback size: a pair is skipped in a bucket if it shares one of this many preceding buckets.
RECALLED_LISTS = 6

_PROFILES = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_id": pa.binary(),
        "is_listed": pa.bool_(),
        "signatures": pa.list_(pa.int64()),
        "centrality": pa.float32(),
        "sketch": pa.list_(pa.int64()),
        "shingles": pa.binary(),
    }
)
_OVERLAP = pa.schema({"intersection": pa.int64(), "union": pa.int64()})


class SimilarityJoinResult(NamedTuple):
    """Similar pairs of equivalence classes (`pairs`) and the class of each row (`members`)."""

    pairs: DataFrame
    members: DataFrame


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id`, `group_size`, `kept` and `text_hash` for each
    input row.

    Each text is represented by its distinct shingles of `width` words, with A-Z lowercased,
    compared by 64-bit hash. Two rows match if their Jaccard similarity is at least `percent`
    percent. `component_id` is the minimum `doc_id` in the component, and exactly one row with that
    id is marked `kept` in each component.

    Texts that are null or contain no words never match. Duplicate rows and rows with duplicate ids
    are treated as separate documents, and null ids sort last. Texts of any length are compared in
    full. Other columns are ignored, and empty input produces no rows.
    """
    profiles = _build_shingle_profiles(docs, width, percent, block_bytes)
    shingle_sets, nodes, postings = _deduplicate_shingle_sets(profiles)
    stars = _find_connected_components(postings, nodes, percent)

    labeled_sets = materialize(_with_component(shingle_sets, stars)).rows
    groups = labeled_sets.groupBy("component").agg(
        F.min("best").alias("keeper"), F.sum("n").alias("group_size")
    )
    group_assignments = lookup_join(labeled_sets, groups, ["component"]).select(
        "set_id", "keeper", "group_size"
    )
    return lookup_join(profiles, group_assignments, ["set_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (coalesce("keeper.row", "row") == col("row")).alias("kept"),
        "text_hash",
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, block_bytes: int = BLOCK_BYTES
) -> SimilarityJoinResult:
    """Return all similar pairs, using the same matching rule as `group_near_duplicates`.

    Rows with identical shingle sets form an equivalence class and are not paired with each other.

    `pairs` has `class_a`, `class_b`, `intersection`, `union` and `jaccard`, once per pair with the
    smaller class id first. `members` has, per input row, `doc_id`, `n_shingles`, `class_id` (the
    minimum `doc_id` with the same set) and `n_links` (the number of other rows it matches).

    A text that is null or contains no words forms its own class with no matches. Duplicate rows and
    rows with duplicate ids are treated as separate documents, and null ids sort last. Texts are
    compared in full. Other columns are ignored, and empty input produces no rows.

    The pair count is quadratic in the number of distinct, mutually similar texts. For
    deduplication, use `group_near_duplicates`, which does not need to enumerate every pair.
    """
    profiles = _build_shingle_profiles(docs, width, percent, block_bytes)
    shingle_sets, nodes, postings = _deduplicate_shingle_sets(profiles)
    bucket_members = _find_cross_component_members(
        postings.withColumn("component", col("node")), 0
    )
    node_cols = ("node_a", "node_b")
    ordered_pairs = _find_cross_component_pairs(bucket_members, nodes, percent).select(
        least(*node_cols), greatest(*node_cols)
    )
    candidates = materialize(
        ordered_pairs.toDF(*node_cols).distinct(), rows=F.count("*")
    )
    edges = materialize(_verify_candidates(candidates, nodes, percent)).rows
    for side in "ab":
        endpoints = shingle_sets.select(
            col("node").alias(f"node_{side}"), struct("best", "n").alias(side)
        )
        edges = lookup_join(
            edges, endpoints, [f"node_{side}"], "inner", candidates.totals["rows"]
        )
    edges = materialize(edges).rows

    pairs = edges.select(
        least("a.best", "b.best")["doc_id"].alias("class_a"),
        greatest("a.best", "b.best")["doc_id"].alias("class_b"),
        "intersection",
        "union",
        (col("intersection") / col("union")).alias("jaccard"),
    )
    neighbor_counts = (
        edges.select("node_a", "b.n")
        .union(edges.select("node_b", "a.n"))
        .groupBy(col("node_a").alias("node"))
        .agg(F.sum("n").alias("partners"))
    )
    members = lookup_join(
        profiles, shingle_sets.join(neighbor_counts, "node", "left"), ["set_id"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("best.doc_id", "doc_id").alias("class_id"),
        (zeroifnull(col("n") - 1) + zeroifnull("partners")).alias("n_links"),
    )
    return SimilarityJoinResult(pairs, members)


def _build_shingle_profiles(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Profile each document's shingle set, storing sketch and shingles only if it may match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")

    def profile_batch(batch: pa.RecordBatch, key_counts: list[np.ndarray]) -> list:
        sketches = build_sketches(batch["text"])
        blocking_keys = sketches.listings(key_counts[0])

        def get_candidate_fields(text_idx: int) -> tuple:
            if text_idx not in blocking_keys:
                return False, None, None, None, None
            return (
                True,
                *blocking_keys[text_idx],
                sketches.folded(text_idx),
                sketches.sets[text_idx].tobytes(),
            )

        return [
            *batch.select(["row", "doc_id", "text_hash"]).columns,
            sketches.sizes,
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sketches.sets],
            *zip(*map(get_candidate_fields, range(len(batch)))),
        ]

    blocks = DocumentBlocks.pack(docs, block_bytes)
    build_sketches = partial(Sketches, width=width, percent=percent)
    frequencies = count_repeated_keys(
        blocks, lambda texts: build_sketches(texts).parts()[0]
    )
    profiles = materialize(
        blocks.with_counts([frequencies.rows], profile_batch, _PROFILES)
    )
    frequencies.discard()
    blocks.table.discard()
    return profiles.rows


def _deduplicate_shingle_sets(
    profiles: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct candidate sets, their profiles by `node`, and their bucket postings.

    Each set has a `node` id, a row count `n`, and a representative row `best`.
    """
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "row")
    shingle_sets = materialize(
        profiles.filter("is_listed")
        .groupBy("set_id")
        .agg(
            F.min("row").alias("node"),
            F.min(sort_key).alias("best"),
            F.count("*").alias("n"),
        )
    ).rows
    nodes = profiles.withColumnRenamed("row", "node")
    postings = nodes.join(shingle_sets, "node", "left_semi").select(
        "node", "centrality", explode("signatures").alias("signature")
    )
    return shingle_sets, nodes.filter("is_listed"), materialize(postings).rows


def _find_connected_components(
    postings: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame | None:
    """Return star edges from each matched node (`high`) to its component's minimum node (`low`)."""
    stars = None
    members = _find_cross_component_members(
        postings.withColumn("component", col("node")), 0
    )
    for iteration in count(1):
        prev_pair_count = members.totals["pairs"]
        if not prev_pair_count:
            return stars
        stars = _linked(stars, _select_pivot_pairs(members.rows), nodes, percent)
        labeled_postings = materialize(
            _with_component(members.rows.select(*postings.columns), stars)
        )
        members.discard()
        members = _find_cross_component_members(labeled_postings.rows, iteration)
        labeled_postings.discard()
        pair_count = members.totals["pairs"] or 0
        if (
            min(pair_count, prev_pair_count - pair_count)
            <= PAIRS_PER_LISTING * members.totals["rows"]
        ):
            break
    if not pair_count:
        return stars
    return _linked(
        stars, _find_cross_component_pairs(members, nodes, percent), nodes, percent
    )


def _with_component(rows: DataFrame, stars: DataFrame | None) -> DataFrame:
    if stars is None:
        return rows.withColumn("component", col("node"))
    joined = rows.join(stars.withColumnRenamed("high", "node"), "node", "left")
    return joined.withColumn("component", coalesce("low", "node")).drop("low")


def _find_cross_component_members(members: DataFrame, iteration: int) -> StagedTable:
    """Return the members of buckets that span multiple components, each with its bucket's `pivot`.

    The pivot comes from the bucket's largest component, whose members are flagged `at_home`. It is
    the most central member in iteration 0 and a random member afterwards. The `pairs` total is the
    number of comparisons needed to resolve these buckets.
    """
    pivot_score = xxhash64("node", lit(iteration)) if iteration else col("centrality")
    largest_component = F.max(struct("n", "merit", "component", "pivot")).alias("home")
    buckets = (
        members.groupBy("signature", "component")
        .agg(
            F.count("*").alias("n"),
            F.max(pivot_score).alias("merit"),
            max_by("node", pivot_score).alias("pivot"),
        )
        .groupBy("signature")
        .agg(F.sum("n").alias("length"), largest_component)
        .filter(col("home.n") < col("length"))
    )
    in_pivot_component = (col("component") == col("home.component")).alias("at_home")
    unresolved_members = lookup_join(members, buckets, ["signature"], "inner").select(
        *members.columns, "length", "home.pivot", in_pivot_component
    )
    pair_count = F.sum(when(~col("at_home"), col("length").cast("double")))
    return materialize(unresolved_members, rows=F.count("*"), pairs=pair_count)


def _select_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with up to two pivots from other components.

    These are the most frequent pivot across its buckets and the pivot of its largest bucket.
    """
    pivot_stats = (
        members.filter(~col("at_home"))
        .groupBy(col("node").alias("node_a"), "pivot")
        .agg(F.count("*").alias("lists"), F.max("length").alias("length"))
    )
    pivot_exprs = (
        F.max(struct(metric, "pivot"))["pivot"] for metric in ("lists", "length")
    )
    selected_pivots = pivot_stats.groupBy("node_a").agg(
        array_distinct(array(*pivot_exprs)).alias("pivots")
    )
    return selected_pivots.select("node_a", explode("pivots").alias("node_b"))


def _with_margins(members: StagedTable, nodes: DataFrame, percent: int) -> DataFrame:
    """Prune members that cannot match within their bucket, and add the `is_lean` flag.

    A shingle exclusive to one component adds to the symmetric difference with any node outside it.
    A node's other shingles determine the largest difference it allows (`room`), which must cover
    both its exclusive shingles (`own`) and those of its match. In a matching pair, the node with
    fewer exclusive shingles therefore satisfies `2 * own <= room`, recorded as `is_lean`. Counting
    is skipped when it would cost more than comparing the pairs.
    """
    unresolved_nodes = nodes.join(
        members.rows.select("node", "component").distinct(), "node"
    )
    pair_count = members.totals["pairs"] or 0
    has_few_pairs = pair_count <= PAIRS_PER_LISTING * members.totals["rows"]
    if (
        has_few_pairs
        or pair_count
        <= PAIRS_PER_SHINGLE * unresolved_nodes.agg(F.sum("n_shingles")).first()[0]
    ):
        return members.rows.withColumn("is_lean", lit(True))

    byte_pos = explode(sequence(lit(1), length("shingles"), lit(HASH_BYTES)))
    shingle = substring("shingles", col("start"), HASH_BYTES).alias("shingle")
    node_shingles = materialize(
        unresolved_nodes.withColumn("start", byte_pos).select(
            "node", "component", shingle
        )
    )
    shingle_exclusivity = node_shingles.rows.groupBy("shingle").agg(
        (F.min("component") == F.max("component")).alias("is_own")
    )
    # Express `own` and `room` in units of 1 / percent so that both stay integers.
    margins = (
        lookup_join(node_shingles.rows, shingle_exclusivity, ["shingle"], "inner")
        .groupBy("node")
        .agg(
            (count_if("is_own") * percent).alias("own"),
            (count_if(~col("is_own")) * (100 - percent)).alias("room"),
        )
    )
    member_margins = materialize(members.rows.join(margins, "node")).rows
    node_shingles.discard()
    bucket_minimums = member_margins.groupBy("signature").agg(
        F.min("own").alias("least_own")
    )
    exclusive_count = col("own")
    max_difference = col("room")
    joined = lookup_join(member_margins, bucket_minimums, ["signature"], "inner")
    viable_members = joined.filter(exclusive_count + col("least_own") <= max_difference)
    return materialize(
        viable_members.select(
            *members.rows.columns,
            (2 * exclusive_count <= max_difference).alias("is_lean"),
        )
    ).rows


def _find_cross_component_pairs(
    unresolved_members: StagedTable, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return cross-component pairs that share a bucket and pass the size and sketch filters.

    Similar texts share long runs of consecutive buckets. A pair is emitted only at the start of a
    run, so it is always emitted for the first bucket it shares.
    """
    members = _with_margins(unresolved_members, nodes, percent)
    position = col("place")
    lookback = least(position, lit(RECALLED_LISTS))
    member_sketches = (
        nodes.select("node", "n_shingles", "sketch", "signatures")
        .join(members.select("node").distinct(), "node")
        .select("*", posexplode("signatures").alias("place", "signature"))
        .withColumn("earlier", F.slice("signatures", position - lookback + 1, lookback))
        .drop("signatures")
        .join(members, ["node", "signature"])
    )

    def build_join_side(
        rows: DataFrame, suffix: str, lean_lanes: list[int], other_lanes: list[int]
    ) -> DataFrame:
        col_names = ("node", "component", "at_home", "n_shingles", "sketch", "earlier")
        lane = explode(
            when(col("is_lean"), lit(lean_lanes)).otherwise(lit(other_lanes))
        )
        suffixed_cols = (col(name).alias(f"{name}_{suffix}") for name in col_names)
        return rows.select("signature", lane.alias("lane"), *suffixed_cols)

    # The `lane` join key requires `is_lean` on at least one side. Lane 0 joins flagged left rows
    # to all right rows, and lane 1 joins the remaining left rows to flagged right rows.
    left = build_join_side(
        member_sketches.filter(~col("at_home")), "a", lean_lanes=[0], other_lanes=[1]
    )
    right = build_join_side(member_sketches, "b", lean_lanes=[0, 1], other_lanes=[0])
    joined = salted_join(left, right, ["signature", "lane"], "node_a", "node_b")
    word_indices = range(FOLDED_BITS // 64)
    xor_words = (
        col("sketch_a")[i].bitwiseXOR(col("sketch_b")[i]) for i in word_indices
    )
    hamming_distance = reduce(add, map(bit_count, xor_words))
    size_a = col("n_shingles_a")
    size_b = col("n_shingles_b")
    difference_bound = (size_a + size_b) * (100 - percent)
    candidates = joined.filter(
        (col("at_home_b") | (col("component_a") < col("component_b")))
        & (F.abs(size_a - size_b) * (100 + percent) <= difference_bound)
        & (hamming_distance * (100 + percent) <= difference_bound)
        & ~arrays_overlap("earlier_a", "earlier_b")
    )
    return candidates.select("node_a", "node_b").distinct()


def _linked(
    stars: DataFrame | None, pairs: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame | None:
    """Verify candidate pairs and merge the resulting edges into the connected components."""
    candidates = materialize(pairs, rows=F.count("*"))
    if not candidates.totals["rows"]:
        return stars
    new_edges = _verify_candidates(candidates, nodes, percent).select(
        greatest("node_a", "node_b").alias("high"),
        least("node_a", "node_b").alias("low"),
    )
    edges = materialize(
        new_edges if stars is None else new_edges.unionByName(stars), rows=F.count("*")
    )
    candidates.discard()
    return connected_components(edges.rows, edges.totals["rows"])


def _verify_candidates(
    candidates: StagedTable, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return candidates that meet the Jaccard threshold, with `intersection` and `union` sizes."""

    def compute_overlap(shingles_a: pa.Array, shingles_b: pa.Array) -> list:
        intersections, unions = [], []
        for pair in zip(shingles_a, shingles_b):
            hashes = np.concatenate(
                [np.frombuffer(side.as_buffer(), np.uint64) for side in pair]
            )
            hashes.sort(kind="stable")
            intersections.append(int(np.count_nonzero(hashes[1:] == hashes[:-1])))
            unions.append(len(hashes) - intersections[-1])
        return [intersections, unions]

    def select_shingles(suffix: str) -> DataFrame:
        return nodes.select("node", "shingles").toDF(
            f"node_{suffix}", f"shingles_{suffix}"
        )

    pair_shingles = lookup_join(
        candidates.rows,
        select_shingles("b"),
        ["node_b"],
        "inner",
        candidates.totals["rows"],
    ).join(select_shingles("a"), "node_a")
    overlaps = with_arrow_columns(
        pair_shingles, compute_overlap, ["shingles_a", "shingles_b"], _OVERLAP
    )
    similar_pairs = overlaps.filter(100 * col("intersection") >= percent * col("union"))
    return similar_pairs.select("node_a", "node_b", *_OVERLAP.names)
