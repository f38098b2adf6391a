"""Reply tree operators: roots, depths, subtree aggregates and inherited tickers.

All operators use pointer doubling. Each iteration at least doubles the distance traversed up the
ancestor chain, so a chain of 1,000 replies takes ten iterations, and only unresolved comments
carry over. Threads are never collected into one task and no transitive closure is built.
If an iteration resolves nothing, all remaining chains lead into cycles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buzztape.operators.comments import deduplicate_deliveries, truncated_body
from buzztape.operators.joins import is_below_skew_threshold, lookup_join
from buzztape.operators.mentions import find_tickers
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, stage

# When few comments remain, startup overhead dominates, so each iteration takes several hops.
HOPS_WHEN_FEW = 5


def resolve_roots(
    comments: DataFrame, **folds: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each comment_id with its `depth` and `root`, a struct of the root's columns.

    `comments` has one row per comment_id, with parent_id and any columns needed from the root. A
    root is a comment whose parent is not in `comments`. Both results are null on a cyclic chain.

    Columns named in `folds` are instead aggregated along the chain, using an associative function
    of the comment's value and its ancestors' combined value (null if it has no ancestors).
    """
    initial = comments.select(
        "comment_id",
        struct(*comments.drop("parent_id", *folds).columns).alias("root"),
        lit(0).alias("depth"),
        col("parent_id").alias("above"),
        *folds,
    )
    folded_cols = [
        fold(col(c), col("ancestor")[c]).alias(c) for c, fold in folds.items()
    ]
    staged = stage(initial, HIGH_COMPRESSION_CODEC, climbing=count("above"))
    previous_count = None
    resolved = []
    resolved_ancestors = []
    while True:
        resolved.append(staged.rows.filter(isnull("above")))
        active = staged.rows.filter(isnotnull("above"))
        active_count = staged.totals["climbing"]
        if active_count in (0, previous_count):
            break
        resolved_ancestors.append(resolved[-1])
        ancestor_ids = active.select(col("above").alias("comment_id"))
        if is_below_skew_threshold(active, active_count):
            referenced = _union(resolved_ancestors).join(
                broadcast(ancestor_ids), "comment_id", "left_semi"
            )
        else:
            # Pointers are only ever copied, so unreferenced comments can be pruned permanently.
            referenced = _union(resolved_ancestors).join(
                ancestor_ids.distinct(), "comment_id", "left_semi"
            )
            referenced = stage(referenced, HIGH_COMPRESSION_CODEC).rows
            resolved_ancestors = [referenced]
        ancestor_lookup = referenced.unionByName(active).select(
            col("comment_id").alias("above"),
            struct("root", "depth", "above", *folds).alias("ancestor"),
        )
        for _ in range(
            HOPS_WHEN_FEW if is_below_skew_threshold(active, active_count) else 1
        ):
            active = lookup_join(
                active, ancestor_lookup, ["above"], row_count=active_count
            ).select(
                "comment_id",
                coalesce("ancestor.root", "root").alias("root"),
                (col("depth") + coalesce(col("ancestor.depth") + 1, lit(0))).alias(
                    "depth"
                ),
                "ancestor.above",
                *folded_cols,
            )
        staged = stage(active, HIGH_COMPRESSION_CODEC, climbing=count("above"))
        previous_count = active_count
    cyclic = active.select("comment_id", *folds)
    return _union(resolved).drop("above").unionByName(cyclic, allowMissingColumns=True)


def tree_positions(deliveries: DataFrame) -> DataFrame:
    """Return each comment's root and depth, and whether the root replies directly to the post."""
    is_top_level = coalesce(col("parent_id") == col("link_id"), lit(False))
    comments = deduplicate_deliveries(
        deliveries, "parent_id", is_top_level.alias("reaches_post")
    )
    return resolve_roots(comments).select(
        "comment_id",
        col("root.comment_id").alias("root_id"),
        "depth",
        "root.reaches_post",
    )


def inherited_tickers(deliveries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Assign each comment its own tickers, or those of its nearest ancestor that mentions any.

    Removing the parent link of each comment that mentions a ticker makes it the root of all
    comments that inherit from it.
    """
    texts = deduplicate_deliveries(deliveries, truncated_body().alias("text"))
    mentions = find_tickers(texts, col("text"), dictionary)
    sources = stage(
        mentions.groupBy("comment_id").agg(collect_list("ticker").alias("tickers"))
    ).rows
    edges = (
        deduplicate_deliveries(deliveries, "parent_id")
        .join(sources, "comment_id", "left")
        .select(
            "comment_id", when(isnull("tickers"), col("parent_id")).alias("parent_id")
        )
    )
    resolved = resolve_roots(edges).select(
        "comment_id",
        col("root.comment_id").alias("source_id"),
        col("depth").alias("hops"),
    )
    source_tickers = sources.withColumnRenamed("comment_id", "source_id")
    return lookup_join(resolved, source_tickers, ["source_id"], "inner").select(
        "comment_id", explode("tickers").alias("ticker"), "source_id", "hops"
    )


def aggregate_subtrees(deliveries: DataFrame) -> DataFrame:
    """Compute the descendant count, maximum depth and total score for each comment with replies.

    Before each iteration, a comment's totals cover descendants fewer than `stride` levels below
    it. Each comment propagates those totals, plus its own contribution, to the ancestor `stride`
    levels up, which doubles the stride.
    """
    initial = deduplicate_deliveries(deliveries, "parent_id", "comment_score").select(
        "comment_id",
        col("parent_id").alias("above"),
        coalesce("comment_score", lit(0)).alias("own_score"),
        lit(0).cast("long").alias("direct_replies"),
        lit(0).cast("long").alias("descendants"),
        lit(0).alias("longest_chain"),
        lit(0).cast("long").alias("descendant_score"),
    )
    staged = stage(initial, giving=count("above"))
    previous_count = None
    resolved = []
    stride = 1
    while True:
        resolved.append(staged.rows.filter(isnull("above")))
        active = staged.rows.filter(isnotnull("above"))
        active_count = staged.totals["giving"]
        if active_count in (0, previous_count):
            break
        staged = stage(
            _propagate_to_ancestors(active, active_count, stride), giving=count("above")
        )
        previous_count, stride = active_count, stride * 2
    # Posts and missing parents also accumulate totals, but their own_score is null.
    is_parent_comment = isnotnull("own_score") & (col("direct_replies") > 0)
    return (
        _merge_partial_totals(_union(resolved))
        .filter(is_parent_comment)
        .drop("above", "own_score")
    )


def _propagate_to_ancestors(active: DataFrame, giving: int, stride: int) -> DataFrame:
    contributions = active.select(
        col("above").alias("comment_id"),
        lit(int(stride == 1)).alias("direct_replies"),
        (col("descendants") + 1).alias("descendants"),
        (col("longest_chain") + stride).alias("longest_chain"),
        (col("descendant_score") + col("own_score")).alias("descendant_score"),
    )
    next_hops = active.select(
        col("comment_id").alias("above"), col("above").alias("further")
    )
    advanced = lookup_join(active, next_hops, ["above"], row_count=giving)
    advanced = advanced.drop("above").withColumnRenamed("further", "above")
    return _merge_partial_totals(
        advanced.unionByName(contributions, allowMissingColumns=True)
    )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("comment_id").agg(
        F.max("above").alias("above"),
        F.max("own_score").alias("own_score"),
        F.sum("direct_replies").alias("direct_replies"),
        F.sum("descendants").alias("descendants"),
        F.max("longest_chain").alias("longest_chain"),
        F.sum("descendant_score").alias("descendant_score"),
    )


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
