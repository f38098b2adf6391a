"""PageRank over the graph of who replies to whom."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, lit, when

from buzztape.functions.numbers import sum_or_zero
from buzztape.operators.comments import deduplicate_deliveries
from buzztape.operators.joins import lookup_join, prepare_salted_join
from buzztape.sources.workspace import stage

DAMPING = 0.85
ITERATIONS = 20

# Steps computed between two cuts of the lineage. They share one shuffle of the links.
STEPS_PER_TABLE = 7


def rank_authors(deliveries: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Each comment_author's `influence` and the `replies_received` from other authors.

    Each iteration passes rank along the links and then gives every author an equal share of what
    is missing from 1. That share is a global sum, which would make each iteration a job of its
    own. But the iteration is linear, so the result is a weighted sum of walks: what every author
    holds after 0, 1, 2, ... steps if all start with 1. The walks need no global sums, and the
    weights follow afterwards from the walks' totals.
    """
    signed = deduplicate_deliveries(
        deliveries, "parent_id", col("comment_author").alias("author")
    )
    comments = stage(signed.filter(isnotnull("author"))).rows
    links = _build_reply_edges(comments)
    everyone = comments.select("author").distinct().withColumn("value", lit(1.0))
    walks, totals = _propagate_ranks(everyone, links, iterations)
    weight = get(lit(_teleport_weights(totals)), "step")
    weighted = walks.select("author", (col("value") * weight).alias("rank"))
    received = links.select(col("target").alias("author"), "replies")
    return (
        weighted.unionByName(received, allowMissingColumns=True)
        .groupBy(col("author").alias("comment_author"))
        .agg(
            F.sum("rank").alias("influence"),
            sum_or_zero("replies").alias("replies_received"),
        )
    )


def _build_reply_edges(comments: DataFrame) -> DataFrame:
    """The `replies` from each author to each other `target`, and the `share` of rank they carry."""
    parents = comments.select("comment_id", "author").toDF("parent_id", "target")
    answers = lookup_join(comments, parents, ["parent_id"], "inner")
    to_others = answers.filter(col("author") != col("target"))
    replies = stage(
        to_others.groupBy("author", "target").agg(count("*").alias("replies"))
    ).rows
    sent = replies.groupBy("author").agg(F.sum("replies").alias("sent"))
    share = DAMPING * col("replies") / col("sent")
    return stage(
        lookup_join(replies, sent, ["author"], "inner").withColumn("share", share)
    ).rows


def _propagate_ranks(
    start: DataFrame, links: DataFrame, steps: int
) -> tuple[DataFrame, list[float]]:
    """Every author's `value` after each `step` from 0 to `steps`, and each step's total."""
    join_links = prepare_salted_join(links, ["author"], "target")

    def advance(walk: DataFrame) -> DataFrame:
        passed_on = F.sum(col("value") * col("share")).alias("value")
        return join_links(walk).groupBy(col("target").alias("author")).agg(passed_on)

    walk, tables, totals = start, [], []
    for first in range(0, steps + 1, STEPS_PER_TABLE):
        parts, sums = [], {}
        for step in range(first, min(first + STEPS_PER_TABLE, steps + 1)):
            walk = advance(walk) if step else walk
            parts.append(walk.withColumn("step", lit(step)))
            sums[f"step_{step}"] = sum_or_zero(when(col("step") == step, col("value")))
        table = stage(reduce(DataFrame.unionByName, parts), **sums)
        tables.append(table.rows)
        totals += [table.totals[name] for name in sums]
        walk = table.rows.filter(col("step") == step).drop("step")
    return reduce(DataFrame.unionByName, tables), totals


def _teleport_weights(totals: list[float]) -> list[float]:
    """The weight of each walk: the equal share given out as many iterations before the end."""
    authors, weights = totals[0] or 1.0, []
    for _ in totals:
        passed_on = sum(weight * total for weight, total in zip(weights, totals[1:]))
        weights.insert(0, (1 - passed_on) / authors)
    return weights
