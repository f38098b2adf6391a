"""Distributed connected components for large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    when,
)

from buzztape.operators.joins import is_below_skew_threshold, lookup_join
from buzztape.sources.workspace import stage


def connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Rewrite edges (`high` > `low`) until each node links only to its component's minimum node.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond". The edge count never increases, and the number of
    iterations is logarithmic in the path length.
    """

    def with_min_neighbour(df: DataFrame, node_column: str) -> DataFrame:
        min_neighbours = df.groupBy(col("high").alias(node_column)).agg(
            F.min("low").alias("least")
        )
        return lookup_join(df, min_neighbours, [node_column], row_count=edge_count)

    changed_count, staged_tables = edge_count, []
    while changed_count:
        large_star = with_min_neighbour(edges, "low").select(
            "high",
            coalesce("least", "low").alias("low"),
            isnotnull("least").alias("moved"),
        )
        if not is_below_skew_threshold(edges, edge_count):
            staged_tables.append(stage(large_star))
            large_star = staged_tables[-1].rows
        is_min = col("low") == col("least")
        small_star = (
            with_min_neighbour(large_star, "high")
            .groupBy(
                when(is_min, col("high")).otherwise(col("low")).alias("high"),
                col("least").alias("low"),
            )
            .agg(bool_or(col("moved") | ~is_min).alias("moved"))
        )
        staged = stage(small_star, edges=count("*"), moved=count_if("moved"))
        for stale_table in staged_tables:
            stale_table.discard()
        edges = staged.rows.drop("moved")
        staged_tables = [staged]
        edge_count, changed_count = staged.totals["edges"], staged.totals["moved"]
    return edges
