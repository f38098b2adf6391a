"""Count ticker co-occurrences in comments and group related tickers into communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from buzztape.operators.components import connected_components
from buzztape.operators.joins import lookup_join, exclude_words
from buzztape.sources.workspace import stage

# Tickers per side of a tile in the basket self-join. Each tile has its own join key.
TILE_SIZE = 256

# Two tickers share an edge if their Jaccard similarity is at least 1 / STRONG_EDGE_DIVISOR.
STRONG_EDGE_DIVISOR = 20


def shared_comments(
    mentions: DataFrame, excluded_words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all tickers, and the pairs that co-occur in at least two comments with exact counts.

    A naive self-join is quadratic in the tickers per comment, which is costly for pasted
    watchlists, so two lossless optimisations are applied first. Comments with the same ticker set
    are merged into one weighted basket. A prefix filter then holds out each ticker's largest basket
    of weight 1, since a pair sharing two comments must also co-occur outside its held-out baskets.
    The held-out counts are added back with one lookup per candidate pair.
    """
    items = stage(_explode_baskets(mentions, excluded_words)).rows
    single_comment_basket = when(col("weight") == 1, struct("width", "basket"))
    tickers = items.groupBy("ticker").agg(
        F.sum("weight").alias("comments"), F.max(single_comment_basket).alias("held")
    )
    prefix_items = lookup_join(
        items.filter(col("width") > 1), tickers, ["ticker"], "inner"
    ).filter(~col("held.basket").eqNullSafe(col("basket")))
    # Of the two held-out baskets, only the one that sorts first can contain both tickers.
    a_sorts_first = col("held_a") <= col("held_b")
    candidate_pairs = _count_co_occurrences(prefix_items).withColumns(
        {
            "basket": when(a_sorts_first, col("held_a.basket")).otherwise(
                col("held_b.basket")
            ),
            "ticker": when(a_sorts_first, col("ticker_b")).otherwise(col("ticker_a")),
        }
    )
    shared_count = col("meetings") + coalesce("weight", lit(0))
    pairs = candidate_pairs.join(items, ["basket", "ticker"], "left").select(
        "ticker_a",
        "ticker_b",
        shared_count.alias("shared_comments"),
        "comments_a",
        "comments_b",
    )
    return tickers.select("ticker"), pairs.filter(col("shared_comments") >= 2)


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard similarity of the two tickers' comment sets."""
    union_size = col("comments_a") + col("comments_b") - col("shared_comments")
    return pairs.withColumn("jaccard", col("shared_comments") / union_size)


def find_communities(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each ticker a `community`: the minimum ticker reachable through strong edges."""
    union_size = col("comments_a") + col("comments_b") - col("shared_comments")
    strong_pairs = pairs.filter(
        col("shared_comments") * STRONG_EDGE_DIVISOR >= union_size
    )
    edges = strong_pairs.select(
        col("ticker_b").alias("high"), col("ticker_a").alias("low")
    )
    staged = stage(edges, edges=count("*"))
    degrees = (
        staged.rows.select(explode(array("high", "low")).alias("ticker"))
        .groupBy("ticker")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(
        staged.rows, staged.totals["edges"]
    ).withColumnRenamed("high", "ticker")
    community_sizes = components.groupBy(col("low").alias("community")).agg(
        (count("*") + 1).alias("community_size")
    )
    return (
        tickers.join(components, "ticker", "left")
        .join(degrees, "ticker", "left")
        .withColumn("community", coalesce("low", "ticker"))
        .join(community_sizes, "community", "left")
        .fillna({"community_size": 1, "link_count": 0})
        .select("ticker", "community", "community_size", "link_count")
    )


def _explode_baskets(mentions: DataFrame, excluded_words: DataFrame) -> DataFrame:
    """Explode each distinct ticker set into one row per ticker, with its comment count as `weight`.

    Set size is bounded by the number of symbols, regardless of how many rows a comment has. Basket
    IDs are non-deterministic, so the result must be staged before it is read more than once.
    """
    filtered = exclude_words(
        mentions.select("comment_id", "ticker").dropna(), "ticker", excluded_words
    )
    baskets = (
        filtered.groupBy("comment_id")
        .agg(sort_array(collect_set("ticker")).alias("tickers"))
        .groupBy("tickers")
        .agg(count("*").alias("weight"))
        .withColumns(
            {"basket": monotonically_increasing_id(), "width": size("tickers")}
        )
    )
    item = posexplode("tickers").alias("place", "ticker")
    return baskets.select("basket", "width", "weight", item)


def _count_co_occurrences(items: DataFrame) -> DataFrame:
    """Sum the weights of the baskets shared by each ticker pair, using a tiled self-join."""
    tile = floor(col("place") / TILE_SIZE)
    last_tile = floor((col("width") - 1) / TILE_SIZE)
    ticker_cols = ("ticker", "comments", "held")
    side_a = items.select(
        "basket",
        "weight",
        tile.alias("tile_a"),
        explode(sequence(tile, last_tile)).alias("tile_b"),
        *(col(name).alias(f"{name}_a") for name in ticker_cols),
    )
    side_b = items.select(
        "basket",
        tile.alias("tile_b"),
        explode(sequence(lit(0), tile)).alias("tile_a"),
        *(col(name).alias(f"{name}_b") for name in ticker_cols),
    )
    return (
        side_a.join(side_b, ["basket", "tile_a", "tile_b"])
        .filter(col("ticker_a") < col("ticker_b"))
        .groupBy(*(f"{name}_{side}" for side in "ab" for name in ticker_cols))
        .agg(F.sum("weight").alias("meetings"))
    )
