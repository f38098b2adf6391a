"""Graph jobs over forum data: reply trees, author influence and ticker co-mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import co_mentions, influence, threads
from buzztape.plans.common import read_dictionary
from buzztape.sources.tables import read_table, read_word_list


def reply_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's root and depth in its reply tree from parent links."""
    return threads.tree_positions(read_table(spark, data_dir, "forum_comments"))


def reply_cascade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each comment's reply subtree, counting descendants at any depth."""
    return threads.aggregate_subtrees(read_table(spark, data_dir, "forum_comments"))


def ticker_context_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate tickers to replies that mention none from their nearest ancestor with a mention."""
    deliveries_df = read_table(spark, data_dir, "forum_comments")
    return threads.inherited_tickers(deliveries_df, read_dictionary(spark, data_dir))


def author_influence(
    spark: SparkSession, data_dir: str, iterations: int = influence.ITERATIONS
) -> DataFrame:
    """Rank authors by replies received, weighting replies from influential authors more."""
    return influence.rank_authors(
        read_table(spark, data_dir, "forum_comments"), iterations
    )


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs mentioned in the same comments and compute their Jaccard similarity."""
    _, pairs_df = _load_co_mention_counts(spark, data_dir)
    return co_mentions.with_jaccard(pairs_df)


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components, using strong co-mentions as edges."""
    return co_mentions.find_communities(*_load_co_mention_counts(spark, data_dir))


def _load_co_mention_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return co_mentions.shared_comments(
        read_table(spark, data_dir, "stored_mentions"),
        read_word_list(spark, data_dir, "skip_wide"),
    )
