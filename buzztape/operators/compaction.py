"""Remove the exact duplicates that restarts leave in the append-only mention table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from buzztape.functions.times import day_of


def deduplicate_mentions(mentions: DataFrame) -> DataFrame:
    """Drop exact duplicates and add `day`. Rows that differ in any column, e.g. votes, are kept."""
    return mentions.distinct().withColumn("day", day_of("created_utc"))


def compaction_report(original: DataFrame, compacted: DataFrame) -> DataFrame:
    """Count rows before and after, and remaining comments, per day and ticker. Keeps null keys."""
    before = original.select(
        day_of("created_utc").alias("day"), "ticker", lit(1).alias("before")
    )
    after = compacted.select("day", "ticker", "comment_id", lit(1).alias("after"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("day", "ticker")
        .agg(
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            count_distinct("comment_id").alias("comment_count"),
        )
    )
