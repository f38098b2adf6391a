"""Extract authors' put and call tips and score them against subsequent price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    last,
    try_divide,
    when,
)

from buzztape.functions.times import day_of, local_time
from buzztape.operators.comments import is_valid
from buzztape.operators.joins import dimension_join
from buzztape.operators.mentions import find_tickers
from buzztape.sources.workspace import stage


def find_tips(deliveries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return distinct (comment_author, day, ticker, action) rows for 'put' and 'call' actions.

    Only the comment's own untruncated body is used; replies do not inherit their parent's tips.
    """
    # Filter before tokenising, since most comments contain neither keyword.
    texts = deliveries.filter(
        is_valid() & col("comment_body").rlike("(?i)put|call")
    ).select(
        "comment_author",
        day_of(local_time(col("created_epoch"))).alias("day"),
        "comment_body",
    )
    mentions = find_tickers(texts.dropna(), col("comment_body"), dictionary)
    tips = mentions.filter(col("action").isin("put", "call"))
    return tips.select("comment_author", "day", "ticker", "action").distinct()


def score_author_tips(tips: DataFrame, price_moves: DataFrame) -> DataFrame:
    """Compute each author's tip count, scored tip count, hits, hit rate and mean gain.

    A tip is scored against its ticker's next available daily `move`, with no time limit. The
    lookup runs over one row per ticker and day rather than over individual tips.
    """
    tips = stage(tips).rows
    newest_first = Window.partitionBy("ticker").orderBy(desc("day"))
    lookahead_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_moves = stage(
        tips.select("ticker", "day")
        .unionByName(price_moves, allowMissingColumns=True)
        .groupBy("ticker", "day")
        .agg(last(F.max("move"), ignorenulls=True).over(lookahead_window).alias("move"))
    ).rows
    gain = when(col("action") == "call", col("move")).otherwise(-col("move"))
    scored_count = count("move")
    hit_count = count_if(gain > 0)
    return (
        dimension_join(tips, next_moves, ["ticker", "day"], "left")
        .groupBy("comment_author")
        .agg(
            count("*").alias("tips"),
            scored_count.alias("judged_tips"),
            hit_count.alias("hits"),
            try_divide(hit_count, scored_count).alias("hit_rate"),
            avg(gain).alias("mean_gain"),
        )
    )
