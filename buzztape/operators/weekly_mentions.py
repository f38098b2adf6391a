"""Week-over-week ticker mention metrics: overall, by growth segment, by position and historical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    lit,
    struct,
    when,
)

from buzztape.functions.numbers import rounded_relative_change, sum_or_zero
from buzztape.functions.times import week_start
from buzztape.operators.joins import exclude_words
from buzztape.operators.rollup import valid_rollup_rows
from buzztape.operators.rows import top_per_group
from buzztape.operators.weeks import UNRELIABLE_DAY, last_week, this_week

# Count columns reported with and without a week-over-week change, respectively.
COMPARED_COUNTS = ("post_count", "put_count", "call_count")
PLAIN_COUNTS = ("pump_count", "dump_count")

POSITION_TYPES = ("LONG", "SHORT", "PIPELINE", "PASS")

# Weekly post counts below these thresholds are treated as noise. Held tickers use the lower one.
NOTABLE_POSTS = 10
NOTABLE_HELD_POSTS = 5


def compare_weeks(daily_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each ticker's current counts and week-over-week changes in one scan and shuffle.

    `daily_counts` must have the `is_current` column added by `ReportWeeks`.
    """
    metrics = []
    for name in COMPARED_COUNTS + PLAIN_COUNTS:
        current = F.sum(this_week(col(name)))
        metrics.append(current.alias(name))
        if name in COMPARED_COUNTS:
            change = rounded_relative_change(current, F.sum(last_week(col(name))))
            metrics.append(change.alias(f"wow_{name}_change"))
    per_ticker = daily_counts.groupBy("ticker").agg(*metrics)
    return exclude_words(per_ticker, "ticker", stop_words)


def most_discussed(
    changes: DataFrame, post_threshold: int = NOTABLE_POSTS
) -> DataFrame:
    """Return tickers with more than `post_threshold` posts in the week."""
    return changes.filter(col("post_count") > post_threshold)


def post_count_order() -> list[Column]:
    """Return the sort order for the mention reports."""
    return [desc_nulls_last(name) for name in COMPARED_COUNTS]


def growth_segments(
    changes: DataFrame,
    top_n: int,
    min_posts: int = NOTABLE_POSTS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the `top_n` tickers for each `segment` ('new', 'growth', 'decline') and `per` key."""
    change = col("wow_post_count_change")
    eligible = changes.filter(col("post_count") >= min_posts)
    segmented = eligible.select(_segment(change).alias("segment"), "*")
    non_flat = segmented.filter(col("segment") != "flat")
    magnitude = coalesce(F.abs(change), col("post_count"))
    sort_order = [magnitude.desc(), "ticker"]
    return top_per_group(non_flat, [*per, "segment"], sort_order, top_n, "n").drop("n")


def top_holdings(
    changes: DataFrame,
    positions: DataFrame,
    top_n: int,
    min_posts: int = NOTABLE_HELD_POSTS,
) -> DataFrame:
    """Return the `top_n` most discussed positions per type, ranking each holder separately."""
    valid_positions = positions.filter(col("position_type").isin(*POSITION_TYPES))
    eligible = changes.filter(col("post_count") >= min_posts)
    holdings = eligible.join(valid_positions, col("ticker") == col("securityid"))
    sort_order = [*post_count_order(), "ticker", asc_nulls_last("analyst")]
    top = top_per_group(holdings, ["position_type"], sort_order, top_n, "n")
    return top.select("position_type", "analyst", *changes.columns)


def with_short_interest(report: DataFrame, short_interest: DataFrame) -> DataFrame:
    """Left join short interest to a report: one row per match, or one with nulls if unmatched."""
    id_cols = ["sedol", "description"]
    metric_cols = short_interest.drop("bbg", *id_cols).columns
    insert_at = report.columns.index("ticker") + 1
    joined = report.join(short_interest, col("ticker") == col("bbg"), "left")
    return joined.select(
        *report.columns[:insert_at], *id_cols, *report.columns[insert_at:], *metric_cols
    )


def compare_calendar_weeks(rollup: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute the `compare_weeks` metrics for every Monday-to-Sunday week in the rollup."""
    is_reliable = col("day") != UNRELIABLE_DAY
    weekly = (
        valid_rollup_rows(rollup)
        .groupBy(week_start("day").alias("week_start"), "ticker")
        .agg(
            *(
                F.sum(when(is_reliable, col(c))).alias(c)
                for c in COMPARED_COUNTS + PLAIN_COUNTS
            ),
            struct(*(F.sum(name).alias(name) for name in COMPARED_COUNTS)).alias(
                "as_base"
            ),
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("week_start")
    is_consecutive = (
        datediff("week_start", F.lag("week_start").over(ticker_window)) == 7
    )
    with_baseline = exclude_words(weekly, "ticker", stop_words).withColumn(
        "base", when(is_consecutive, F.lag("as_base").over(ticker_window))
    )
    metrics = []
    for name in COMPARED_COUNTS:
        change = rounded_relative_change(col(name), col(f"base.{name}"))
        metrics += [name, change.alias(f"wow_{name}_change")]
    return with_baseline.select("week_start", "ticker", *metrics, *PLAIN_COUNTS)


def segment_transitions(rollup: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count ticker transitions between growth segments per calendar week.

    A transition depends on three weeks of posts, so each weekly total is replicated to the next
    two weeks. This also produces rows for tickers that are no longer mentioned.
    """
    weekly = (
        valid_rollup_rows(rollup)
        .groupBy(week_start("day").alias("week_start"), "ticker")
        .agg(F.sum("post_count").alias("posts"))
    )
    weekly = exclude_words(weekly, "ticker", stop_words)
    lags = (0, 1, 2)
    posts_by_lag = [sum_or_zero(when(col("age") == lag, col("posts"))) for lag in lags]
    lagged_posts = (
        weekly.withColumn("age", explode(lit(list(lags))))
        .groupBy(date_add("week_start", col("age") * 7).alias("week_start"), "ticker")
        .agg(array(*posts_by_lag).alias("posts"))
    )

    def segment_at(lag: int) -> Column:
        posts = col("posts")[lag]
        previous_posts = col("posts")[lag + 1]
        segment = _segment(rounded_relative_change(posts, previous_posts))
        return when(posts < NOTABLE_POSTS, "quiet").otherwise(segment)

    transitions = lagged_posts.groupBy(
        "week_start",
        segment_at(1).alias("from_segment"),
        segment_at(0).alias("to_segment"),
    ).agg(count("*").alias("ticker_count"))
    stayed_quiet = (col("from_segment") == "quiet") & (col("to_segment") == "quiet")
    observed_weeks = weekly.select("week_start").distinct()
    return transitions.filter(~stayed_quiet).join(
        observed_weeks, "week_start", "left_semi"
    )


def _segment(change: Column) -> Column:
    return (
        when(change.isNull(), "new")
        .when(change > 0, "growth")
        .when(change < 0, "decline")
        .otherwise("flat")
    )
