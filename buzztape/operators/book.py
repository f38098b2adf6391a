"""Join the fund's positions with mention counts, order flow and short interest.

Each table is aggregated to one row per ticker before joining to avoid fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    rtrim,
    sort_array,
    when,
)

from buzztape.functions.numbers import sum_or_zero
from buzztape.functions.text import ascii_upper
from buzztape.operators.weekly_mentions import (
    COMPARED_COUNTS,
    NOTABLE_POSTS,
    POSITION_TYPES,
)
from buzztape.operators.weeks import ReportWeeks, last_week, this_week


def match_short_interest(positions: DataFrame, short_interest: DataFrame) -> DataFrame:
    """Count short interest matches per holding: exact, and ignoring case and trailing spaces."""
    exact = short_interest.groupBy(col("bbg").alias("securityid")).agg(
        count("*").alias("exact_matches")
    )
    loose = short_interest.groupBy(_normalised_join_key("bbg")).agg(
        count("*").alias("loose_matches"),
        sort_array(collect_set("sedol")).alias("sedols"),
    )
    holdings = (
        positions.select("securityid", _normalised_join_key("securityid"))
        .dropna()
        .distinct()
    )
    matched = (
        holdings.join(exact, "securityid", "left")
        .join(loose, "match_key", "left")
        .fillna(0)
    )
    match_kind = (
        when(col("exact_matches") > 0, "exact")
        .when(col("loose_matches") > 0, "loose")
        .otherwise("none")
    )
    return matched.select(
        "securityid",
        "match_key",
        "exact_matches",
        "loose_matches",
        match_kind.alias("match_kind"),
        coalesce("sedols", array()).alias("sedols"),
    )


def squeeze_watchlist(
    positions: DataFrame,
    rollup: DataFrame,
    order_flow: DataFrame,
    short_interest: DataFrame,
    weeks: ReportWeeks,
) -> DataFrame:
    """Return all shorted tickers. `at_risk` flags rising post counts with net retail buying."""
    shorts = (
        positions.filter((col("position_type") == "SHORT") & isnotnull("securityid"))
        .groupBy(col("securityid").alias("ticker"))
        .agg(sort_array(collect_set("analyst")).alias("analysts"))
    )
    post_counts = (
        weeks.rollup_rows(rollup)
        .groupBy("ticker")
        .agg(
            F.sum(this_week(col("post_count"))).alias("posts_current"),
            F.sum(last_week(col("post_count"))).alias("posts_previous"),
        )
    )
    orders = (
        weeks.snapshots(order_flow)
        .filter("is_current")
        .groupBy(col("symbol").alias("ticker"))
        .agg(
            F.sum("buy_order_quantity").alias("buy_total"),
            F.sum("sell_order_quantity").alias("sell_total"),
        )
    )
    demand = short_interest.groupBy(col("bbg").alias("ticker")).agg(
        F.max("demand_1w_pct").alias("demand_1w_pct")
    )
    activity = (
        shorts.join(post_counts, "ticker", "left")
        .join(orders, "ticker", "left")
        .fillna(0)
    )
    is_trending = col("posts_current") > greatest("posts_previous", lit(NOTABLE_POSTS))
    is_net_buy = col("buy_total") > col("sell_total")
    return activity.join(demand, "ticker", "left").withColumn(
        "at_risk", is_trending & is_net_buy
    )


def exposure_totals(
    positions: DataFrame, rollup: DataFrame, weeks: ReportWeeks
) -> DataFrame:
    """Total this week's mention counts for holdings by analyst, position type, both and overall.

    Tickers are deduplicated within each group, so totals are not additive across levels.
    """
    holdings = positions.filter(col("position_type").isin(*POSITION_TYPES)).select(
        col("securityid").alias("ticker"), "analyst", "position_type"
    )
    levels = [["analyst", "position_type"], ["analyst"], ["position_type"], []]
    grouped = holdings.dropna().groupingSets(
        [["ticker", *level] for level in levels], *holdings.columns
    )
    mention_counts = (
        weeks.rollup_rows(rollup)
        .filter("is_current")
        .groupBy("ticker")
        .agg(*(F.sum(name).alias(name) for name in COMPARED_COUNTS))
    )
    level = (
        when(isnull("analyst") & isnull("position_type"), "book")
        .when(isnull("analyst"), "position")
        .when(isnull("position_type"), "analyst")
        .otherwise("analyst_position")
    )
    return (
        grouped.count()
        .join(mention_counts, "ticker", "left")
        .groupBy(level.alias("total_level"), "analyst", "position_type")
        .agg(
            count("*").alias("ticker_count"),
            *(sum_or_zero(name).alias(name) for name in COMPARED_COUNTS),
        )
    )


def _normalised_join_key(column: str) -> Column:
    return ascii_upper(rtrim(column)).alias("match_key")
