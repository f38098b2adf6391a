"""Reports built from snapshots of the broker's most ordered symbols."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    nullifzero,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from buzztape.functions.numbers import (
    parse_count,
    rounded_relative_change,
    rounded_thousandths,
    to_wide_decimal,
)
from buzztape.functions.times import day_of
from buzztape.operators.joins import exclude_words
from buzztape.operators.weeks import ReportWeeks, last_week, this_week

TOP_RANKS = 10


def compare_order_weeks(
    order_flow: DataFrame, weeks: ReportWeeks, excluded_words: DataFrame
) -> DataFrame:
    """Return each symbol's weekly rank, buys, sells and buy/sell ratio with week-over-week changes.

    Both weeks are aggregated in one scan and one shuffle.
    """
    totals = (
        weeks.snapshots(order_flow)
        .withColumn("rank", parse_count("order_rank"))
        .groupBy("symbol")
        .agg(
            bool_or("is_current").alias("active"),
            _week_totals(this_week).alias("now"),
            _week_totals(last_week).alias("before"),
        )
        .filter("active")
    )
    current, previous = col("now"), col("before")
    current_orders, previous_orders = (
        week["buys"] + week["sells"] for week in (current, previous)
    )
    current_ratio, previous_ratio = (
        rounded_thousandths(week["buys"], week["sells"]) for week in (current, previous)
    )
    # Mean ranks are compared over a common denominator, which keeps the quotient exact.
    rank_change = rounded_relative_change(
        to_wide_decimal(current["rank_sum"]) * previous["ranked"],
        to_wide_decimal(previous["rank_sum"]) * current["ranked"],
    )
    average_rank = call_function(
        "div", current["rank_sum"], nullifzero(current["ranked"])
    )
    return exclude_words(totals, "symbol", excluded_words).select(
        "symbol",
        average_rank.cast("int").alias("average_rank"),
        rank_change.alias("wow_rank_change"),
        current["buys"].alias("total_weekly_buy"),
        rounded_relative_change(current["buys"], previous["buys"]).alias(
            "wow_buy_change"
        ),
        current["sells"].alias("total_weekly_sell"),
        rounded_relative_change(current["sells"], previous["sells"]).alias(
            "wow_sell_change"
        ),
        current_orders.alias("total_weekly_order"),
        rounded_relative_change(current_orders, previous_orders).alias(
            "wow_total_order_change"
        ),
        (current_ratio / 1000).alias("buy_sell_ratio"),
        rounded_relative_change(current_ratio, previous_ratio).alias(
            "wow_buy_sell_ratio_change"
        ),
    )


def backfill_weekly_comparisons(
    order_flow: DataFrame, excluded_words: DataFrame
) -> DataFrame:
    """Compute rolling weekly buys, sells and mean rank as of midnight on each `as_of` date.

    Snapshots are pre-aggregated by day, then exploded to the 14 report dates that include them. A
    snapshot taken exactly at midnight enters the current week one day earlier and belongs to
    neither week on the seventh day.
    """
    snapshot_time = col("process_datetime")
    rank = parse_count("order_rank")
    age = col("age")
    at_midnight = snapshot_time == day_of(snapshot_time).cast("timestamp_ntz")
    daily_totals = (
        order_flow.filter(isnotnull("symbol"))
        .groupBy(
            "symbol",
            day_of(snapshot_time).alias("day"),
            at_midnight.alias("at_midnight"),
        )
        .agg(
            F.sum(rank).alias("rank_sum"),
            count(rank).alias("ranked"),
            F.sum("buy_order_quantity").alias("buy"),
            F.sum("sell_order_quantity").alias("sell"),
        )
    )
    exploded = (
        exclude_words(daily_totals, "symbol", excluded_words)
        .withColumn("age", explode(sequence(lit(0), lit(14))))
        .filter(age != when(col("at_midnight"), 7).otherwise(0))
        .withColumns({"as_of": date_add("day", age), "is_current": age <= 7})
    )

    def sum_this_week(name: str) -> Column:
        return F.sum(this_week(col(name)))

    metrics = [
        try_divide(sum_this_week("rank_sum"), sum_this_week("ranked")).alias(
            "mean_rank"
        )
    ]
    for side in ("buy", "sell"):
        change = rounded_relative_change(
            sum_this_week(side), F.sum(last_week(col(side)))
        )
        metrics += [
            sum_this_week(side).alias(f"total_weekly_{side}"),
            change.alias(f"wow_{side}_change"),
        ]
    reports = exploded.groupBy("as_of", "symbol").agg(
        bool_or("is_current").alias("active"), *metrics
    )
    return reports.filter("active").drop("active")


def latest_snapshots(order_flow: DataFrame) -> DataFrame:
    """Return each symbol's latest row, breaking ties by highest buys, sells, rank text and name."""
    latest = F.max(
        struct(
            "process_datetime",
            "buy_order_quantity",
            "sell_order_quantity",
            "order_rank",
            "company_name",
        )
    )
    per_symbol = (
        order_flow.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(latest.alias("row"))
    )
    return per_symbol.select(
        "symbol",
        "row.process_datetime",
        "row.order_rank",
        "row.company_name",
        "row.buy_order_quantity",
        "row.sell_order_quantity",
    )


def rank_streaks(order_flow: DataFrame, top_ranks: int = TOP_RANKS) -> DataFrame:
    """Find streaks of consecutive snapshot days on which a symbol reached the top ranks.

    Days without any snapshot neither break nor extend a streak. The calendar and each symbol's
    window hold one entry per day, regardless of table size.
    """
    snapshots = order_flow.withColumn("day", day_of("process_datetime"))
    calendar = snapshots.agg(
        sort_array(collect_set("day"), asc=False).alias("days")
    ).select(posexplode("days").alias("days_back", "day"))
    rank = parse_count("order_rank")
    top_ranked_days = (
        snapshots.filter(isnotnull("symbol") & rank.between(1, top_ranks))
        .groupBy("symbol", "day")
        .agg(F.min(rank).alias("rank"))
        .join(calendar, "day")
    )
    streak_id = col("days_back") + row_number().over(
        Window.partitionBy("symbol").orderBy("day")
    )
    return (
        top_ranked_days.withColumn("streak", streak_id)
        .groupBy("symbol", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            F.min("rank").alias("best_rank"),
            (F.min("days_back") == 0).alias("ongoing"),
        )
        .drop("streak")
    )


def daily_orders(order_flow: DataFrame) -> DataFrame:
    """Average buys plus sells per symbol and day as `orders`, over snapshots that have both."""
    total = col("buy_order_quantity").cast("long") + col("sell_order_quantity")
    return (
        order_flow.filter(isnotnull("symbol") & total.isNotNull())
        .groupBy("symbol", day_of("process_datetime").alias("day"))
        .agg((F.sum(total) / count("*")).alias("orders"))
    )


def _week_totals(week_filter: Callable[[Column], Column]) -> Column:
    return struct(
        F.sum(week_filter(col("rank"))).alias("rank_sum"),
        count(week_filter(col("rank"))).alias("ranked"),
        F.sum(week_filter(col("buy_order_quantity"))).alias("buys"),
        F.sum(week_filter(col("sell_order_quantity"))).alias("sells"),
    )
