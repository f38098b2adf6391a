"""Analyse retail buying against the order list's price changes and news headlines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    weekday,
    zeroifnull,
)

from buzztape.functions.times import day_of, week_start
from buzztape.operators.order_flow import daily_orders
from buzztape.operators.rows import last_per_key
from buzztape.operators.signals import day_range_window


def next_day_returns(order_flow: DataFrame) -> DataFrame:
    """Aggregate returns on each symbol's next day on the list, by 10% buy-share bucket.

    Each day uses its last complete snapshot. A `buy_share_from` of 70 covers days with a buy share
    in [70%, 80%); 100% falls in bucket 90. The next day is included however long the symbol was
    off the list; `mean_gap_days` and `max_gap_days` report the size of that gap.
    """
    buys = col("buy_order_quantity").cast("long")
    sells = col("sell_order_quantity")
    value_columns = (
        "process_datetime",
        "buy_order_quantity",
        "sell_order_quantity",
        "rel_price_change",
    )
    valid_orders = order_flow.filter((buys >= 0) & (sells >= 0) & (buys + sells > 0))
    snapshots = valid_orders.select(
        "symbol", day_of("process_datetime").alias("day"), *value_columns
    ).dropna()
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    buy_share_bucket = least(call_function("div", buys * 10, buys + sells), lit(9))
    symbol_days = last_per_key(
        snapshots, ["symbol", "day"], struct(*value_columns)
    ).select(
        (buy_share_bucket * 10).cast("int").alias("buy_share_from"),
        lead("rel_price_change").over(symbol_window).alias("next_change"),
        datediff(lead("day").over(symbol_window), "day").alias("gap_days"),
    )
    return (
        symbol_days.dropna()
        .groupBy("buy_share_from")
        .agg(
            count("*").alias("symbol_days"),
            avg("next_change").alias("mean_next_change"),
            (count_if(col("next_change") > 0) / count("*")).alias("rising_share"),
            avg("gap_days").alias("mean_gap_days"),
            F.max("gap_days").alias("max_gap_days"),
        )
    )


def daily_returns(order_flow: DataFrame) -> DataFrame:
    """Return the last finite relative price change for each `ticker` and `day` as `move`."""
    change = col("rel_price_change")
    return (
        order_flow.filter(isnotnull("symbol") & (F.abs(change) < math.inf))
        .groupBy(col("symbol").alias("ticker"), day_of("process_datetime").alias("day"))
        .agg(max_by(change, struct("process_datetime", change)).alias("move"))
    )


def next_week_returns(picks: DataFrame, order_flow: DataFrame) -> DataFrame:
    """Compute the return of each week's picked tickers over the following Monday to Friday.

    `price_factor` compounds a symbol's daily returns, and `market_factor` is its mean over all
    symbols priced that week.
    """
    weekly_factors = (
        daily_returns(order_flow)
        .filter(weekday("day") < 5)
        .groupBy(week_start("day").alias("as_of"), "ticker")
        .agg(count("*").alias("days"), product(1 + col("move")).alias("price_factor"))
    )
    market_factors = weekly_factors.groupBy("as_of").agg(
        avg("price_factor").alias("market_factor")
    )
    shifted_picks = picks.select(
        date_add("week_start", 7).alias("as_of"), "ticker", "segment", "post_count"
    )
    priced_days = zeroifnull("days").cast("int").alias("priced_days")
    return (
        shifted_picks.join(weekly_factors, ["as_of", "ticker"], "left")
        .join(market_factors, "as_of", "left")
        .select(*shifted_picks.columns, priced_days, "price_factor", "market_factor")
    )


def headline_lift(order_flow: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare a symbol's order volume on each headline's first day with its trailing average."""
    headlines = (
        order_flow.filter(isnotnull("symbol") & (col("news_title") != ""))
        .groupBy("symbol", "news_title")
        .agg(F.min("process_datetime").alias("first_seen"))
    )
    baseline = avg("orders").over(day_range_window("symbol", -baseline_days, -1))
    volumes = daily_orders(order_flow).withColumn("usual_orders", baseline)
    headlines_with_day = headlines.withColumn("day", day_of("first_seen"))
    return headlines_with_day.join(volumes, ["symbol", "day"], "left").select(
        *headlines.columns,
        "orders",
        "usual_orders",
        try_divide("orders", "usual_orders").alias("order_lift"),
    )
