"""Dashboard aggregates of order flow and mentions by symbol and day.

The measures are defined over a many-to-many join of order and rollup rows on symbol and day, and
an active symbol has hundreds of rows on each side. To avoid that fan-out, each side is
pre-aggregated to one row per symbol and day. A sum over the join is then one side's sum times the
other side's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from buzztape.functions.numbers import parse_count, single_value_or_null, sum_or_zero
from buzztape.functions.times import day_of, start_of_day, timestamp_literal
from buzztape.operators.rollup import filter_from_day, to_typed_rollup


def symbol_days(order_flow: DataFrame, rollup: DataFrame) -> DataFrame:
    """Aggregate both inputs by day and symbol, then full outer join. Null keys never match."""
    order_totals = order_flow.groupBy(
        day_of("process_datetime").alias("day"), "symbol"
    ).agg(
        count("*").alias("flow_rows"),
        count("order_rank").alias("ranked_rows"),
        F.sum("buy_order_quantity").alias("buy_total"),
        F.sum("sell_order_quantity").alias("sell_total"),
        single_value_or_null(parse_count("order_rank")).alias("order_rank"),
        single_value_or_null(col("buy_order_quantity")).alias("buy_order_quantity"),
        single_value_or_null(col("sell_order_quantity")).alias("sell_order_quantity"),
    )
    mention_totals = (
        to_typed_rollup(rollup)
        .groupBy("day", col("ticker").alias("symbol"))
        .agg(
            count("*").alias("rollup_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("post_count", "call_count", "put_count")
            ),
        )
    )
    return order_totals.join(mention_totals, ["day", "symbol"], "full")


def daily_view(
    order_flow: DataFrame,
    rollup: DataFrame,
    start_date: date,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per day and ticker with mentions, including its order rank, buys and sells.

    An order value is null unless all of the day's snapshots agree on it.
    """
    order_flow = order_flow.filter(
        col("process_datetime") >= timestamp_literal(start_of_day(start_date))
    )
    rollup = filter_from_day(rollup, start_date)
    if symbols is not None:
        order_flow = order_flow.filter(col("symbol").isin(list(symbols)))
        rollup = rollup.filter(col("ticker").isin(list(symbols)))
    daily_totals = symbol_days(order_flow, rollup).filter(
        isnotnull("rollup_rows") & isnotnull("day")
    )
    return daily_totals.select(
        "day",
        col("symbol").alias("ticker"),
        "order_rank",
        "buy_order_quantity",
        "sell_order_quantity",
        *(
            _scale_by_order_rows(name).alias(name)
            for name in ("post_count", "call_count", "put_count")
        ),
        _joined_row_count().alias("record_count"),
    )


def coverage(order_flow: DataFrame, rollup: DataFrame) -> DataFrame:
    """Report which inputs have data for each day and symbol, with totals before join fan-out."""
    coverage_status = (
        when(isnull("rollup_rows"), "flow_only")
        .when(isnull("flow_rows"), "mentions_only")
        .otherwise("both")
    )
    daily_totals = symbol_days(order_flow, rollup).filter(
        isnotnull("day") & isnotnull("symbol")
    )
    return daily_totals.select(
        "day",
        "symbol",
        coverage_status.alias("coverage"),
        zeroifnull("flow_rows").alias("flow_rows"),
        zeroifnull("rollup_rows").alias("rollup_rows"),
        "post_count",
        "buy_total",
        "sell_total",
    )


def yearly_measures(order_flow: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute the default measures over the unfiltered join, per calendar year and symbol."""
    year = F.year("day").alias("calendar_year")
    daily_totals = symbol_days(order_flow, rollup).select(
        year,
        "symbol",
        _joined_row_count().alias("records"),
        _scale_by_rollup_rows("ranked_rows").alias("ranked"),
        _scale_by_rollup_rows("buy_total").alias("buy"),
        _scale_by_rollup_rows("sell_total").alias("sell"),
        _scale_by_order_rows("put_count").alias("put"),
        _scale_by_order_rows("call_count").alias("call"),
    )
    post_counts = to_typed_rollup(rollup).select(
        year, col("ticker").alias("symbol"), "post_count"
    )
    return (
        daily_totals.unionByName(post_counts.distinct(), allowMissingColumns=True)
        .groupBy("calendar_year", "symbol")
        .agg(
            F.sum("records").alias("record_count"),
            sum_or_zero("ranked").alias("ranked_records"),
            count("post_count").alias("distinct_post_counts"),
            *(
                F.sum(name).alias(f"{name}_total")
                for name in ("buy", "sell", "put", "call")
            ),
        )
    )


def _join_fanout(count_column: str) -> Column:
    """Return the output rows per row of the other side: one per match, or one if unmatched."""
    return coalesce(count_column, lit(1))


def _scale_by_order_rows(rollup_sum: str) -> Column:
    return col(rollup_sum) * _join_fanout("flow_rows")


def _scale_by_rollup_rows(order_sum: str) -> Column:
    return col(order_sum) * _join_fanout("rollup_rows")


def _joined_row_count() -> Column:
    return _join_fanout("flow_rows") * _join_fanout("rollup_rows")
