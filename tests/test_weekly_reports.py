"""Tests for week boundaries, growth segments and sort order in the weekly reports."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from buzztape.plans import dashboard, orders, weekly
from tests.compare import assert_rows

AS_OF = datetime(2021, 2, 1)
WEEK_BOUNDARY = datetime(2021, 1, 25)
ONE_MICROSECOND = timedelta(microseconds=1)


def posts(ticker: str, day: str, count: int) -> dict:
    return {"ticker": ticker, "stock_match_date": day, "post_count": str(count)}


def test_order_flow_excludes_week_boundary_and_rows_after_as_of(spark, tables):
    start = WEEK_BOUNDARY - timedelta(days=7)
    buys = {
        start - ONE_MICROSECOND: 900,
        start: 200,
        WEEK_BOUNDARY: 900,
        WEEK_BOUNDARY + ONE_MICROSECOND: 7,
        AS_OF: 250,
        AS_OF + ONE_MICROSECOND: 43,
    }
    snapshots = [
        {"process_datetime": timestamp, "symbol": "AB", "buy_order_quantity": quantity}
        for timestamp, quantity in buys.items()
    ]
    data_dir = tables(order_flow=snapshots)
    metric_columns = ("total_weekly_buy", "wow_buy_change", "total_weekly_order")
    replay, live = (
        orders.weekly_order_flow(spark, data_dir, as_of) for as_of in (AS_OF, None)
    )
    assert_rows(replay.select(*metric_columns), [(257, 0.29, None)])
    assert_rows(live.select(*metric_columns), [(300, 0.5, None)])


def test_growth_segments(spark, tables):
    weekly_counts = {
        "FRESH": (15, None),
        "ZERO": (15, 0),
        "UP": (15, 10),
        "DOWN": (10, 20),
    }
    weekly_counts |= {
        "FLAT": (10, 10),
        "HAIR": (1001, 1000),
        "FEW": (9, 3),
        "GONE": (None, 12),
    }
    rollup = [
        posts(ticker, day, count)
        for ticker, counts in weekly_counts.items()
        for day, count in zip(("2021-01-25", "2021-01-18"), counts)
        if count is not None
    ]
    report = weekly.mentions_by_growth(spark, tables(mention_rollup=rollup))
    expected_new = [("new", "FRESH", None), ("new", "ZERO", None)]
    expected_changed = [("growth", "UP", 0.5), ("decline", "DOWN", -0.5)]
    assert_rows(
        report.select("segment", "ticker", "wow_post_count_change"),
        expected_new + expected_changed,
    )


def test_unreliable_day_counts_only_in_prior_week_baseline(spark, tables):
    daily_counts = {"2020-09-15": 20, "2020-09-16": 80, "2020-09-22": 50}
    data_dir = tables(
        mention_rollup=[posts("AB", day, count) for day, count in daily_counts.items()]
    )
    for day, expected in {21: (20, None), 28: (50, -0.5)}.items():
        report = weekly.weekly_mentions(spark, data_dir, datetime(2020, 9, day))
        assert_rows(report.select("post_count", "wow_post_count_change"), [expected])


def test_reports_are_sorted(spark, sample_dir):
    ranks = [
        row.average_rank or 0
        for row in orders.weekly_order_flow(spark, sample_dir).collect()
    ]
    assert ranks == sorted(ranks)
    report = weekly.weekly_mentions(spark, sample_dir)
    counts = report.select("post_count", "put_count", "call_count").fillna(-1).collect()
    assert counts == sorted(counts, reverse=True)


def test_dashboard_table_reflects_latest_run(spark, tables, tmp_path):
    daily_counts = [
        ("AB", "2021-01-04", 1),
        ("AB", "2021-01-05", 2),
        ("CD", "2021-01-05", 3),
    ]
    data_dir = tables(mention_rollup=[posts(*row) for row in daily_counts])
    output_options = {"table_name": "chart", "output_dir": os.path.relpath(tmp_path)}
    dashboard.flow_vs_mentions(spark, data_dir, **output_options)
    assert_rows(spark.sql("SELECT post_count FROM chart"), [(1,), (2,), (3,)])
    dashboard.flow_vs_mentions(
        spark, data_dir, date(2021, 1, 5), ["AB"], **output_options
    )
    assert_rows(spark.newSession().sql("SELECT post_count FROM chart"), [(2,)])
