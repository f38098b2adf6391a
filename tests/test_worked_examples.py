"""Test reports on small inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from buzztape.plans import (
    alerts,
    comments,
    dashboard,
    hot_posts,
    orders,
    signals,
    weekly,
)
from tests.compare import assert_rows
from tests.helpers import NOON, delivery, make_listings, mention


def posts(ticker: str, day: str, count: int, **action_counts: int) -> dict:
    return {
        "ticker": ticker,
        "stock_match_date": day,
        "post_count": str(count),
        **action_counts,
    }


def snapshot(
    day: int, buys: int, sells: int = 1, hour: int = 12, **fields: object
) -> dict:
    quantities = {"buy_order_quantity": buys, "sell_order_quantity": sells}
    timestamp = datetime(2021, 1, day, hour)
    return {"process_datetime": timestamp, "symbol": "AB", **quantities, **fields}


def test_portfolio_is_limited_to_100_positions_before_short_interest_join(
    spark, tables
):
    tickers = [f"T{n:02}" for n in range(40)]
    positions = [
        {"securityid": ticker, "analyst": analyst, "position_type": "LONG"}
        for ticker in tickers
        for analyst in "ABC"
    ]
    data_dir = tables(
        mention_rollup=[
            posts(ticker, "2021-01-28", 50 - n) for n, ticker in enumerate(tickers)
        ],
        positions=[
            *positions,
            positions[-1] | {"position_type": "SHORT"},
            positions[0] | {"position_type": "x"},
        ],
        short_interest=[{"bbg": "T33", "sedol": sedol} for sedol in ("1", "2")],
    )
    report = weekly.mentions_by_portfolio(spark, data_dir)
    assert_rows(report.groupBy("position_type").count(), [("LONG", 101), ("SHORT", 1)])
    tail_df = report.filter("ticker >= 'T33'").select("ticker", "analyst", "sedol")
    assert_rows(tail_df, [("T33", "A", "1"), ("T33", "A", "2"), ("T39", "C", None)])


def test_action_counts_reset_on_each_flush(spark, tables):
    bodies = ["AB puts AB", None, "AB calls", "AB calls", "AB dump", "AB pump"]
    comment_rows = [delivery(10 * seq, body) for seq, body in enumerate(bodies)]
    data_dir = tables(forum_comments=comment_rows, ticker_listings=make_listings("AB"))
    counts = comments.flush_action_counts(spark, data_dir, flush_size=2)
    assert_rows(
        counts.drop("publish_date", "ticker"), [(1, 1, 1, 0, 0), (2, 0, 0, 0, 1)]
    )


def test_alert_fires_at_first_scheduled_check_reaching_five_comments(spark, tables):
    minutes = (0, 0, 1, 2, 3, 6, 10, 11)
    rows = [mention("AB", n, created_utc=NOON + timedelta(minutes=n)) for n in minutes]
    rows += [
        mention("CD", n, created_utc=NOON.replace(hour=23, minute=52 + n))
        for n in range(5)
    ]
    positions = [
        {"securityid": ticker, "analyst": "ANN"} for ticker in ("AB", "AB", "CD")
    ]
    result = alerts.alert_schedule_backfill(
        spark, tables(stored_mentions=rows, positions=positions)
    )
    assert_rows(result, [(NOON.date(), "ANN", "AB", NOON + timedelta(minutes=10), 6)])


def test_alert_is_joined_to_previous_and_next_snapshots(spark, tables):
    early_timestamp = datetime(2021, 1, 20)
    alert = {"analyst": "ANN", "ticker": "AB", "comment_num": 5}
    alert_log = [
        alert | {"alert_datetime": timestamp} for timestamp in (NOON, early_timestamp)
    ]
    snapshots = [
        snapshot(day, buys) for day, buys in ((27, 1), (28, 40), (28, 30), (31, 50))
    ]
    snapshots.append(snapshot(31, 9, hour=13))
    assert_rows(
        alerts.alert_follow_through(
            spark, tables(alert_log=alert_log, order_flow=snapshots)
        ),
        [
            (NOON, "AB", NOON, datetime(2021, 1, 31, 12), 40, 50, 0.25),
            (early_timestamp, "AB", *[None] * 5),
        ],
    )


def test_order_flow_backfill_computes_weekly_metrics_for_each_day(spark, tables):
    snapshots = [
        snapshot(1, 10, 4, order_rank="3"),
        snapshot(8, 15, 1, order_rank="--"),
    ]
    first_week = [
        (date(2021, 1, day), "AB", 3.0, 10, None, 4, None) for day in range(2, 9)
    ]
    second_week = [
        (date(2021, 1, day), "AB", None, 15, 0.5, 1, -0.75) for day in range(9, 16)
    ]
    assert_rows(
        orders.order_flow_backfill(spark, tables(order_flow=snapshots)),
        first_week + second_week,
    )


def test_yearly_measures_count_each_row_once_per_join_match(spark, tables):
    snapshots = [snapshot(4, 10, order_rank="1"), snapshot(4, 20), snapshot(5, 100)]
    rollup = [posts("AB", "2021-01-04", count, put_count=1) for count in (7, 7, 8)]
    rollup.append(posts("AB", "2020-12-31", 7, call_count=2))
    assert_rows(
        dashboard.dashboard_yearly_measures(
            spark, tables(order_flow=snapshots, mention_rollup=rollup)
        ),
        [
            (2021, "AB", 7, 3, 2, 190, 7, 6, None),
            (2020, "AB", 1, 0, 1, None, None, None, 2),
        ],
    )


def test_reconciliation_classifies_missing_changed_and_unchanged_comments(
    spark, tables
):
    post = {"run_at": NOON, "board": "b", "hot_rank": 1}
    bodies = (
        ("1", "hello"),
        ("1", "hello"),
        ("2", "edited"),
        ("3", "hello"),
        ("4", None),
    )
    fetched_comments = [{"item_id": item_id, "body": body} for item_id, body in bodies]
    data_dir = tables(
        hot_listings=[
            post | {"item_id": "k", "comments": fetched_comments},
            post | {"item_id": "quiet"},
        ],
        forum_comments=[delivery(1), delivery(2), delivery(3, None), delivery(4)],
    )
    result = hot_posts.dump_stream_reconciliation(spark, data_dir)
    assert_rows(result, [("k", 4, 1, 1, 0.25), ("quiet", 0, 0, 0, None)])


def test_price_move_uses_next_available_day_regardless_of_gap(spark, tables):
    daily_values = (
        (4, 7, 3, 0.0),
        (5, 79, 21, 0.04),
        (15, 1, 0, -0.02),
        (16, 1, 9, 0.5),
    )
    snapshots = [
        snapshot(day, buys, sells, rel_price_change=change)
        for day, buys, sells, change in daily_values
    ]
    result = orders.buy_pressure_price_moves(spark, tables(order_flow=snapshots))
    assert_rows(result, [(70, 2, 0.01, 0.5, 5.5, 10), (90, 1, 0.5, 1.0, 1.0, 1)])


def test_headline_lift_uses_prior_week_baseline(spark, tables):
    snapshots = [snapshot(2, 999, news_title="old"), snapshot(3, 9), snapshot(9, 29)]
    snapshots += [snapshot(day, 59, news_title="new") for day in (10, 11)]
    result = orders.headline_order_lift(spark, tables(order_flow=snapshots))
    lifts = result.select("news_title", "usual_orders", "order_lift")
    assert_rows(lifts, [("old", None, None), ("new", 20.0, 3.0)])


def test_backtest_compounds_returns_from_monday_to_friday_of_next_week(spark, tables):
    ignored_changes = (
        (8, 12, 9.0),
        (11, 9, 9.0),
        (15, 13, float("nan")),
        (16, 12, 9.0),
    )
    price_changes = ((11, 12, 0.5), (15, 12, -0.2), *ignored_changes)
    snapshots = [
        snapshot(day, 1, hour=hour, rel_price_change=change)
        for day, hour, change in price_changes
    ]
    snapshots.append(snapshot(12, 1, symbol="XY", rel_price_change=0.0))
    rollup = [posts("AB", "2021-01-10", 10), posts("AB", "2021-01-11", 15)]
    assert_rows(
        weekly.growth_report_backtest(
            spark, tables(mention_rollup=rollup, order_flow=snapshots)
        ),
        [
            (date(2021, 1, 11), "AB", "new", 10, 2, 1.2, 1.1),
            (date(2021, 1, 18), "AB", "growth", 15, 0, None, None),
        ],
    )


def test_unhealthy_days_are_detected_and_optionally_excluded(spark, tables):
    counts = {day: 30 for day in range(18, 32)} | {26: 9, 28: 91}
    rollup = [
        posts("AB", f"2021-01-{day}", count)
        for day, count in counts.items()
        if day != 30
    ]
    data_dir = tables(mention_rollup=[*rollup, posts("CD", "9999-12-01", 1)])
    unhealthy_days = signals.rollup_day_health(spark, data_dir).filter("status <> 'ok'")
    assert_rows(
        unhealthy_days.select("day", "last_day", "status"),
        [
            (date(2021, 1, 26), date(2021, 1, 26), "thin"),
            (date(2021, 1, 28), date(2021, 1, 28), "swollen"),
            (date(2021, 1, 30), date(2021, 1, 30), "missing"),
            (date(2021, 2, 1), date(9999, 11, 30), "missing"),
        ],
    )
    options = weekly.RollupOptions(skip_unhealthy_days=True)
    report = weekly.weekly_mentions(spark, data_dir, options=options)
    assert_rows(report.select("post_count"), [(120,)])
