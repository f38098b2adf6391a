"""Tests for audit and signal jobs on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from buzztape.cli import discover_jobs
from tests.compare import assert_rows
from tests.helpers import (
    NOON,
    delivery,
    make_listings,
    mention,
    run_cases_concurrently,
    write_tables,
)
from tests.test_order_pages import COMPLETE_ROW_HTML, build_order_table_html, page

TODAY = NOON.date()
LATER = NOON + timedelta(hours=1)


def january_date(day: int) -> date:
    return date(2021, 1, day)


def rollup_row(
    day: int, ticker: str, posts: int, puts: int = 0, calls: int = 0
) -> dict:
    counts = {"post_count": str(posts), "put_count": puts, "call_count": calls}
    return {"stock_match_date": str(january_date(day)), "ticker": ticker, **counts}


def snapshot(day: int, symbol: str, rank: int, buys: int) -> dict:
    quantities = {
        "order_rank": str(rank),
        "buy_order_quantity": buys,
        "sell_order_quantity": 1,
    }
    return {
        "process_datetime": datetime(2021, 1, day, 12),
        "symbol": symbol,
        **quantities,
    }


def alert_log_row(
    analyst: str, ticker: str, comment_count: int, alert_time: datetime = NOON
) -> dict:
    return {
        "alert_datetime": alert_time,
        "analyst": analyst,
        "ticker": ticker,
        "comment_num": comment_count,
    }


# AB has 1, 3, 1, 3, ... posts from Sunday the 17th to the 24th, and then 28 on Monday the 25th.
TABLES = {
    "mention_rollup": [
        *(rollup_row(day, "AB", 3 - day % 2 * 2, puts=1) for day in range(17, 25)),
        rollup_row(25, "AB", 28, calls=12),
        rollup_row(19, "CD", 10),
    ],
    "order_flow": [
        *(
            snapshot(day, "AB", 11 if day == 19 else 23 - day, day % 2)
            for day in range(17, 22)
        ),
        snapshot(28, "AB", 5, 7),
        snapshot(28, "AB", 6, 9),
    ],
    "order_pages": [
        page(1, None),
        page(
            2,
            build_order_table_html(
                *(
                    COMPLETE_ROW_HTML.replace("ABC", symbol)
                    for symbol in ("AB", "", "EF", "EF")
                )
            ),
        ),
        page(3, build_order_table_html()) | {"process_datetime": LATER},
    ],
    "forum_comments": [
        delivery(1, "AB and $ZZ, $ZZ, $ZZ.B, $AB", comment_author="ann"),
        delivery(2, "yes", parent_id="1", comment_author="bob"),
        delivery(3, "$ZZ " + "x" * 1000, parent_id="2", comment_author="ann"),
        delivery(4, "yes", comment_id="2", parent_id="1", created_epoch=None),
        delivery(5, "who?", parent_id="lost", comment_author="bob"),
        delivery(6, None),
    ],
    "stored_mentions": [
        *(mention("AB", n, comment_author=author) for n, author in enumerate("aaabc")),
        mention(None, "x", comment_body="cd, CD or AB"),
        mention(None, "y"),
    ],
    "hot_listings": [
        {
            "run_at": NOON,
            "board": "b",
            "hot_rank": 1,
            "item_id": "p",
            "comments": comments,
        }
        for comments in ([{"item_id": "c", "body": "", "ups": 2}, {"item_id": "d"}], [])
    ],
    "positions": [
        {"securityid": ticker, "analyst": analyst, "position_type": position_type}
        for ticker, analyst, position_type in (
            ("AB", "ANN", "SHORT"),
            ("AB", "BOB", "SHORT"),
            ("cd ", "BOB", "LONG"),
        )
    ],
    "short_interest": [
        {"bbg": "AB", "sedol": "1", "demand_1w_pct": 4.0},
        {"bbg": "ab", "sedol": "2", "demand_1w_pct": 9.0},
        {"bbg": "CD"},
    ],
    "alert_log": [
        alert_log_row("ANN", "AB", 9),
        alert_log_row("ANN", "AB", 5, LATER),
        alert_log_row("BOB", "CD", 5),
    ],
    "ticker_listings": make_listings("AB", "CD"),
}

# Job name -> (SQL filter applied to its output, expected rows).
EXPECTED = {
    "comment_field_audit": ("true", [(TODAY, 6, 1, 0, 1, 1, 1, 1, 1)]),
    "unlisted_cashtags": ("true", [("ZZ", 2, 1, NOON, NOON)]),
    "ticker_context_inheritance": (
        "true",
        [(str(n + 1), "AB", "1", n) for n in range(3)],
    ),
    "first_ticker_fallback": (
        "ticker_source <> 'stored'",
        [("c_x", NOON, "CD", "text"), ("c_y", NOON, None, "none")],
    ),
    "author_concentration": ("true", [(january_date(25), "AB", 5, 3, "a", 0.6, 0.44)]),
    "hot_listings_json_archive": (
        "true",
        [
            ("2021-01-28-12-00-00", "b", 1, "p", *comment)
            for comment in ((1, "c", "", 2), (2, "d", None, None), (None,) * 4)
        ],
    ),
    "latest_order_per_symbol": ("true", [("AB", NOON, "6", None, 9, 1)]),
    "order_rank_streaks": (
        "true",
        [
            ("AB", january_date(17), january_date(18), 2, 5, False),
            ("AB", january_date(20), TODAY, 3, 2, True),
        ],
    ),
    "order_page_health": (
        "true",
        [(NOON, 2, 1, 1, 4, "ok", 2), (LATER, 1, 0, 1, 0, "empty", None)],
    ),
    "order_row_quarantine": (
        "true",
        [
            (2, 1, NOON, "AB", "already_stored"),
            (2, 2, NOON, "", "no_symbol"),
            (2, 4, NOON, "EF", "repeat"),
        ],
    ),
    "pages_to_weekly_order_flow": (
        "new_rows > 0",
        [("EF", 1, None, 1234, None, 823, None, 2057, None, 1.5, None, 1)],
    ),
    "order_load_ledger": ("true", [(TODAY, 4, 1, 2, 1, 2)]),
    "analyst_exposure_totals": (
        "total_level <> 'analyst_position'",
        [
            ("analyst", "ANN", None, 1, 28, 0, 12),
            ("analyst", "BOB", None, 2, 28, 0, 12),
            ("position", None, "SHORT", 1, 28, 0, 12),
            ("position", None, "LONG", 1, 0, 0, 0),
            ("book", None, None, 2, 28, 0, 12),
        ],
    ),
    "growth_segment_transitions": (
        "true",
        [
            (january_date(18), "quiet", "growth", 1),
            (january_date(18), "quiet", "new", 1),
            (january_date(25), "growth", "growth", 1),
            (january_date(25), "new", "quiet", 1),
        ],
    ),
    "weekly_mentions_backfill": (
        "true",
        [
            (january_date(18), "AB", 15, 14.0, 7, 6.0, 0, None, None, None),
            (january_date(25), "AB", 28, 0.87, 0, -1.0, 12, None, None, None),
        ],
    ),
    "position_short_interest_match": (
        "true",
        [("AB", "AB", 1, 2, "exact", ["1", "2"]), ("cd ", "CD", 0, 1, "loose", [])],
    ),
    "short_squeeze_watchlist": (
        "true",
        [("AB", ["ANN", "BOB"], 28, 15, 16, 2, 4.0, True)],
    ),
    "alert_log_audit": (
        "true",
        [
            (TODAY, "ANN", "AB", 5, 2, "repeated"),
            (TODAY, "BOB", "AB", 5, 0, "missed"),
            (TODAY, "BOB", "CD", 0, 1, "unfounded"),
        ],
    ),
    "alert_log_summary": (
        "true",
        [(TODAY, "ANN", "AB", LATER, 9, 2), (TODAY, "BOB", "CD", NOON, 5, 1)],
    ),
    "flow_mention_coverage": (
        "day IN ('2021-01-19', '2021-01-28')",
        [
            (january_date(19), "AB", "both", 1, 1, 1, 1, 1),
            (january_date(19), "CD", "mentions_only", 0, 1, 10, None, None),
            (TODAY, "AB", "flow_only", 2, 0, None, 16, 2),
        ],
    ),
    "mention_flow_correlation": (
        "true",
        [("AB", -lag, 5, -((-1.0) ** lag)) for lag in range(4)],
    ),
    "mention_spikes": ("true", [(january_date(25), "AB", 28, 8, 2.0, 1.0, 26.0)]),
    "put_call_trend": (
        "day >= '2021-01-24'",
        [
            (january_date(24), "AB", 7, 0, None, "bearish", False),
            (january_date(25), "AB", 6, 12, 0.5, "bullish", True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("desk"), **TABLES)

    def run_job(name: str) -> list:
        return (
            discover_jobs()[name](spark, data_dir).filter(EXPECTED[name][0]).collect()
        )

    return run_cases_concurrently(run_job, EXPECTED)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_rows(results[job].result(), EXPECTED[job][1])
