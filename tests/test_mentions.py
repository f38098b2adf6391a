"""Test ticker and action extraction against hand-computed results. All comments are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from buzztape.plans import comments, hot_posts, learning, upkeep
from tests.compare import assert_rows
from tests.helpers import NOON, delivery, to_epoch_seconds, make_listings

BODIES = {
    1: "GME to the moon",
    2: "puts on AAPL",
    3: "AAPL puts, aapl again",
    4: "AAPL, puts",
    5: "puts on $AAPL",
    6: "RH is great",
    7: "RH at $100",
    8: "(NYSE: TSLA) pump",
    9: "tsla TSLA TSLA.Then ALL",
}


@pytest.fixture
def forum(tables):
    feed = [delivery(seq, body) for seq, body in BODIES.items()]
    return tables(
        forum_comments=[*feed, delivery(0, "Buying GME calls today", parent_id="1")],
        ticker_listings=make_listings("AAPL", "AAPL", "GME", "TSLA", "ALL", None),
        word_lists=[{"list_name": "non_noun", "word": "ALL"}],
    )


def test_casing_of_first_occurrence_applies_to_all_occurrences(spark, forum):
    actual_df = comments.extract_mentions(spark, forum).select(
        "arrival_seq", "ticker", "occurrences"
    )
    aapl_rows = [(2, "AAPL", 1), (3, "AAPL", 2), (4, "AAPL", 1), (5, "AAPL", 1)]
    assert_rows(
        actual_df,
        [(0, "GME", 2), (1, "GME", 1), *aapl_rows, (7, "RH", 1), (8, "TSLA", 1)],
    )


@pytest.mark.parametrize(
    ("count_first", "puts", "pumps"), [(False, 2, 0), (True, 3, 1)]
)
def test_action_counts_skip_first_mention_unless_count_first(
    spark, forum, count_first, puts, pumps
):
    counts_df = comments.ticker_actions(spark, forum, count_first).drop("publish_date")
    zero_count_rows = [("GME", 0, 0, 0, 0), ("RH", 0, 0, 0, 0)]
    assert_rows(
        counts_df, [("AAPL", puts, 0, 0, 0), ("TSLA", 0, 0, pumps, 0), *zero_count_rows]
    )


def test_large_post_with_thousands_of_tickers_is_fully_scanned(spark, tables):
    symbols = [f"T{n}" for n in range(3_000)]
    filler = " ".join(f"word{n % 20_000}" for n in range(300_000))
    post = {"run_at": NOON, "board": "b", "hot_rank": 1, "item_id": "k", "author": "u"}
    post |= {
        "body": f"t0 {filler} {' '.join(symbols)}",
        "created_epoch": to_epoch_seconds(NOON),
    }
    data_dir = tables(hot_listings=[post], ticker_listings=make_listings(*symbols))
    expected = [(NOON, symbol, 1, 0, 1) for symbol in symbols[1:]]
    assert_rows(hot_posts.hot_post_mentions(spark, data_dir), expected)
    assert learning.rollup_sentiment_popularity(spark, data_dir).count() == len(
        expected
    )


def test_single_day_rollup_rebuild_preserves_other_days(spark, tables, tmp_path):
    tomorrow = NOON + timedelta(days=1)

    def build_rollup(body, day):
        reply = delivery(
            2, "yes", parent_id="1", created_epoch=to_epoch_seconds(tomorrow)
        )
        feed = [delivery(1, body), reply]
        data_dir = tables(forum_comments=feed, ticker_listings=make_listings("A", "B"))
        return upkeep.daily_rollup_from_comments(spark, data_dir, day, str(tmp_path))

    build_rollup("A", None)
    rebuilt_df = build_rollup("B", tomorrow.date()).select("day", "ticker")
    assert_rows(rebuilt_df, [(NOON.date(), "A"), (tomorrow.date(), "B")])
