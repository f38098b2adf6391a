"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from __future__ import annotations

import bisect
import itertools
import random
from collections import Counter
from datetime import timedelta
from string import ascii_uppercase

import pytest

from buzztape.functions.times import EPOCH
from buzztape.plans import comments, signals
from tests.compare import assert_rows
from tests.helpers import NOON, delivery, mention


def test_reach_counts_distinct_authors_per_week(spark, tables):
    authors = {
        0: range(20_000),
        1: range(10_000, 25_000),
        6: ["", "", "a"],
        7: ["a", "A"],
        30: [5],
    }
    rows = [
        mention("AB", 1, comment_author=str(author), created_utc=NOON + timedelta(day))
        for day, names in authors.items()
        for author in names
    ]
    ignored_rows = [mention("AB", 1), mention(None, 1, comment_author="a")]
    reach = signals.approx_ticker_reach(
        spark, tables(stored_mentions=rows + ignored_rows)
    ).collect()
    assert len(reach) == len(authors)
    for row in reach:
        day = (row.day - NOON.date()).days
        weekly_authors = set().union(
            *(authors.get(day - offset, ()) for offset in range(7))
        )
        assert row.mention_rows == len(authors[day])
        assert row.authors_day == pytest.approx(len(set(authors[day])), rel=0.04)
        assert row.authors_7d == pytest.approx(len(weekly_authors), rel=0.04)
    doubled_df = signals.approx_ticker_reach(
        spark, tables(stored_mentions=rows[::-1] + rows)
    )
    assert_rows(doubled_df.drop("mention_rows"), [row[:2] + row[3:] for row in reach])


def test_trending_symbols_finds_heavy_hitters_in_long_tailed_data(spark, tables):
    rare_terms = map(
        "".join, itertools.islice(itertools.product(ascii_uppercase, repeat=4), 90_000)
    )
    counts = Counter(rare_terms) + Counter({"HOT": 8_501, "AB": 1_000, "NOISE": 499})
    terms = random.Random(0).sample(list(counts.elements()), counts.total())
    feed = [
        delivery(n, "$".join(terms[n::200]) + " A AB1 ABCDEF Hot") for n in range(200)
    ]
    feed += [delivery(200, None), delivery(201, "AB", created_epoch=None)]
    actual = comments.approx_trending_symbols(
        spark, tables(forum_comments=feed)
    ).collect()
    assert {row.term for row in actual} == {"HOT", "AB"}
    for row in actual:
        assert row.day_total == 100_000
        assert row.approx_count == pytest.approx(counts[row.term], abs=500)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    rng = random.Random(0)
    delays = sorted(int(rng.expovariate(1 / 8_000)) / 4 - 5 for _ in range(30_000))
    received_epoch = (NOON - EPOCH).total_seconds()
    feed = [
        delivery(n, created_epoch=received_epoch - delay)
        for n, delay in enumerate(delays)
    ]
    rng.shuffle(feed)
    data_dir = tables(forum_comments=[*feed, delivery(-1, created_epoch=None)])
    (row,) = comments.approx_arrival_delay(spark, data_dir).collect()
    assert (row.deliveries, row.over_one_hour) == (
        len(delays),
        sum(d > 3600 for d in delays),
    )
    for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
        assert estimate in delays
        assert bisect.bisect(delays, estimate) / len(delays) == pytest.approx(
            quantile, abs=0.005
        )
