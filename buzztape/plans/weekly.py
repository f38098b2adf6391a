"""Weekly mention reports and reports on the fund's portfolio."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import book, price_moves, signals
from buzztape.operators import weekly_mentions as weekly
from buzztape.operators.comments import created_since
from buzztape.operators.mentions import daily_rollup
from buzztape.plans.common import extract_archive_mentions, report_weeks
from buzztape.sources.tables import read_rollup, read_table, read_word_list


@dataclass(frozen=True)
class RollupOptions:
    """Rollup source and data quality options for a report.

    rollup_dir: the directory of a rollup written by another job; defaults to the input table.
    skip_unhealthy_days: exclude days in the current week with abnormally low or high volume.
    """

    rollup_dir: str | None = None
    skip_unhealthy_days: bool = False


DEFAULTS = RollupOptions()


def weekly_mentions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    options: RollupOptions = DEFAULTS,
) -> DataFrame:
    """Report each ticker's week-over-week posts, puts and calls, with its short interest."""
    return _build_most_discussed_report(
        spark,
        data_dir,
        _compute_weekly_changes(spark, data_dir, as_of, "skip_wide", options),
    )


def mentions_by_growth(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    size: int = 30,
    options: RollupOptions = DEFAULTS,
) -> DataFrame:
    """List the week's top new, fastest growing and fastest declining tickers."""
    segments = weekly.growth_segments(
        _compute_weekly_changes(spark, data_dir, as_of, "skip_wide", options), size
    )
    return weekly.with_short_interest(
        segments, read_table(spark, data_dir, "short_interest")
    )


def mentions_by_portfolio(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    size: int = 100,
    options: RollupOptions = DEFAULTS,
) -> DataFrame:
    """List the most discussed holdings of each position type, with their analysts."""
    changes = _compute_weekly_changes(spark, data_dir, as_of, "skip_funds", options)
    holdings = weekly.top_holdings(
        changes, read_table(spark, data_dir, "positions"), size
    )
    return weekly.with_short_interest(
        holdings, read_table(spark, data_dir, "short_interest")
    )


def comments_to_weekly_report(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the weekly mention report directly from raw comments, without a stored rollup.

    Only comments from the two report weeks are tokenised; their parents may be of any age.
    """
    weeks = report_weeks(as_of)
    daily_counts = daily_rollup(
        extract_archive_mentions(spark, data_dir, created_since(weeks.start))
    )
    changes = weekly.compare_weeks(
        weeks.days(daily_counts), read_word_list(spark, data_dir, "skip_wide")
    )
    return _build_most_discussed_report(spark, data_dir, changes)


def growth_report_backtest(
    spark: SparkSession, data_dir: str, size: int = 30
) -> DataFrame:
    """Backtest the growth report as of each Monday against its picks' returns that week."""
    rollup = read_rollup(spark, data_dir)
    changes = weekly.compare_calendar_weeks(
        rollup, read_word_list(spark, data_dir, "skip_wide")
    )
    picks = weekly.growth_segments(changes, size, per=["week_start"])
    return price_moves.next_week_returns(
        picks, read_table(spark, data_dir, "order_flow")
    )


def weekly_mentions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the week-over-week mention metrics for every calendar week in one run."""
    rollup = read_rollup(spark, data_dir)
    changes = weekly.compare_calendar_weeks(
        rollup, read_word_list(spark, data_dir, "skip_wide")
    )
    return weekly.most_discussed(changes)


def growth_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker transitions between growth segments from one week to the next."""
    rollup = read_rollup(spark, data_dir)
    return weekly.segment_transitions(
        rollup, read_word_list(spark, data_dir, "skip_wide")
    )


def short_squeeze_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report mention volume, retail buying and borrow demand for every ticker held short."""
    return book.squeeze_watchlist(
        read_table(spark, data_dir, "positions"),
        read_rollup(spark, data_dir),
        read_table(spark, data_dir, "order_flow"),
        read_table(spark, data_dir, "short_interest"),
        report_weeks(as_of),
    )


def analyst_exposure_totals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the week's mentions of held tickers by analyst, position type, both and overall."""
    return book.exposure_totals(
        read_table(spark, data_dir, "positions"),
        read_rollup(spark, data_dir),
        report_weeks(as_of),
    )


def position_short_interest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join holdings to short interest on a normalised key to show what an exact join misses."""
    return book.match_short_interest(
        read_table(spark, data_dir, "positions"),
        read_table(spark, data_dir, "short_interest"),
    )


def _compute_weekly_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None,
    skip: str,
    options: RollupOptions,
) -> DataFrame:
    rollup = read_rollup(spark, data_dir, options.rollup_dir)
    weeks = report_weeks(as_of)
    if options.skip_unhealthy_days:
        anomalous_days = signals.find_anomalous_days(
            rollup, weeks.turn.date(), weeks.as_of.date()
        )
        weeks = replace(
            weeks, unreliable_days=(*weeks.unreliable_days, *anomalous_days)
        )
    return weekly.compare_weeks(
        weeks.rollup_rows(rollup), read_word_list(spark, data_dir, skip)
    )


def _build_most_discussed_report(
    spark: SparkSession, data_dir: str, changes: DataFrame
) -> DataFrame:
    short_interest = read_table(spark, data_dir, "short_interest")
    report = weekly.with_short_interest(weekly.most_discussed(changes), short_interest)
    return report.orderBy(*weekly.post_count_order(), "ticker")
