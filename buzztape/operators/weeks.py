"""The two adjacent seven-day windows that the weekly reports compare."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from buzztape.functions.times import timestamp_literal
from buzztape.operators.rollup import valid_rollup_rows, filter_from_day

WEEK = timedelta(days=7)

# The rollup for this day is known to be unreliable, so it is excluded from current-week counts.
UNRELIABLE_DAY = date(2020, 9, 16)


@dataclass(frozen=True)
class ReportWeeks:
    """The current reporting week, ending at `as_of`, and the previous week.

    A `live` report has no upper time bound and includes all data stored since the week began.
    Otherwise, rows after `as_of` are excluded to reproduce a past report. Rollup rows for
    `unreliable_days` are included only when they fall in the previous week.
    """

    as_of: datetime
    live: bool = False
    unreliable_days: tuple[date, ...] = (UNRELIABLE_DAY,)

    @property
    def turn(self) -> datetime:
        """The boundary between the previous and current weeks."""
        return self.as_of - WEEK

    @property
    def start(self) -> datetime:
        """The start of the previous week."""
        return self.turn - WEEK

    def snapshots(self, order_flow: DataFrame) -> DataFrame:
        """Filter snapshots to both weeks and add `is_current`, excluding rows exactly at `turn`."""
        snapshot_time = col("process_datetime")
        in_range = (snapshot_time >= timestamp_literal(self.start)) & (
            snapshot_time != timestamp_literal(self.turn)
        )
        if not self.live:
            in_range &= snapshot_time <= timestamp_literal(self.as_of)
        filtered = order_flow.filter(in_range & isnotnull("symbol"))
        return filtered.withColumn(
            "is_current", snapshot_time > timestamp_literal(self.turn)
        )

    def days(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `day` starts in either week and add `is_current`."""
        day_start = col("day").cast("timestamp_ntz")
        is_current = day_start >= timestamp_literal(self.turn)
        is_unreliable = col("day").isin(*self.unreliable_days)
        predicate = (day_start >= timestamp_literal(self.start)) & ~(
            is_current & is_unreliable
        )
        if not self.live:
            predicate &= day_start < timestamp_literal(self.as_of)
        return df.filter(predicate).withColumn("is_current", is_current)

    def rollup_rows(self, rollup: DataFrame) -> DataFrame:
        """Parse the stored rollup's string columns and apply `days` to the valid rows."""
        return self.days(valid_rollup_rows(filter_from_day(rollup, self.start.date())))


def this_week(value: Column) -> Column:
    """Return `value` for current-week rows, else null, so one aggregation can cover both weeks."""
    return when(col("is_current"), value)


def last_week(value: Column) -> Column:
    """Return `value` for previous-week rows, else null."""
    return when(~col("is_current"), value)
