"""Jobs that build the dashboard tables comparing order flow with ticker mentions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import dashboard
from buzztape.sources.sinks import publish_table
from buzztape.sources.tables import read_rollup, read_table
from buzztape.sources.workspace import job_folder

DEFAULT_FIRST_DAY = date(2020, 12, 16)


def flow_vs_mentions(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    symbols: Sequence[str] | None = None,
    table_name: str = "flow_vs_mentions",
    output_dir: str | None = None,
    rollup_dir: str | None = None,
) -> DataFrame:
    """Publish order rank, buys and sells joined with post, call and put counts per ticker and day.

    The result is registered as the catalog table `table_name`. Each run writes a new version under
    `output_dir`, so a dashboard never reads a partial write. `rollup_dir` points to a rollup
    written by another job.
    """
    daily_df = dashboard.daily_view(
        *_read_join_inputs(spark, data_dir, rollup_dir), first_day, symbols
    )
    job_dir = job_folder(spark, "flow_vs_mentions", output_dir)
    return publish_table(daily_df, table_name, f"{job_dir}/edition-{uuid.uuid4().hex}")


def flow_mention_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol and day has order data, mention data or both."""
    return dashboard.coverage(*_read_join_inputs(spark, data_dir))


def dashboard_yearly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the default measures of the dashboard's unfiltered source by year and symbol."""
    return dashboard.yearly_measures(*_read_join_inputs(spark, data_dir))


def _read_join_inputs(
    spark: SparkSession, data_dir: str, rollup_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_flow"), read_rollup(
        spark, data_dir, rollup_dir
    )
