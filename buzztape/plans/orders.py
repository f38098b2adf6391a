"""Jobs that ingest and report on the broker's list of most ordered symbols."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from buzztape.functions.times import day_of, is_on_date
from buzztape.operators import order_flow, order_pages, price_moves
from buzztape.plans.common import report_weeks
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.sinks import (
    append_if_absent,
    read_key_candidates,
    read_output,
    seed_table,
    run_concurrently,
)
from buzztape.sources.tables import read_table, read_word_list
from buzztape.sources.workspace import job_folder, stage


class _LoadResult(NamedTuple):
    """A load's `parsed` rows, existing rows `checked`, `appended` rows and resulting `table`."""

    parsed: DataFrame
    checked: DataFrame
    appended: DataFrame
    table: DataFrame


def parse_order_table(
    spark: SparkSession, data_dir: str, pages_dir: str | None = None
) -> DataFrame:
    """Parse the order table in each fetched HTML page into typed rows."""
    return order_pages.parse_pages(
        read_table(spark, data_dir, "order_pages", pages_dir)
    )


def order_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch run returned data, was empty or failed."""
    return order_pages.summarise_run_status(read_table(spark, data_dir, "order_pages"))


def order_pages_load(
    spark: SparkSession,
    data_dir: str,
    pages_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load fetched pages into the order table and return the full table.

    The table, `output_dir`/order_flow, is seeded from the input table and partitioned by day.
    Invalid rows are written to `output_dir`/rejected_rows. Existing keys are skipped, so retries
    are idempotent.
    """
    return _load_pages(spark, data_dir, pages_dir, output_dir).table


def order_load_ledger(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    pages_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all fetched pages, or one day's, and return audit row counts for each loaded day.

    Maintains the same tables as order_pages_load, but scans only the loaded days' partitions.
    `keys_checked` is the number of existing rows that the day's new rows were compared against.
    """
    result = _load_pages(spark, data_dir, pages_dir, output_dir, day)
    return order_pages.summarise_load(result.parsed, result.checked, result.appended)


def order_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every parsed order row that the load rejects or skips, with the reason."""
    path = f"{job_folder(spark, 'order_row_quarantine', output_dir)}/refused_rows"
    parsed = stage(parse_order_table(spark, data_dir)).rows
    rejected = order_pages.refused_rows(
        parsed, read_table(spark, data_dir, "order_flow")
    )
    append_if_absent(rejected, path, order_pages.ROW_KEY)
    quarantine = read_output(spark, path, rejected.schema)
    return quarantine.select(*order_pages.ROW_KEY, *order_pages.LOAD_KEY, "reason")


def weekly_order_flow(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare each symbol's rank, buys, sells and buy/sell ratio week over week."""
    report = order_flow.compare_order_weeks(
        read_table(spark, data_dir, "order_flow"),
        report_weeks(as_of),
        read_word_list(spark, data_dir, "skip_funds"),
    )
    return report.orderBy("average_rank", "symbol")


def pages_to_weekly_order_flow(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    pages_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load newly fetched pages, then refresh the weekly order report from the updated table.

    `new_rows` counts the rows this load appended for each symbol within the two report weeks.
    """
    weeks = report_weeks(as_of)
    *_, appended, table = _load_pages(spark, data_dir, pages_dir, output_dir)
    report = order_flow.compare_order_weeks(
        table, weeks, read_word_list(spark, data_dir, "skip_funds")
    )
    new_row_counts = (
        weeks.snapshots(appended).groupBy("symbol").agg(count("*").alias("new_rows"))
    )
    refreshed = report.join(new_row_counts, "symbol", "left").fillna({"new_rows": 0})
    return refreshed.orderBy("average_rank", "symbol")


def order_flow_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rolling weekly order metrics as of each midnight in the history."""
    return order_flow.backfill_weekly_comparisons(
        read_table(spark, data_dir, "order_flow"),
        read_word_list(spark, data_dir, "skip_funds"),
    )


def latest_order_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest order snapshot for each symbol."""
    return order_flow.latest_snapshots(read_table(spark, data_dir, "order_flow"))


def order_rank_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how long symbols stay among the ten most ordered."""
    return order_flow.rank_streaks(read_table(spark, data_dir, "order_flow"))


def buy_pressure_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise next-day returns, bucketed by the buy share of retail orders."""
    return price_moves.next_day_returns(read_table(spark, data_dir, "order_flow"))


def headline_order_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each headline's order volume lift over its symbol's prior-week baseline."""
    return price_moves.headline_lift(read_table(spark, data_dir, "order_flow"))


def _load_pages(
    spark: SparkSession,
    data_dir: str,
    pages_dir: str | None,
    output_dir: str | None,
    day: date | None = None,
) -> _LoadResult:
    job_dir = job_folder(spark, "order_pages_load", output_dir)
    path = f"{job_dir}/order_flow"
    schema = f"{SCHEMAS['order_flow']}, day date"
    run_day = day_of("process_datetime")
    seed_rows = read_table(spark, data_dir, "order_flow").withColumn("day", run_day)
    pages = read_table(spark, data_dir, "order_pages", pages_dir)
    pages_to_load = (
        pages.filter(is_on_date(col("process_datetime"), day)) if day else pages
    )
    _, parsed = run_concurrently(
        spark,
        lambda: seed_table(seed_rows, path, "day"),
        lambda: stage(
            order_pages.parse_pages(pages_to_load).withColumn("day", run_day)
        ).rows,
    )
    rejected = order_pages.get_rejected_rows(parsed)
    append_if_absent(rejected, f"{job_dir}/rejected_rows", order_pages.ROW_KEY, "day")
    existing = read_key_candidates(parsed, path, schema, ["process_datetime"], "day")
    appended = stage(order_pages.new_rows(parsed, existing)).rows
    appended.hint("rebalance", "day").write.parquet(path, "append", "day")
    return _LoadResult(
        parsed, existing, appended, read_output(spark, path, SCHEMAS["order_flow"])
    )
