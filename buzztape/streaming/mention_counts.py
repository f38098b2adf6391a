"""Exact running counts over the mention stream, and the alerts that they trigger.

Distinct counts are computed by deduplicating and then summing. Arbitrarily late rows are counted,
although streaming state only holds keys from recent days. Each batch rewrites only the day
partitions that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buzztape.operators.alerts import ALERT_KEY, find_pending_alerts
from buzztape.operators.rollup import valid_mentions
from buzztape.sources.day_table import DayTable
from buzztape.sources.sinks import append_batch, read_days, read_output
from buzztape.streaming.dedup import run_deduplicated
from buzztape.streaming.runner import StreamJob, TableReader, collect_distinct_days

DAILY_SCHEMA = """
    day date, ticker string, comment_count bigint, author_count bigint,
    first_comment_at timestamp_ntz, last_comment_at timestamp_ntz
"""
ALERT_SCHEMA = "day date, analyst string, ticker string, comment_num bigint"


def daily_table(job: StreamJob) -> DayTable:
    """Return the daily per-ticker table of distinct comment/author counts and first/last comment times."""
    return DayTable(job.spark, job.path("daily_counts"), DAILY_SCHEMA)


def update_daily_counts(job: StreamJob, mentions: DataFrame) -> None:
    """Incrementally update `daily_table`, deduplicating comments and authors in a single pass."""
    id_cols = ["day", "ticker", "created_utc"]
    count_cols = {"comment_id": "comment_count", "comment_author": "author_count"}
    unpivoted = valid_mentions(mentions).unpivot(
        id_cols, list(count_cols), "field", "name"
    )
    indicator_cols = [
        (col("field") == field).cast("long").alias(name)
        for field, name in count_cols.items()
    ]
    time_cols = [
        col("created_utc").alias(f"{prefix}_comment_at") for prefix in ("first", "last")
    ]

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "ticker").agg(
            *(F.sum(name).alias(name) for name in count_cols.values()),
            F.min("first_comment_at").alias("first_comment_at"),
            F.max("last_comment_at").alias("last_comment_at"),
        )

    def process_batch(new_keys: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        increments = new_keys.select("day", "ticker", *indicator_cols)
        timestamps = batch_df.select("day", "ticker", *time_cols)
        daily_table(job).merge(
            increments.unionByName(timestamps, True), batch_id, aggregate_daily
        )

    run_deduplicated(
        job,
        unpivoted.dropna(subset="name"),
        ["day", "ticker", "field", "name"],
        process_batch,
    )


def raise_alerts(
    job: StreamJob,
    mentions: DataFrame,
    read_positions: TableReader,
    read_alert_log: TableReader,
    threshold: int,
) -> None:
    """Append each alert in the batch in which its ticker reaches the threshold.

    Alerts are deduplicated against those sent externally (`read_alert_log`) and the stream's own log.
    """
    path = job.path("alerts")
    counts_table = DayTable(
        job.spark, job.path("counts"), "day date, ticker string, comment_num bigint"
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "ticker").agg(
            F.sum("comment_num").alias("comment_num")
        )

    def process_batch(new_keys: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(
            new_keys.select("day", "ticker", lit(1).alias("comment_num")),
            batch_id,
            sum_counts,
        )
        days = collect_distinct_days(new_keys)
        raised_alerts = read_days(job.spark, path, ALERT_SCHEMA, days, batch_id)
        pending_alerts = find_pending_alerts(
            counts_table.read(days, batch_id + 1),
            read_positions(),
            read_alert_log(),
            threshold,
        )
        append_batch(
            pending_alerts.join(raised_alerts, ALERT_KEY, "left_anti"),
            path,
            batch_id,
            divided_by="day",
        )

    key_cols = ["day", "ticker", "comment_id"]
    run_deduplicated(
        job, valid_mentions(mentions).select(*key_cols), key_cols, process_batch
    )


def read_alerts(job: StreamJob) -> DataFrame:
    """Read all raised alerts, each with the comment count at the time it was raised."""
    return read_output(job.spark, job.path("alerts"), ALERT_SCHEMA)
