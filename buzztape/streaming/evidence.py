"""Maintain the top comments per day and ticker for use as alert evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.operators.messages import EVIDENCE_SIZE, prominence_order
from buzztape.operators.rollup import valid_mentions
from buzztape.operators.rows import top_per_group
from buzztape.sources.day_table import DayTable
from buzztape.streaming.runner import StreamJob

GROUP = ["day", "ticker"]
EVIDENCE_SCHEMA = """
    day date, ticker string, evidence_rank int, comment_id string, submission_ups int,
    created_utc timestamp_ntz
"""


def evidence_table(job: StreamJob) -> DayTable:
    """Return the table of top distinct comments per day and ticker, ranked by `evidence_rank`."""
    return DayTable(job.spark, job.path("evidence"), EVIDENCE_SCHEMA)


def update_evidence(
    job: StreamJob, mentions: DataFrame, top_n: int = EVIDENCE_SIZE
) -> None:
    """Incrementally update `evidence_table`.

    Streaming state holds each comment's maximum ranking values, which never decrease. It is
    therefore enough to re-rank the stored top N together with the comments updated in the batch.
    """
    order_by = [*prominence_order(), "comment_id"]

    def select_top_comments(comments: DataFrame) -> DataFrame:
        return top_per_group(
            _aggregate_by_comment(comments), GROUP, order_by, top_n, "evidence_rank"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job.detached(batch_df) as updates:
            evidence_table(job).merge(updates, batch_id, select_top_comments)

    job.run(_aggregate_by_comment(valid_mentions(mentions)), process_batch, "update")


def _aggregate_by_comment(df: DataFrame) -> DataFrame:
    return df.groupBy(*GROUP, "comment_id").agg(
        F.max("submission_ups").alias("submission_ups"),
        F.max("created_utc").alias("created_utc"),
    )
