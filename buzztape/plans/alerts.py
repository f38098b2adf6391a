"""Jobs that generate alerts, render their messages and audit alert history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from buzztape.functions.times import is_on_date
from buzztape.operators import alerts, messages
from buzztape.operators.alerts import ALERT_KEY, ALERT_THRESHOLD
from buzztape.plans.common import extract_archive_mentions
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.sinks import append_if_absent, read_output, seed_table
from buzztape.sources.tables import read_table
from buzztape.sources.workspace import job_folder, stage

DEFAULT_RUN_TIME = datetime(2021, 1, 29, 7, 55)


def mention_alerts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold: int = ALERT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Alert each analyst once per day when a covered ticker reaches `threshold` distinct comments.

    `run_time` is UTC. Under `output_dir`, messages are written to outbox, alerts without a contact
    to unrouted, and routed alerts to alert_log, which is seeded from the input log and suppresses
    duplicate alerts. The log is written last, so an interrupted run never loses a message. No
    email is sent.
    """
    job_dir = job_folder(spark, "mention_alerts", output_dir)
    log_path = f"{job_dir}/alert_log"
    seed_table(read_table(spark, data_dir, "alert_log"), log_path)
    log = read_output(spark, log_path, SCHEMAS["alert_log"])
    now = alerts.to_alert_timezone(run_time)
    mentions = read_table(spark, data_dir, "stored_mentions")
    positions = read_table(spark, data_dir, "positions")
    contacts = read_table(spark, data_dir, "analyst_contacts")
    new_alerts = stage(
        alerts.check_alerts(mentions, positions, log, contacts, now, threshold),
        routed=count_if("routed"),
        unrouted=count_if(~col("routed")),
    )
    with_day = new_alerts.rows.withColumn("day", lit(now.date()))
    if new_alerts.totals["unrouted"]:
        append_if_absent(
            with_day.filter(~col("routed")), f"{job_dir}/unrouted", ALERT_KEY, "day"
        )
    if new_alerts.totals["routed"]:
        routed = with_day.filter("routed")
        mentions_today = mentions.filter(is_on_date(col("created_utc"), now.date()))
        outbox = messages.render_messages(
            routed, messages.daily_evidence(mentions_today), ["day", "ticker"]
        )
        append_if_absent(outbox, f"{job_dir}/outbox", ALERT_KEY, "day")
        routed.to(log.schema).write.mode("append").parquet(log_path)
    return new_alerts.rows


def alert_evidence(
    spark: SparkSession, data_dir: str, size: int = messages.EVIDENCE_SIZE
) -> DataFrame:
    """Select the top `size` comments per ticker and day as alert evidence."""
    return messages.daily_evidence(
        read_table(spark, data_dir, "stored_mentions"), size
    ).select(
        "day",
        "ticker",
        "evidence_rank",
        "comment_id",
        *messages.COMMENT_HEADINGS,
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an HTML message for each logged alert, with the top comments as of the alert time."""
    log = read_table(spark, data_dir, "alert_log")
    with_contacts = log.distinct().join(
        read_table(spark, data_dir, "analyst_contacts"), "analyst"
    )
    evidence = messages.evidence_at_alerts(
        read_table(spark, data_dir, "stored_mentions"), log
    )
    rendered = messages.render_messages(
        with_contacts, evidence, ["ticker", "alert_datetime"]
    )
    return rendered.select(
        *log.columns, "email", "as_of_text", "evidence_names", "message_html"
    )


def alert_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the alert log per day, analyst and ticker."""
    return alerts.summarise_alert_log(read_table(spark, data_dir, "alert_log"))


def comments_to_alerts(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute pending alerts for every day directly from raw comments."""
    pending = alerts.find_pending_alerts(
        alerts.count_daily_comments(extract_archive_mentions(spark, data_dir)),
        read_table(spark, data_dir, "positions"),
        read_table(spark, data_dir, "alert_log"),
        threshold,
    )
    return pending.drop("position_type")


def alert_schedule_backfill(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Backfill alert history for all stored days, simulating a check every five minutes."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    return alerts.backfill_alerts(
        mentions, read_table(spark, data_dir, "positions"), threshold
    )


def alert_log_audit(
    spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Reconcile the alert log with expected alerts to find missed, duplicate and spurious ones."""
    return alerts.audit_alert_log(
        read_table(spark, data_dir, "stored_mentions"),
        read_table(spark, data_dir, "positions"),
        read_table(spark, data_dir, "alert_log"),
        threshold,
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (3, 5, 10, 25, 100, 1000),
) -> DataFrame:
    """Count the alerts each analyst would receive at each candidate threshold, for tuning."""
    mentions = read_table(spark, data_dir, "stored_mentions")
    return alerts.sweep_thresholds(
        mentions, read_table(spark, data_dir, "positions"), thresholds
    )


def alert_follow_through(
    spark: SparkSession, data_dir: str, within_hours: int = 72
) -> DataFrame:
    """Compare buy volume in the nearest order snapshots before and after each alert."""
    return alerts.join_nearest_snapshots(
        read_table(spark, data_dir, "alert_log"),
        read_table(spark, data_dir, "order_flow"),
        timedelta(hours=within_hours),
    )
