"""Streaming alert pipeline that turns raw comments into addressed messages with evidence.

A ticker only needs tracking until it reaches the threshold. Each batch therefore processes its own
mentions and the `waiting` table, which holds the few excerpts of each day's tickers below the
threshold and a marker row for each ticker that has reached it. All excerpts are also stored, but are
only reread when an analyst starts covering a ticker that has already reached the threshold. Every
output is written to per-batch directories, so replays are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, lit, when

from buzztape.operators import messages
from buzztape.operators.alerts import ALERT_KEY, find_pending_alerts
from buzztape.operators.joins import dimension_join
from buzztape.operators.mentions import comment_mentions
from buzztape.operators.rows import top_per_group
from buzztape.sources.day_table import DayTable
from buzztape.sources.sinks import append_batch, read_days, read_output
from buzztape.streaming.archive import CommentFeed
from buzztape.streaming.parents import (
    VERSION_COLUMNS,
    RecordChanges,
    drop_retracted_for_days,
    run_with_parents,
)
from buzztape.streaming.runner import StreamJob, TableReader, collect_distinct_days

GROUP = ["day", "ticker"]
RAISED_SCHEMA = """
    day date, analyst string, ticker string, position_type string, comment_num bigint,
    evidence_seqs array<bigint>, first_name string, email string, routed boolean,
    message_html string
"""

# Batch ID for the copy of the input alert log, ordered before the stream's first batch.
INPUT_LOG_BATCH = -1


@dataclass(frozen=True)
class Recipients:
    """Readers for analysts' ticker coverage, contact details and externally sent alerts."""

    positions: TableReader
    contacts: TableReader
    alert_log: TableReader


def send_alerts(
    job: StreamJob,
    feed: CommentFeed,
    dictionary: DataFrame,
    recipients: Recipients,
    threshold: int,
) -> None:
    """Write each alert in the batch in which its ticker reaches the threshold.

    Messages go to `outbox`, alerts without a contact to `unrouted`, and routed alerts to `alert_log`,
    which also holds a copy of the input log. Each alert takes the timestamp of its latest comment.
    """
    append_batch(recipients.alert_log(), job.path("alert_log"), INPUT_LOG_BATCH)

    def process_batch(changes: RecordChanges, batch_id: int) -> None:
        with job.scratch() as materialize:
            new_excerpts = materialize(
                _select_excerpts(comment_mentions(changes.issued, dictionary))
            )
            path = job.path("excerpts")
            schema = new_excerpts.schema.toDDL()
            days = collect_distinct_days(new_excerpts)
            append_batch(new_excerpts, path, batch_id, divided_by="day")

            prev_state = DayTable(job.spark, job.path("waiting"), schema).read(
                days, batch_id
            )
            triggered_keys = prev_state.filter(isnull("arrival_seq")).select(*GROUP)
            untriggered = dimension_join(
                prev_state.unionByName(new_excerpts), triggered_keys, GROUP, "left_anti"
            )
            candidates = materialize(
                drop_retracted_for_days(job, untriggered, days, batch_id + 1)
            )
            next_state = _get_pending_excerpts(candidates, threshold).unionByName(
                triggered_keys, True
            )
            append_batch(next_state, job.path("waiting"), batch_id, divided_by="day")

            raised_alerts = read_days(
                job.spark, job.path("raised"), RAISED_SCHEMA, days, batch_id
            )
            at_threshold = triggered_keys.withColumn("comment_num", lit(threshold))
            pending_alerts = find_pending_alerts(
                at_threshold, recipients.positions(), recipients.alert_log(), threshold
            )
            backfill_keys = (
                pending_alerts.join(raised_alerts, ALERT_KEY, "left_anti")
                .select(*GROUP)
                .distinct()
            )
            if backfill_days := collect_distinct_days(backfill_keys):
                stored_excerpts = read_days(
                    job.spark, path, schema, backfill_days, batch_id + 1
                )
                backfill_excerpts = dimension_join(
                    stored_excerpts, backfill_keys, GROUP, "left_semi"
                )
                candidates = candidates.unionByName(
                    drop_retracted_for_days(
                        job, backfill_excerpts, backfill_days, batch_id + 1
                    )
                )
            _append_alerts(
                job,
                materialize(
                    _build_due_alerts(candidates, raised_alerts, recipients, threshold)
                ),
                recipients,
                batch_id,
            )

    run_with_parents(job, feed, process_batch, fields=("body", "ups", "permalink"))


def read_raised(job: StreamJob) -> DataFrame:
    """Read all raised alerts, routed or not, each with its evidence and message."""
    return read_output(job.spark, job.path("raised"), RAISED_SCHEMA)


def _select_excerpts(mentions: DataFrame) -> DataFrame:
    excerpt_cols = (
        "arrival_seq",
        "full_name",
        "comment_id",
        *messages.COMMENT_HEADINGS,
    )
    return messages.excerpts(mentions).select(*GROUP, *excerpt_cols, *VERSION_COLUMNS)


def _get_pending_excerpts(excerpts: DataFrame, threshold: int) -> DataFrame:
    """Return excerpts of tickers below the threshold, plus a key-only marker row for each of the rest."""
    counts = excerpts.groupBy(*GROUP).agg(
        count_distinct("comment_id").alias("comment_num")
    )
    triggered_keys = counts.filter(col("comment_num") >= threshold).select(*GROUP)
    return dimension_join(excerpts, triggered_keys, GROUP, "left_anti").unionByName(
        triggered_keys, True
    )


def _build_due_alerts(
    mentions: DataFrame,
    raised_alerts: DataFrame,
    recipients: Recipients,
    threshold: int,
) -> DataFrame:
    counts = mentions.groupBy(*GROUP).agg(
        count_distinct("comment_id").alias("comment_num"),
        F.max("created_utc").alias("alert_datetime"),
    )
    alerts = (
        find_pending_alerts(
            counts,
            recipients.positions(),
            recipients.alert_log(),
            threshold,
            carry=["alert_datetime"],
        )
        .join(raised_alerts, ALERT_KEY, "left_anti")
        .join(recipients.contacts(), "analyst", "left")
        .withColumn("routed", isnotnull("email"))
    )
    order_by = [*messages.prominence_order(), "arrival_seq"]
    evidence = top_per_group(
        mentions, GROUP, order_by, messages.EVIDENCE_SIZE, "evidence_rank"
    )
    rendered = messages.render_messages(alerts, evidence, GROUP, named_by="arrival_seq")
    return rendered.withColumnRenamed("evidence_names", "evidence_seqs").withColumn(
        "message_html", when(col("routed"), col("message_html"))
    )


def _append_alerts(
    job: StreamJob, alerts: DataFrame, recipients: Recipients, batch_id: int
) -> None:
    if alerts.isEmpty():
        return
    routed = alerts.filter("routed")
    append_batch(routed, job.path("outbox"), batch_id)
    append_batch(alerts.filter(~col("routed")), job.path("unrouted"), batch_id)
    append_batch(
        routed.to(recipients.alert_log().schema), job.path("alert_log"), batch_id
    )
    append_batch(alerts, job.path("raised"), batch_id, divided_by="day")
