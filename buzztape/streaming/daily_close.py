"""Maintain a ledger of distinct comments per day and ticker, closed one booking date at a time.

The open date is the latest local date on which a delivery was received, and batches only append to
its journal. When the date rolls over, the journal is deduplicated once against previously counted
comments, which are stored in a table partitioned by creation day. A comment of any age therefore
requires reading only its own partition, and the query needs no streaming state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, rank

from buzztape.functions.times import LOCAL_OFFSET, day_of
from buzztape.operators.mentions import comment_mentions
from buzztape.sources.sinks import append_batch, read_batches, read_days
from buzztape.streaming.archive import CommentFeed, to_valid_records, open_archive
from buzztape.streaming.runner import StreamJob, collect_distinct_days

COMMENT_KEY = ["day", "ticker", "comment_id"]

COUNTED_SCHEMA = "day date, ticker string, comment_id string"
JOURNAL_SCHEMA = f"booked_on date, {COUNTED_SCHEMA}, mentions bigint"
LEDGER_SCHEMA = """
    booked_on date, day date, ticker string, new_comments bigint, repeats bigint, post_count bigint,
    is_correction boolean
"""


def update_ledger(job: StreamJob, feed: CommentFeed, dictionary: DataFrame) -> None:
    """Append each booking date's rows to `ledger` in the batch that closes that date.

    Closed dates are immutable: a delivery that arrives after its date has closed is booked on the
    open date.
    """
    open_date_log = job.notes("open_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in open_date_log:
            return
        prev_open_date = _get_open_date(job, batch_id)
        booked_on = greatest(
            day_of(col("received_at") + lit(LOCAL_OFFSET)), lit(prev_open_date)
        )
        with job.scratch() as materialize:
            deliveries = materialize(batch_df.withColumn("booked_on", booked_on))
            open_date = deliveries.agg(F.max("booked_on")).first()[0] or prev_open_date
            valid_records = to_valid_records(deliveries).dropna(
                subset=["comment_id", "created_utc"]
            )
            entries = materialize(
                comment_mentions(archive.attach(valid_records, batch_id), dictionary)
                .withColumn("day", day_of("created_utc"))
                .groupBy("booked_on", *COMMENT_KEY)
                .agg(count("*").alias("mentions"))
            )
            is_open = col("booked_on") == open_date
            append_batch(
                entries.filter(is_open), job.path("journal"), batch_id, "booked_on"
            )
            if open_date != prev_open_date:
                closing_entries = entries.filter(~is_open).unionByName(
                    _read_journal(job, batch_id)
                )
                flagged = materialize(
                    _flag_new_comments(job, closing_entries, batch_id)
                )
                new_keys = flagged.filter(
                    col("is_new") & isnotnull("booked_on")
                ).select(*COMMENT_KEY)
                append_batch(new_keys, job.path("counted"), batch_id, "day")
                append_batch(
                    _build_ledger_rows(flagged),
                    job.path("ledger"),
                    batch_id,
                    "booked_on",
                )
        open_date_log.write(batch_id, open_date and open_date.isoformat())

    with open_archive(job, feed, fields=("body",)) as archive:
        feed.run(job, process_batch)


def read_closed_dates(job: StreamJob, num_batches: int | None = None) -> DataFrame:
    """Read the ledger rows of dates closed in the first `num_batches` batches (default: all)."""
    num_batches = len(job.notes("open_date")) if num_batches is None else num_batches
    return read_batches(job.spark, job.path("ledger"), LEDGER_SCHEMA, num_batches)


def read_ledger(job: StreamJob) -> DataFrame:
    """Return the ledger rows of closed dates plus provisional rows for the open date."""
    num_batches = len(job.notes("open_date"))
    provisional = _build_ledger_rows(
        _flag_new_comments(job, _read_journal(job, num_batches), num_batches)
    )
    return read_closed_dates(job, num_batches).unionByName(provisional)


def _get_open_date(job: StreamJob, before_batch: int) -> date | None:
    iso_date = job.notes("open_date").read(before_batch - 1)
    return iso_date and date.fromisoformat(iso_date)


def _read_journal(job: StreamJob, before_batch: int) -> DataFrame:
    dates = [_get_open_date(job, before_batch)]
    path = job.path("journal")
    return read_days(job.spark, path, JOURNAL_SCHEMA, dates, before_batch, "booked_on")


def _flag_new_comments(
    job: StreamJob, entries: DataFrame, before_batch: int
) -> DataFrame:
    """Union entries with their days' counted comments and flag each key's first row as `is_new`.

    Previously counted comments have a null `booked_on`, so they rank first.
    """
    path = job.path("counted")
    counted = read_days(
        job.spark, path, COUNTED_SCHEMA, collect_distinct_days(entries), before_batch
    )
    return (
        entries.unionByName(counted, allowMissingColumns=True)
        .groupBy("booked_on", *COMMENT_KEY)
        .agg(F.sum("mentions").alias("mentions"))
        .withColumn(
            "is_new",
            rank().over(Window.partitionBy(*COMMENT_KEY).orderBy("booked_on")) == 1,
        )
    )


def _build_ledger_rows(flagged: DataFrame) -> DataFrame:
    new_count = count_if("is_new")
    cumulative_window = Window.partitionBy("day", "ticker").orderBy("booked_on")
    return (
        flagged.groupBy("booked_on", "day", "ticker")
        .agg(
            new_count.alias("new_comments"),
            (F.sum("mentions") - new_count).alias("repeats"),
            F.sum(new_count).over(cumulative_window).alias("post_count"),
            ((col("booked_on") > col("day")) & (new_count > 0)).alias("is_correction"),
        )
        .filter(isnotnull("booked_on"))
    )
