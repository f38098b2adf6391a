"""Jobs that build and maintain the stored rollup and mention tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buzztape.functions.times import day_of, is_on_date
from buzztape.operators import compaction, purge, rollup
from buzztape.operators.comments import get_creation_days, build_payloads, written_on
from buzztape.operators.mentions import daily_rollup
from buzztape.plans.common import extract_archive_mentions
from buzztape.sources.keyed_table import KeyedTable
from buzztape.sources.rewrites import restore_missing_rows, rewrite_days
from buzztape.sources.sinks import (
    append_batch,
    read_output,
    replace_partitions,
    seed_table,
)
from buzztape.sources.tables import read_rollup, read_table
from buzztape.sources.workspace import job_folder, stage


def daily_rollup_from_comments(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the daily per-ticker rollup from raw comments, and return the stored table.

    With `day`, only that day's comments are tokenised and only its partition is overwritten. A
    rebuilt partition with no remaining mentions is cleared. The reports can read the result.
    """
    archive = read_table(spark, data_dir, "forum_comments")
    day_filter = None if day is None else written_on(day)
    daily_counts = daily_rollup(extract_archive_mentions(spark, data_dir, day_filter))
    path = job_folder(spark, "daily_rollup_from_comments", output_dir)
    replace_partitions(
        daily_counts, path, "day", asked=[day] if day else get_creation_days(archive)
    )
    return read_output(spark, path, daily_counts.schema)


def rollup_typed_load(
    spark: SparkSession,
    data_dir: str,
    load_id: str = "all",
    output_dir: str | None = None,
) -> DataFrame:
    """Cast the rollup's string columns into a typed table and quarantine invalid rows.

    Valid rows go to `output_dir`/typed, the others with their raw text to `output_dir`/quarantine.
    A rerun with the same `load_id` overwrites that load. Returns every row with its status.
    """
    job_dir = job_folder(spark, "rollup_typed_load", output_dir)
    typed_df = rollup.convert_text_rollup(read_table(spark, data_dir, "mention_rollup"))
    is_valid = col("load_status") == "ok"
    append_batch(
        typed_df.filter(is_valid).drop("raw", "load_status"),
        f"{job_dir}/typed",
        load_id,
    )
    append_batch(typed_df.filter(~is_valid), f"{job_dir}/quarantine", load_id)
    return typed_df.select(*rollup.TYPED_COLUMNS, "load_status")


def rollup_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert post and author counts recomputed from stored mentions into the daily rollup.

    The first run initialises the table from the input rollup. Returns the whole table.
    """
    path = job_folder(spark, "rollup_upsert", output_dir)
    table = KeyedTable(spark, path, rollup.MERGED_SCHEMA, ["day", "ticker"])
    if table.next_version() == 0:
        initial_counts = rollup.daily_counts(read_rollup(spark, data_dir))
        table.upsert(initial_counts.withColumn("merge_action", lit("kept")), 0)
    mentions = read_table(spark, data_dir, "stored_mentions")
    table.upsert(
        rollup.build_recount_upserts(table.read(), mentions), table.next_version()
    )
    return table.read()


def mention_table_compaction(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the mention table by day without exact duplicates, and report before/after counts.

    With `day`, only that partition is rewritten and reported.
    """
    mentions = read_table(spark, data_dir, "stored_mentions")
    if day:
        mentions = mentions.filter(is_on_date(col("created_utc"), day))
    deduplicated_df = compaction.deduplicate_mentions(mentions)
    path = job_folder(spark, "mention_table_compaction", output_dir)
    replace_partitions(deduplicated_df, path, "day")
    compacted_df = read_output(spark, path, deduplicated_df.schema)
    if day:
        compacted_df = compacted_df.filter(col("day") == day)
    return compaction.compaction_report(mentions, compacted_df)


def deleted_comment_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Redact deleted comments in the stored records and in the replies that quote them.

    The first run writes all records to `output_dir`/records. Only day partitions that still need
    redaction are rewritten, in place, so no file retains the old text. Returns the whole table.
    """
    job_dir = job_folder(spark, "deleted_comment_purge", output_dir)
    path = f"{job_dir}/records"
    journal_path = f"{job_dir}/journal"
    deliveries = read_table(spark, data_dir, "forum_comments")
    records = build_payloads(deliveries).withColumns(
        {"purge_action": lit("none"), "day": day_of("created_utc")}
    )
    seed_table(records.hint("rebalance", "day"), path, divided_by="day")
    restore_missing_rows(spark, path, journal_path, records.schema, "arrival_seq")

    deleted_ids = stage(
        purge.find_deleted_ids(deliveries, read_table(spark, data_dir, "hot_listings"))
    )
    redacted_df = purge.redact_deleted_comments(
        read_output(spark, path, records.schema), deleted_ids.rows
    )
    changed_days = [
        row.day
        for row in redacted_df.filter("changed").select("day").distinct().collect()
    ]
    rewrite_days(redacted_df.drop("changed"), changed_days, path, journal_path)
    deleted_ids.discard()
    return read_output(spark, path, records.schema).select(*purge.REPORT_COLUMNS)
