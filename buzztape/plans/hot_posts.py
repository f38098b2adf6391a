"""Jobs over the daily snapshots of hot posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzztape.operators import hot_posts
from buzztape.plans.common import read_dictionary
from buzztape.sources.tables import read_table
from buzztape.sources.text_files import read_runs, write_runs
from buzztape.sources.workspace import job_folder


def hot_posts_daily_export(
    spark: SparkSession,
    data_dir: str,
    listings_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each run's top ten posts and their recent comments as CSV, and read them back."""
    listings_df = read_table(spark, data_dir, "hot_listings", listings_dir)
    export_df = (
        hot_posts.with_run_folder(hot_posts.recent_items(listings_df))
        .drop("run_at")
        .distinct()
    )
    job_dir = job_folder(spark, "hot_posts_daily_export", output_dir)
    write_runs(export_df, job_dir, "csv", runs=hot_posts.with_run_folder(listings_df))
    return read_runs(spark, job_dir, export_df.schema, "csv")


def hot_listings_json_archive(
    spark: SparkSession,
    data_dir: str,
    listings_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive each run as nested JSON, then read the posts back and explode their comments."""
    runs_df = hot_posts.with_run_folder(
        read_table(spark, data_dir, "hot_listings", listings_dir)
    )
    job_dir = job_folder(spark, "hot_listings_json_archive", output_dir)
    write_runs(runs_df, job_dir, "json")
    return hot_posts.explode_archived_comments(
        read_runs(spark, job_dir, runs_df.schema, "json")
    )


def hot_post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker mentions in each run's hot posts and their recent comments."""
    listings_df = read_table(spark, data_dir, "hot_listings")
    return hot_posts.count_mentions(listings_df, read_dictionary(spark, data_dir))


def dump_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the comment stream with the daily snapshots to find missed and changed comments."""
    return hot_posts.reconcile(
        read_table(spark, data_dir, "hot_listings"),
        read_table(spark, data_dir, "forum_comments"),
    )
