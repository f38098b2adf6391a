"""Input loaders and default dates shared by several jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from buzztape.models.tagger import Tagger, train_tagger
from buzztape.operators.comments import is_valid, with_parents
from buzztape.operators.mentions import comment_mentions, build_ticker_dictionary
from buzztape.operators.rows import repartition_small_scan
from buzztape.operators.weeks import ReportWeeks
from buzztape.sources.model_store import has_version, latest_version, save_version
from buzztape.sources.tables import read_table, read_word_list
from buzztape.sources.workspace import job_folder

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own time.
DEFAULT_AS_OF = datetime(2021, 2, 1)


def report_weeks(as_of: datetime | None) -> ReportWeeks:
    """Return the report weeks up to `as_of`, defaulting to live weeks at `DEFAULT_AS_OF`."""
    return ReportWeeks(as_of) if as_of else ReportWeeks(DEFAULT_AS_OF, live=True)


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticker dictionary from the listings and the `non_noun` exclusion list."""
    listings_df = read_table(spark, data_dir, "ticker_listings")
    return build_ticker_dictionary(
        listings_df, read_word_list(spark, data_dir, "non_noun")
    )


def extract_archive_mentions(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Return one row per archived delivery and ticker mentioned in it or its parent.

    `predicate` filters the deliveries to tokenise; parents are looked up in the full archive.
    """
    archive_df = read_table(spark, data_dir, "forum_comments")
    join_inputs = (
        (archive_df,)
        if predicate is None
        else (archive_df.filter(predicate), archive_df)
    )
    records_df = with_parents(*join_inputs, fields=("body",))
    return comment_mentions(records_df, read_dictionary(spark, data_dir))


def read_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_table(spark, data_dir, "forum_comments").filter(is_valid())
    return repartition_small_scan(
        valid_df.select("arrival_seq", "comment_body"), "arrival_seq"
    )


def load_or_train_tagger(
    comments_df: DataFrame, model_dir: str | None, retrain: bool = False
) -> Tagger:
    """Load the latest tagger, first training and saving one if none exists or `retrain` is set."""
    spark = comments_df.sparkSession
    path = job_folder(spark, "comment_tagger", model_dir)
    if retrain or not has_version(spark, path):
        save_version(spark, train_tagger(comments_df, col("comment_body")), path)
    return Tagger.load(latest_version(spark, path))
