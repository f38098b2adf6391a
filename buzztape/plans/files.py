"""File ingestion jobs. In this module, `data_dir` is the directory containing the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzztape.models.tagger import Tagger
from buzztape.operators.nested_threads import flatten_threads
from buzztape.operators.securities import security_master
from buzztape.sources.landing import load_comment_lines
from buzztape.sources.model_store import latest_version
from buzztape.sources.sinks import read_output
from buzztape.sources.tables import read_table, read_word_list
from buzztape.sources.text_files import read_listings, read_symbol_files
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, job_folder
from buzztape.streaming.event_log import Consumer, EventLog


def load_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticker dictionary from a directory of exchange CSV files."""
    return read_symbol_files(spark, data_dir)


def load_comment_files(
    spark: SparkSession,
    data_dir: str,
    load_id: str = "all",
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Parse landed JSON comment files into forum_comments rows, quarantining malformed lines."""
    quarantine_dir = job_folder(spark, "comment_quarantine", quarantine_dir)
    return load_comment_lines(spark.read.text(data_dir), quarantine_dir, load_id)


def load_security_master(
    spark: SparkSession, data_dir: str, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine exchange CSV files of any layout with the positions and order flow in `tables_dir`.

    The result overwrites `output_dir`/security_master and shows which held or ordered symbols
    the collector cannot detect.
    """
    master_df = security_master(
        read_listings(spark, data_dir),
        read_table(spark, tables_dir, "positions"),
        read_table(spark, tables_dir, "order_flow"),
        read_word_list(spark, tables_dir, "non_noun"),
    )
    return _write_and_reload(master_df, "security_master", output_dir)


def expand_thread_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten a directory of nested JSON threads into the table `output_dir`/comments."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(data_dir)
    return _write_and_reload(
        flatten_threads(lines_df), "comments", output_dir, HIGH_COMPRESSION_CODEC
    )


def tag_text_table(
    spark: SparkSession, data_dir: str, model_dir: str, column: str = "text"
) -> DataFrame:
    """Split a Parquet column into sentences and tag them with a model from comment_sentence_tags."""
    model = Tagger.load(latest_version(spark, model_dir))
    return model.tag_sentences(spark.read.parquet(data_dir), column)


def consume_event_log(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Read a sharded event log as an independent consumer, resuming from offsets in `output_dir`."""
    consumer = Consumer(EventLog(spark, data_dir), output_dir)
    consumer.catch_up()
    return consumer.received()


def _write_and_reload(
    rows: DataFrame, table: str, output_dir: str | None, codec: str | None = None
) -> DataFrame:
    path = f"{job_folder(rows.sparkSession, table, output_dir)}/{table}"
    rows.write.parquet(path, "overwrite", compression=codec)
    return read_output(rows.sparkSession, path, rows.schema)
