"""Ingestion of comments from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.sinks import append_batch
from buzztape.sources.text_files import split_json_lines


def load_comment_lines(
    lines_df: DataFrame, quarantine_dir: str, load_id: str = "all"
) -> DataFrame:
    """Parse lines read with `spark.read.text` into forum_comments rows.

    Malformed JSON lines are quarantined verbatim, in a folder that is overwritten by a rerun with
    the same `load_id`. Records with a null `full_name` or `comment_body` are dropped.
    """
    parsed_df, malformed_df = split_json_lines(lines_df, SCHEMAS["forum_comments"])
    append_batch(malformed_df, quarantine_dir, load_id, file_format="text")
    return parsed_df.dropna(subset=["full_name", "comment_body"])
