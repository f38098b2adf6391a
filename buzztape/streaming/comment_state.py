"""Track each comment's versions and latest state across redeliveries and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, col, concat, lit, max_by, min_by, struct

from buzztape.functions.text import digest
from buzztape.operators.comments import is_valid
from buzztape.operators.rows import first_per_key
from buzztape.sources.bucketed import open_bucketed
from buzztape.sources.keyed_table import KeyedTable
from buzztape.sources.sinks import append_batch, read_output, run_concurrently
from buzztape.streaming.runner import StreamJob

VERSION_SCHEMA = (
    "full_name string, comment_body string, arrival_seq bigint, comment_score int"
)
STATE_SCHEMA = """
    full_name string, comment_id string, comment_author string, comment_body string,
    comment_score int, first_seq bigint, last_seq bigint, deliveries bigint, edited boolean
"""
HISTORY_SCHEMA = """
    full_name string,
    latest struct<comment_id string, comment_author string, comment_body string, comment_score int>,
    first_body_key binary, first_seq bigint, last_seq bigint, deliveries bigint
"""

# The state table is as large as the feed, so snapshot it rarely: weekly with five-minute batches.
BATCHES_PER_SNAPSHOT = 2_016


def append_versions(job: StreamJob, deliveries: DataFrame) -> None:
    """Append each distinct version of a comment's body once.

    Versions are deduplicated against a lookup table rather than streaming state. The key is the
    comment's `full_name`, which increases over time, followed by a hash of its body.
    """
    version_key = concat("full_name", base64(digest(col("comment_body")))).alias(
        "version"
    )
    output_cols = ("full_name", "comment_body", "arrival_seq", "comment_score")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job.scratch() as materialize:
            candidates = materialize(
                first_per_key(batch_df, ["version"], "arrival_seq")
            )
            new_versions = materialize(
                candidates.join(
                    seen_table.look_up(candidates, batch_id), "version", "left_anti"
                )
            )
            append_batch(
                new_versions.select(*output_cols), job.path("versions"), batch_id
            )
            seen_table.add(new_versions, batch_id)

    with open_bucketed(
        job.spark, job.path("seen"), "version string", "version"
    ) as seen_table:
        job.run(
            deliveries.filter(is_valid()).select(*output_cols, version_key),
            process_batch,
        )


def read_versions(job: StreamJob) -> DataFrame:
    """Return one row per comment and distinct body."""
    return read_output(job.spark, job.path("versions"), VERSION_SCHEMA)


def state_table(job: StreamJob) -> KeyedTable:
    """Return the table of each comment's latest delivery, delivery count and edited flag."""
    path = job.path("comment_state")
    return KeyedTable(
        job.spark, path, STATE_SCHEMA, ["full_name"], BATCHES_PER_SNAPSHOT
    )


def upsert_state(job: StreamJob, deliveries: DataFrame) -> None:
    """Upsert each batch's comments, resolving conflicts by `arrival_seq` rather than read order.

    The query is stateless. Each batch appends its per-comment partial aggregates to a bucketed
    table, where later batches look up the history of their comments regardless of age.
    """
    seq = col("arrival_seq")
    partial_histories = deliveries.filter(is_valid()).select(
        "full_name",
        struct("comment_id", "comment_author", "comment_body", "comment_score").alias(
            "latest"
        ),
        digest(col("comment_body")).alias("first_body_key"),
        seq.alias("first_seq"),
        seq.alias("last_seq"),
        lit(1).cast("long").alias("deliveries"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with job.detached(_merge_histories(batch_df)) as updates:
            merged = _merge_histories(
                updates.unionByName(history_table.look_up(updates, batch_id))
            )
            is_edited = digest(col("latest.comment_body")) != col("first_body_key")
            states = merged.withColumn("edited", is_edited).select(
                "full_name", "latest.*", "first_seq", "last_seq", "deliveries", "edited"
            )
            run_concurrently(
                job.spark,
                lambda: state_table(job).upsert(states, batch_id),
                lambda: history_table.add(updates, batch_id),
            )

    with open_bucketed(
        job.spark, job.path("histories"), HISTORY_SCHEMA, "full_name"
    ) as history_table:
        job.run(partial_histories, process_batch)


def _merge_histories(histories: DataFrame) -> DataFrame:
    """Merge partial histories into one row per comment, independent of input order."""
    return histories.groupBy("full_name").agg(
        max_by("latest", "last_seq").alias("latest"),
        min_by("first_body_key", "first_seq").alias("first_body_key"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("deliveries").alias("deliveries"),
    )
