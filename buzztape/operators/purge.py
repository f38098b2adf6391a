"""Redact comments deleted by their authors or removed by moderators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, isnotnull, lit, when

from buzztape.operators.joins import dimension_join

# Placeholder text that the forum shows for a deleted comment.
DELETION_MARKERS = ("[deleted]", "[removed]")
REDACTED_BODY = "[deleted]"

REPORT_COLUMNS = (
    "arrival_seq",
    "comment_id",
    "created_utc",
    "comment_author",
    "comment_body",
    "comment_score",
    "submission_id",
    "submission_body",
    "purge_action",
)


def find_deleted_ids(deliveries: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the distinct ids ever marked as deleted in the feed or in a daily fetch."""
    streamed = deliveries.select("comment_id", "comment_body").toDF("id", "body")
    fetched = listings.select(inline(arrays_zip("comments.item_id", "comments.body")))
    deleted_comments = streamed.union(fetched).filter(
        col("body").isin(*DELETION_MARKERS)
    )
    return deleted_comments.select("id").dropna().distinct()


def redact_deleted_comments(records: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Redact the text and author of deleted comments, and flag the records that `changed`.

    `purge_action` tracks which text has been redacted from a record, in this purge or an earlier
    one: its 'own', that of its 'parent', 'both' or 'none'.
    """
    flagged = records
    for join_key, flag in (("comment_id", "is_own"), ("submission_id", "is_parent")):
        flags = deleted_ids.select(col("id").alias(join_key), lit(True).alias(flag))
        flagged = dimension_join(flagged, flags, [join_key], "left")
    previous_action = col("purge_action")
    redact_own = isnotnull("is_own") | previous_action.isin("own", "both")
    redact_parent = isnotnull("is_parent") | previous_action.isin("parent", "both")
    action = (
        when(redact_own & redact_parent, "both")
        .when(redact_own, "own")
        .when(redact_parent, "parent")
        .otherwise("none")
    )
    return flagged.withColumns(
        {
            "comment_body": when(redact_own, REDACTED_BODY).otherwise(
                col("comment_body")
            ),
            "comment_author": when(~redact_own, col("comment_author")),
            "submission_body": when(redact_parent, REDACTED_BODY).otherwise(
                col("submission_body")
            ),
            "purge_action": action,
            "changed": action != previous_action,
        }
    ).select(*records.columns, "changed")
