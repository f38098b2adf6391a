"""Validate and normalise raw comment feed deliveries and join them to their parent comments."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    equal_null,
    from_json,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    shiftright,
    struct,
    substring,
    to_json,
)

from buzztape.functions.times import (
    EPOCH,
    LOCAL_OFFSET,
    format_timestamp,
    day_of,
    local_time,
    start_of_day,
    timestamp_literal,
)
from buzztape.operators.joins import fits_broadcast, prepare_salted_join
from buzztape.operators.rows import first_per_key
from buzztape.sources.workspace import stage

FORUM_HOST = "https://forum.example"

# Maximum length of the stored body columns, in code points.
BODY_WIDTH = 1000

# The parent's comment_ fields that are copied to each reply with the submission_ prefix.
PARENT_FIELDS = ("id", "body", "permalink", "ups", "downs", "likes")

# Approximate limit on the number of arrival_seq ranges broadcast to filter an archive scan.
MAX_STRETCHES = 4_000_000
STRETCH_BITS = (*range(0, 24, 3), 32, 48)

PAYLOAD_SCHEMA = """
    full_name string, comment_id string, comment_body string, comment_author string,
    comment_likes boolean, comment_ups int, comment_downs int, comment_score int,
    created_utc timestamp_ntz, comment_permalink string, link_title string, submission_id string,
    submission_body string, submission_permalink string, submission_ups int, submission_downs int,
    submission_likes boolean, post_type string
"""
PAYLOAD_COLUMNS = tuple(field.split()[0] for field in PAYLOAD_SCHEMA.split(","))

EVENT_SCHEMA = "arrival_seq bigint, event_key string, event_value string"


def is_valid() -> Column:
    """Check that `full_name` and `comment_body` are non-null. All other fields are optional."""
    return col("full_name").isNotNull() & col("comment_body").isNotNull()


def created_since(start: datetime) -> Column:
    """Return a pushdown predicate for comments created at or after the local time `start`."""
    return col("created_epoch") >= (start - LOCAL_OFFSET - EPOCH).total_seconds()


def written_on(day: date) -> Column:
    """Return a pushdown predicate for comments created on the local date `day`."""
    return created_since(start_of_day(day)) & ~created_since(
        start_of_day(day + timedelta(days=1))
    )


def get_creation_days(deliveries: DataFrame) -> DataFrame:
    """Return the local creation date of each delivered comment as `day`."""
    return deliveries.select(day_of(local_time(col("created_epoch"))).alias("day"))


def get_affected_days(deliveries: DataFrame, since: datetime) -> DataFrame:
    """Return each `day` whose mentions may be affected by deliveries received since a local time.

    These are the creation dates of the newly delivered comments and of any replies to them.
    """
    arrivals = deliveries.filter(
        col("received_at") >= timestamp_literal(since - LOCAL_OFFSET)
    )
    parent_ids = arrivals.select(col("comment_id").alias("parent_id")).distinct()
    replies = prepare_salted_join(
        deliveries, ["parent_id"], "arrival_seq", "left_semi"
    )(parent_ids)
    return get_creation_days(arrivals).union(get_creation_days(replies)).distinct()


def truncated_body() -> Column:
    """Return `comment_body` truncated to `BODY_WIDTH`."""
    return substring("comment_body", 1, BODY_WIDTH)


def deduplicate_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `comment_id`, keeping `columns` from the earliest delivery."""
    with_id = deliveries.filter(col("comment_id").isNotNull())
    projected = with_id.select("comment_id", "arrival_seq", *columns)
    return first_per_key(projected, ["comment_id"], "arrival_seq").drop("arrival_seq")


def normalise_deliveries(
    deliveries: DataFrame, whole_bodies: bool = False
) -> DataFrame:
    """Convert to absolute URLs and local times, and truncate bodies unless `whole_bodies`."""
    return deliveries.withColumns(
        {
            "comment_body": col("comment_body") if whole_bodies else truncated_body(),
            "comment_permalink": concat(lit(FORUM_HOST), "comment_permalink"),
            "created_utc": local_time(col("created_epoch")),
            "post_type": lit("comment"),
        }
    )


def parent_columns(fields: tuple[str, ...] = PARENT_FIELDS) -> list[Column]:
    """Return the columns copied to replies: `parent_seq`, and `fields` as submission_ columns."""
    aliased_cols = (
        col(f"comment_{field}").alias(f"submission_{field}") for field in fields
    )
    return [col("arrival_seq").alias("parent_seq"), *aliased_cols]


def with_parents(
    deliveries: DataFrame,
    archive: DataFrame | None = None,
    fields: tuple[str, ...] = PARENT_FIELDS,
    whole_bodies: bool = False,
) -> DataFrame:
    """Return valid, normalised deliveries enriched with `fields` from their parent comments.

    The parent is the first valid delivery matching `parent_id`, even if it arrived after the reply.
    Parents are looked up in `deliveries`, or in `archive` if given, which must be a superset.
    """
    replies = normalise_deliveries(deliveries, whole_bodies)
    parent_source = (
        deliveries if archive is None else filter_to_parents(archive, deliveries)
    )
    candidates = normalise_deliveries(parent_source, whole_bodies).filter(is_valid())
    parents = deduplicate_deliveries(candidates, *parent_columns(fields))
    # Sort-merge join: parents grow with the feed, and deduplication has partitioned and sorted them.
    lookup = parents.withColumnRenamed("comment_id", "parent_id").hint("merge")
    # Filter last so that counting hot keys skips the bodies. The filter is still pushed down.
    return prepare_salted_join(replies, ["parent_id"], "arrival_seq", "left")(
        lookup
    ).filter(is_valid())


def filter_to_parents(archive: DataFrame, replies: DataFrame) -> DataFrame:
    """Filter the archive scan to the parents of `replies` without shuffling comment bodies.

    Parent IDs are broadcast if they fit. Otherwise they are joined to the archive's ID column to
    find each parent's `arrival_seq`. These are bucketed into the smallest ranges that stay within
    `MAX_STRETCHES`, and the ranges are broadcast instead. The result can include non-parent rows
    only when a range spans more than one sequence number.
    """
    parent_ids = replies.select(col("parent_id").alias("comment_id"))
    if fits_broadcast(parent_ids):
        return archive.join(broadcast(parent_ids), "comment_id", "left_semi")
    archive_ids = archive.select("comment_id", "arrival_seq")
    matched = prepare_salted_join(archive_ids, ["comment_id"], "arrival_seq")(
        parent_ids.distinct()
    )
    buckets = {str(bits): shiftright("arrival_seq", bits) for bits in STRETCH_BITS}
    bucket_counts = {
        name: approx_count_distinct(bucket) for name, bucket in buckets.items()
    }
    parent_seqs = stage(matched.select("arrival_seq"), **bucket_counts)
    bucket = next(
        buckets[name] for name in buckets if parent_seqs.totals[name] <= MAX_STRETCHES
    )
    parent_buckets = broadcast(
        parent_seqs.rows.select(bucket.alias("stretch")).distinct()
    )
    return archive.join(parent_buckets, bucket == col("stretch"), "left_semi")


def build_payloads(deliveries: DataFrame) -> DataFrame:
    """Return `arrival_seq` and the `PAYLOAD_SCHEMA` columns for each valid delivery."""
    return with_parents(deliveries).select("arrival_seq", *PAYLOAD_COLUMNS)


def encode_events(records: DataFrame) -> DataFrame:
    """Serialise `with_parents` rows as message log events with a key and a JSON value."""
    value = to_json(struct(*PAYLOAD_COLUMNS), {"ignoreNullFields": "false"})
    return records.withColumn(
        "created_utc", format_timestamp(col("created_utc"))
    ).select(
        "arrival_seq",
        col("parent_id").alias("event_key"),
        value.alias("event_value"),
        "parent_seq",
    )


def decode_events(events: DataFrame) -> DataFrame:
    """Parse each event's JSON value and append its fields as columns."""
    payload = from_json("event_value", PAYLOAD_SCHEMA)
    return events.select(*events.columns, inline(array(payload)))


def audit_fields(deliveries: DataFrame) -> DataFrame:
    """Count dropped, incomplete, duplicate and orphaned deliveries per arrival date."""
    dated = deliveries.withColumn("day", day_of("received_at"))
    valid = dated.filter(is_valid())

    def count_valid(condition: Column) -> Column:
        return count_if(is_valid() & condition)

    field_stats = dated.groupBy("day").agg(
        count("*").alias("deliveries"),
        count_if(~is_valid()).alias("dropped"),
        count_valid(isnull("comment_id")).alias("no_id"),
        count_valid(isnull("comment_author")).alias("no_author"),
        count_valid(isnull("created_epoch")).alias("no_time"),
        count_valid(length("comment_body") > BODY_WIDTH).alias("cut_bodies"),
    )
    originals = (
        valid.groupBy("full_name")
        .agg(min_by("day", "arrival_seq").alias("day"))
        .groupBy("day")
        .agg(count("*").alias("originals"))
    )
    is_comment_reply = isnotnull("parent_id") & ~equal_null("parent_id", "link_id")
    known_ids = valid.select(col("comment_id").alias("parent_id")).distinct()
    orphans = (
        valid.filter(is_comment_reply)
        .groupBy("parent_id", "day")
        .count()
        .join(known_ids, "parent_id", "left_anti")
        .groupBy("day")
        .agg(F.sum("count").alias("orphans"))
    )
    counts = (
        field_stats.join(originals, "day", "left")
        .join(orphans, "day", "left")
        .fillna(0)
    )
    redelivered = col("deliveries") - col("dropped") - col("originals")
    return counts.select(
        *field_stats.columns, redelivered.alias("redelivered"), "orphans"
    )
