"""Flatten fetched threads with arbitrarily nested replies into one row per comment.

Each input line is one JSON document, in which each comment contains its replies:

    {"link_id": "t", "replies": [{"comment_id": "a", "comment_author": null, "comment_body": "",
                                  "replies": [{"more": "p1"}]}]}
    {"page": "p1", "replies": [...]}

A {"more": ...} placeholder may appear anywhere in a list and refers to the replies of the document
with that `page`. JSON parsers are recursive and have a depth limit, so each document is split at
its braces, a running sum gives each fragment its nesting level, and only flat objects are parsed.
Placeholder chains are resolved by pointer doubling. Tasks process individual documents, so none
has to hold a whole multi-page thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    from_json,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    lit,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from buzztape.functions.text import digest
from buzztape.operators.rows import with_prefix_sums
from buzztape.operators.threads import resolve_roots
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, stage

# Matches through the next brace outside a JSON string, or else the rest of the line.
_JSON_FRAGMENT_PATTERN = r'(?s)\G(?:(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]|.+)'

_OBJECT_SCHEMA = """
    link_id string, page string, more string, comment_id string, comment_author string,
    comment_body string, unreadable string
"""

# Nesting levels of the document root and of its top-level comments.
_DOCUMENT, _TOP = 1, 2

# Comments at the same depth are numbered in buckets of 2**SLAB_BITS segments.
SLAB_BITS = 10


def flatten_threads(lines: DataFrame) -> DataFrame:
    """Flatten JSON lines (column `value`) into one row per comment, numbered breadth-first.

    Returns comment_id, thread_id, parent_id (null at the top level), depth (0-based), list_no
    (1-based per thread, by depth and then reading order), comment_author and comment_body.
    Identical lines are deduplicated. Threads must be complete, so ValueError is raised for
    malformed lines and for placeholders and pages that do not match one-to-one.
    """
    objects = stage(
        _parse_json_objects(lines),
        HIGH_COMPRESSION_CODEC,
        unreadable=F.min(left("unreadable", lit(100))),
    )
    if objects.totals["unreadable"] is not None:
        raise ValueError(
            f"A thread is not valid JSON near: {objects.totals['unreadable']}"
        )
    _validate_pages(objects.rows)
    comments = (
        objects.rows.dropna(
            "all", subset=["comment_id", "comment_author", "comment_body"]
        )
        .join(_order_segments(objects.rows), "stretch")
        .withColumn("depth", (col("level") - _TOP + col("base")).cast("int"))
    )
    bucket = struct("depth", shiftright("rank", SLAB_BITS).alias("ranks"))
    return with_prefix_sums(
        comments, ["thread_id"], bucket, ["rank", "place"], earlier=lit(1)
    ).select(
        "comment_id",
        "thread_id",
        coalesce("enclosing", "page_parent")["comment_id"].alias("parent_id"),
        "depth",
        (col("earlier") + 1).alias("list_no"),
        "comment_author",
        "comment_body",
    )


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    """Return each JSON object's `level`, `place`, fields, `enclosing` comment and `stretch`.

    `stretch` is the segment key. A segment runs up to the next placeholder or the end of the
    document, and is keyed by that boundary. All steps are keyed by document, so they share one
    shuffle.
    """
    level, fragment = col("level"), col("piece")
    level_delta = fragment.endswith("{").cast("int") - fragment.endswith("}").cast(
        "int"
    )
    document_window = Window.partitionBy("document").orderBy("place")
    level_window = Window.partitionBy("document", "level").orderBy(desc("place"))
    object_fragments = sort_array(collect_list(struct("place", "piece")))["piece"]
    flat_json = concat(lit("{"), array_join(object_fragments, "}"))
    fields = from_json(
        "flat", _OBJECT_SCHEMA, {"columnNameOfCorruptRecord": "unreadable"}
    )
    parsed = (
        lines.select(digest(col("value")).alias("document"), "value")
        .dropDuplicates(["document"])
        .select(
            "document",
            posexplode_outer(
                regexp_extract_all("value", lit(_JSON_FRAGMENT_PATTERN), 0)
            ),
        )
        .toDF("document", "place", "piece")
        .withColumn("level", F.sum(level_delta).over(document_window) - level_delta)
        .filter((level >= _DOCUMENT) | ~fragment.rlike(r"\A\s*\{?\z"))
        .withColumn("object_no", count_if(level_delta < 0).over(level_window))
        .groupBy("document", "level", "object_no")
        .agg(F.min("place").alias("place"), flat_json.alias("flat"))
        .select("document", "level", "place", inline(array(fields)))
    )
    # When a level is sorted together with its parent level, each child follows its parent.
    is_parent_level = col("tier") > level
    candidate_parent = when(is_parent_level & (level >= _TOP), struct("comment_id"))
    tier_window = Window.partitionBy("document", "tier").orderBy("place")
    reverse_window = Window.partitionBy("document").orderBy(desc("place"))
    thread_key = concat(lit("thread "), to_json(array("link_id")))
    document_name = first(coalesce(_page_key("page"), thread_key)).over(document_window)
    next_placeholder = last("more", True).over(reverse_window)
    return (
        parsed.withColumn("tier", explode(array(level, level + 1)))
        .withColumn("enclosing", last(candidate_parent, True).over(tier_window))
        .filter(~is_parent_level)
        .withColumn("name", document_name)
        .withColumn("stretch", coalesce(_before_page_key(next_placeholder), "name"))
        .drop("document", "tier")
    )


def _validate_pages(objects: DataFrame) -> None:
    """Check that each document is unique and is a thread or a page referenced exactly once."""
    documents = objects.filter(col("level") == _DOCUMENT).select(
        "name", lit(1).alias("found"), isnull("page").cast("int").alias("wanted")
    )
    placeholders = objects.dropna(subset="more").select(
        _page_key("more"), lit(0), lit(1)
    )
    mismatches = (
        documents.union(placeholders)
        .groupBy("name")
        .agg(F.sum("found").alias("found"), F.sum("wanted").alias("wanted"))
        .filter((col("found") != 1) | (col("wanted") != 1))
    )
    if mismatch := mismatches.first():
        raise ValueError(
            f"Found {mismatch.name} {mismatch.found} times, for {mismatch.wanted} references."
        )


def _order_segments(objects: DataFrame) -> DataFrame:
    """Return each segment's thread_id, reading-order `rank`, depth offset and page parent.

    A thread's segments form a linked list, with each page between the segments on either side of
    its placeholder.
    """
    is_document = col("level") == _DOCUMENT
    document_window = Window.partitionBy("name")
    previous_page_key = _page_key(
        lag("more").over(document_window.orderBy(is_document, "place"))
    )
    segment_edges = objects.filter(is_document | isnotnull("more")).select(
        when(is_document, col("name")).otherwise(col("stretch")).alias("comment_id"),
        coalesce(
            previous_page_key, _before_page_key(F.max("page").over(document_window))
        ).alias("parent_id"),
        F.max("link_id").over(document_window).alias("link_id"),
        "name",
    )
    segment_ranks = resolve_roots(
        segment_edges, name=lambda current, _: current
    ).select(
        col("comment_id").alias("stretch"),
        col("root.link_id").alias("thread_id"),
        col("depth").alias("rank"),
        "name",
    )
    page_edges = objects.dropna(subset="more").select(
        _page_key("more").alias("comment_id"),
        col("name").alias("parent_id"),
        (col("level") - _TOP).alias("base"),
        col("enclosing").alias("page_parent"),
    )
    resolved_pages = resolve_roots(
        page_edges,
        base=lambda current, ancestor: current + zeroifnull(ancestor),
        page_parent=coalesce,
    )
    page_positions = resolved_pages.select(
        col("comment_id").alias("name"), "base", "page_parent"
    )
    unreachable_page = F.min(when(isnull("rank"), col("name")))
    segments = stage(
        segment_ranks.join(page_positions, "name", "left").fillna(0, "base"),
        looping=unreachable_page,
    )
    if segments.totals["looping"]:
        raise ValueError(f"No thread leads to {segments.totals['looping']}.")
    return segments.rows


def _page_key(page: Column | str) -> Column:
    return concat(lit("page "), page)


def _before_page_key(page: Column) -> Column:
    return concat(lit("before "), page)
