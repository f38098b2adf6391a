"""Remove boilerplate lines repeated across a site's pages, using only DataFrame operations.

Line frequency is computed per host: a footer appears on most pages of one site even if it is rare
in the corpus, while a sentence quoted once each by many sites is not boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from buzztape.functions.markup import plain_text
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import dimension_join

MAX_RATIO = 0.1
MIN_PAGES = 3

# HTML elements whose content is not rendered, and block elements that start a new line.
_HIDDEN_TAGS = "script|style|title|template"
_BLOCK_TAGS = (
    "p|br|li|div|h[1-6]|ul|ol|nav|article|section|aside|header|footer|main|body|table|tr|"
    "blockquote|pre|hr|dl|dt|dd|form|figure|figcaption|address"
)
_LINE_BREAK = (
    rf"(?is)<(?:/?(?:{_BLOCK_TAGS})(?=[\s/>])[^<>]*+>"
    rf"|!--.*?(?:-->|\z)|[!?][^<>]*+>|({_HIDDEN_TAGS})(?=[\s>]).*?(?:</\1\s*>|\z))"
)
_CELL = r"(?i)<(?=t[dh][\s/>])"
_PRE_TAG_BOUNDARY = r"(?i)(?=</?pre[\s>])"
_HOST = (
    r"^\s*+(?:(?:\p{Alpha}[\w+.-]*+:)?//)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"
)


def extract_page_text(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with its visible `text`, one line per block element, and add the URL's `host`.

    Table cells are space-separated, line breaks in `pre` are preserved, and blank lines are
    dropped. The host is lowercased, excludes the user and port, and is null if missing. Null HTML
    produces null text, and pages are never truncated. Existing `text` and `host` are overwritten.
    """

    def normalize_newlines(segment: Column) -> Column:
        replacement = when(segment.rlike(r"(?i)\A<pre[\s>]"), "<br>").otherwise(" ")
        for newline in ("\r\n", "\r", "\n"):
            segment = replace(segment, lit(newline), replacement)
        return segment

    segments = split(regexp_replace("html", _CELL, " <"), _PRE_TAG_BOUNDARY)
    markup = array_join(transform(segments, normalize_newlines), "")
    html_lines = array_remove(split(markup, _LINE_BREAK), "")
    lines = array_remove(transform(html_lines, plain_text), "")
    host = nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))
    return pages_df.withColumns({"host": host, "text": array_join(lines, "\n")}).drop(
        "html"
    )


def drop_boilerplate(
    pages_df: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the pages of their `host`.

    A line must also appear on at least `min_pages` pages, so small sites do not lose all their
    text. Lines are trimmed and compared by 64-bit hash; blank lines are kept. Adds `n_lines` and
    `n_dropped`, overwriting existing columns with those names.

    Each input row counts as a page and produces one output row, even if it is a duplicate or has
    no text. Null text stays null, and pages without a host are unchanged. Texts are never
    truncated. Other columns are passed through, and empty input produces an empty result.
    """
    metadata = struct("*").withField("text", lit(""))
    indexed_df = materialize(
        pages_df.select(
            monotonically_increasing_id().alias("row"),
            "host",
            "text",
            metadata.alias("page"),
        )
    ).rows
    hashed_df = indexed_df.filter(isnotnull("host")).withColumn(
        "site", xxhash64("host")
    )
    hashed_df = hashed_df.withColumn("keys", transform(split("text", "\n"), _line_key))

    line_counts_df = (
        hashed_df.select("site", explode(array_distinct("keys")).alias("line"))
        .filter(isnotnull("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("with_line"))
        .filter(col("with_line") >= min_pages)
    )
    page_counts_df = materialize(
        hashed_df.groupBy("site").agg(count("*").alias("pages"))
    ).rows
    frequent_df = dimension_join(
        materialize(line_counts_df).rows, page_counts_df, ["site"]
    ).filter(col("with_line") / col("pages") > max_ratio)
    boilerplate_df = materialize(frequent_df.select("site", "line")).rows

    lines_df = hashed_df.select(
        "row", "site", posexplode("keys").alias("place", "line")
    )
    dropped_df = dimension_join(lines_df, boilerplate_df, ["site", "line"], "left_semi")
    dropped_df = dropped_df.groupBy("row").agg(collect_list("place").alias("dropped"))
    joined_df = indexed_df.join(dropped_df, "row", "left").withColumn(
        "lines", split("text", "\n")
    )
    retained_positions = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = array_join(
        transform(retained_positions, lambda i: col("lines")[i]), "\n"
    )
    page = (
        col("page")
        .withField("text", when(isnull("dropped"), col("text")).otherwise(cleaned_text))
        .withField("n_lines", coalesce(array_size("lines"), lit(0)))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)))
    )
    return joined_df.select(page.alias("page")).select("page.*")


def _line_key(line: Column) -> Column:
    return when(line.rlike(r"\S"), xxhash64(trim(line)))
