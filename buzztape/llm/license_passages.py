"""From the word spans of a license scan back to the texts: quoting them, and cutting notices out.

SQL functions only. The spans of a text travel to it as one list, and the text is taken apart once,
so the work is linear in its length however many spans it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from buzztape.functions.evaluation import once
from buzztape.llm.license_templates import NOTICE
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import dimension_join, lookup_join

SPAN_KEYS = ["text_hash", "start", "stop"]

# What stands between words: all of ASCII but letters and digits.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_LEADING_SEPARATORS = rf"\A[{_SEPARATOR_CHARS}]*+"

# A piece is a word with all that leads up to it. End to end, the pieces are the text.
_PIECE = rf"[{_SEPARATOR_CHARS}]*+[^{_SEPARATOR_CHARS}]*+"


def add_quotes(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to the spans of a scan of `docs` their `quote`, as it is spelled in the text.

    It reaches from `start_char` to before `stop_char`, in code points from 0. Spans may overlap.
    Repeated rows and null ids keep their own spans, and no spans give no rows.
    """

    def measured(cut: Column, number: Column) -> Column:
        previous = zeroifnull(get("cuts", number - 1)["start"])
        advance = length(_concat_pieces(previous, cut["start"]))
        covered = _concat_pieces(cut["start"], cut["stop"])
        return cut.withField("advance", advance).withField("covered", covered)

    spans = materialize(spans).rows
    in_order = Window.partitionBy("text_hash").orderBy("start", "stop")
    quotes = materialize(
        _with_cuts(docs.select("text"), spans.select(*SPAN_KEYS).distinct(), "inner")
        .select("text_hash", inline_outer(transform("cuts", measured)))
        .distinct()
        .withColumn("quote", regexp_replace("covered", _LEADING_SEPARATORS, ""))
        .withColumn("stop_char", F.sum("advance").over(in_order) + length("covered"))
        .withColumn("start_char", col("stop_char") - length("quote"))
        .select(*SPAN_KEYS, "start_char", "stop_char", "quote")
    ).rows
    joined = lookup_join(spans, quotes, SPAN_KEYS, "inner")
    return joined.select(*spans.columns, *quotes.drop(*SPAN_KEYS).columns)


def remove_notices(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """All rows and columns of `docs`, with the quotes of their notices cut out of `text`.

    Every other character stays, and so do license names outside a notice. Overlapping notices go
    as one passage. A null text stays null, and an empty table gives no rows.
    """

    def kept_before(cut: Column, number: Column) -> Column:
        previous = zeroifnull(get("cuts", number - 1)["stop"])
        lead = regexp_extract(get("pieces", cut["start"]), _LEADING_SEPARATORS, 0)
        return when(
            previous <= cut["start"],
            concat(_concat_pieces(previous, cut["start"]), lead),
        )

    notices = spans.filter(col("kind") == NOTICE).select(*SPAN_KEYS).distinct()
    reach = F.max("stop").over(Window.partitionBy("text_hash").orderBy("start", "stop"))
    rest = _concat_pieces(element_at("cuts", -1)["stop"], size("pieces"))
    shortened = concat(array_join(transform("cuts", kept_before), ""), rest)
    text = when(isnull("cuts"), col("document.text")).otherwise(shortened)
    return (
        _with_cuts(docs, notices.withColumn("stop", reach), "left")
        .select(col("document").withField("text", text).alias("document"))
        .select("document.*")
    )


def _with_cuts(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Each row as a struct `document`, with the sorted `cuts` in its text and, if any, `pieces`."""
    places = materialize(places).rows
    cut = struct(*(col(name).cast("int").alias(name) for name in ("start", "stop")))
    cuts = places.groupBy("text_hash").agg(sort_array(collect_list(cut)).alias("cuts"))
    rows = docs.select(
        struct("*").alias("document"), xxhash64("text").alias("text_hash")
    )
    pieces = when(
        isnotnull("cuts"), regexp_extract_all("document.text", lit(_PIECE), 0)
    )
    joined = dimension_join(rows, cuts, ["text_hash"], how, elements=places)
    return joined.withColumn("pieces", once(pieces))


def _concat_pieces(start: Column, stop: Column) -> Column:
    return array_join(F.slice("pieces", start + 1, stop - start), "")
