"""Detect license names and notices by diagonal voting, using only Spark SQL functions.

Every word n-gram of a document is hashed and joined to an index of template n-grams. Each match
votes for its *diagonal*: the document position minus the template position. An exact copy puts all
its votes on one diagonal, and insertions or deletions shift later votes to a neighbouring one. The
diagonals around each peak are therefore merged into a span, verified by word-level edit distance.

Votes include the few words needed for verification, which avoids shuffling full texts. A span is
re-read from the source text only if it has a long gap with no matching n-gram.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    flatten,
    floor,
    from_json,
    get,
    inline,
    isnotnull,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from buzztape.functions.evaluation import once
from buzztape.llm.license_templates import BASE, NOTICE, TEMPLATES, Template
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import dimension_join, lookup_join

# Matches a word in lowercased text: digits, a-z and any non-ASCII character.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SPAN_COLUMNS = ("label", "kind", "start", "stop", "edits", "similarity", "wording")

# Number of lookahead words stored with the last vote of a run. Words beyond these are re-read.
REACH = 12
GAP_PLACEHOLDER = "?"

# The templates are broadcast, so their size is limited.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 1_000_000

# Each distinct template word is encoded as one character, starting from this code point.
_FIRST_LETTER = 0x100


@dataclass(frozen=True)
class LicenseScan:
    """The scanned `documents` and the verified `spans` found in them.

    Both have `doc_id` and a surrogate key `row` that distinguishes rows with duplicate ids.
    Documents also have `n_words`. Spans have the template's `label` and `kind`, zero-based word
    offsets `start` and `stop`, the edit distance `edits`, `similarity` (1 - edits / template
    length) and the matched `wording`. `license_passages` joins on `text_hash` to locate a span in
    the source text.
    """

    documents: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return one row per document, with its labels as a sorted, comma-separated string.

        `n_base`, `first_word`, `last_word` and `base_labels` describe the base name matches.
        `score` is the highest similarity of any span, or 0 if there are none.
        """
        is_base = col("kind") == BASE

        def concat_distinct_labels(label: Column) -> Column:
            return array_join(sort_array(collect_set(label)), ",")

        return (
            self.documents.unionByName(self.spans, allowMissingColumns=True)
            .groupBy("row", "doc_id")
            .agg(
                F.max("n_words").alias("n_words"),
                count_if(is_base).alias("n_base"),
                F.min(when(is_base, col("start"))).alias("first_word"),
                F.max(when(is_base, col("start"))).alias("last_word"),
                concat_distinct_labels(when(is_base, col("label"))).alias(
                    "base_labels"
                ),
                concat_distinct_labels(col("label")).alias("labels"),
                zeroifnull(F.max("similarity")).alias("score"),
            )
            .drop("row")
        )


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    percent: int = 80,
) -> LicenseScan:
    """Find every license name, and every notice at least `percent`% similar to its template.

    Names may overlap each other and notices. When several notices cover the same passage, only
    the best match is kept, with ties broken by order in `templates`.

    Null or empty texts have no words and no spans. Texts are not truncated. Each row is a separate
    document, even if its `doc_id` is null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    template_table, widths, max_length = _build_template_table(
        docs.sparkSession, templates, ngram_size, percent
    )
    votes = materialize(_compute_ngram_votes(docs, template_table, widths)).rows
    documents = votes.filter("is_first").select("row", "doc_id", "n_words").distinct()
    candidates = _merge_diagonals(votes.filter(isnotnull("template")))
    verified_spans = _filter_by_edit_distance(
        _fill_span_gaps(_with_span_words(candidates), docs), template_table, max_length
    )
    return LicenseScan(documents, _resolve_overlapping_notices(verified_spans))


def words(text: Column) -> Column:
    """Tokenize text into words, lowercasing A-Z. Null text returns an empty array."""
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int, percent: int
) -> tuple[DataFrame, list[int], int]:
    """Return the template table, the n-gram widths and the maximum template length in words.

    The table includes each template's `words`, n-gram `width` and `max_edits`.
    """
    template_array = from_json(
        lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<label string, kind string, text string>>",
    )
    length = size("words")
    max_edits = when(
        col("kind") == NOTICE, floor(length * (100 - percent) / 100)
    ).otherwise(0)
    table = materialize(
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "given"))
        .select(
            "template",
            "given.label",
            "given.kind",
            words(col("given.text")).alias("words"),
        )
        .withColumns({"width": least(length, lit(ngram_size)), "max_edits": max_edits}),
        shortest=F.min(length),
        longest=F.max(length),
        total=F.sum(length),
    )
    min_length, max_length, total_words = (
        table.totals[name] for name in ("shortest", "longest", "total")
    )
    if (
        not min_length
        or max_length > MAX_TEMPLATE_WORDS
        or total_words > MAX_TOTAL_WORDS
    ):
        raise ValueError(
            f"Give templates of 1 to {MAX_TEMPLATE_WORDS} words, and {MAX_TOTAL_WORDS} in all."
        )
    return (
        table.rows,
        list(range(min(min_length, ngram_size), ngram_size + 1)),
        max_length,
    )


def _with_ngrams(texts: DataFrame, widths: list[int], position_col: str) -> DataFrame:
    """Explode to one row per word and width, with n-gram hash `gram`. Keep texts with no words."""

    def hash_ngram(width: int) -> Column:
        ngram_words = (get("words", col(position_col) + i) for i in range(width))
        return xxhash64(lit(width), *ngram_words)

    exploded_words = texts.select(
        "*", posexplode_outer("words").alias(position_col, "word")
    )
    return exploded_words.select(
        "*", posexplode(array(*map(hash_ngram, widths))).alias("width_no", "gram")
    )


def _compute_ngram_votes(
    docs: DataFrame, templates: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one vote per n-gram match, keeping an `is_first` row even for unmatched documents."""
    width = col("width")
    max_edits = col("max_edits")
    ngram_index = (
        _with_ngrams(templates, widths, "offset")
        .filter(col("width_no") == width - widths[0])
        .filter(col("offset") + width <= size("words"))
        .select(
            "gram",
            "template",
            "offset",
            "width",
            "max_edits",
            # Each edit invalidates at most `width` n-grams.
            (size("words") - width + 1 - width * max_edits).alias("min_votes"),
            get("words", col("offset") + width).alias("next_word"),
        )
    )
    tokenized_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _text_hash(),
        words(col("text")).alias("words"),
    )
    position = col("position")
    next_word_matches = get("words", position + width) == col("next_word")
    vote_words = F.slice(
        "words", position + 1, when(next_word_matches, 1).otherwise(width + REACH)
    )
    return (
        _with_ngrams(tokenized_docs, widths, "position")
        .join(broadcast(ngram_index), "gram", "left")
        .withColumn("is_first", (zeroifnull(position) == 0) & (col("width_no") == 0))
        .filter(isnotnull("template") | col("is_first"))
        .withColumns({"n_words": size("words").cast("long"), "seen": vote_words})
        .drop("gram", "words", "word", "width_no", "next_word")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge each peak diagonal and its neighbours into a candidate span if they reach `min_votes`.

    Neighbours are diagonals within `max_edits`. The span runs from the vote with the lowest
    template offset to the one with the highest, so spurious votes near a match do not widen it.
    """
    position = col("position")
    offset = col("offset")
    width = col("width")
    vote_count = count("*")
    diagonals = (
        votes.withColumn("diagonal", position - offset)
        .groupBy(
            "row",
            "doc_id",
            "text_hash",
            "template",
            "max_edits",
            "min_votes",
            "diagonal",
        )
        .agg(
            vote_count.alias("votes"),
            struct(F.min(offset), -vote_count, F.min(position).alias("at")).alias(
                "head"
            ),
            struct(
                F.max(offset), vote_count, F.max(position + width).alias("at")
            ).alias("tail"),
            collect_list(struct(position, "seen")).alias("pieces"),
        )
    )
    # Rescale so that diagonals within max_edits of each other are less than 1 apart.
    scaled_diagonal = col("diagonal") / (col("max_edits") + 0.5)
    neighbour_window = (
        Window.partitionBy("row", "template").orderBy("scaled").rangeBetween(-1, 1)
    )
    ranking_key = struct("votes", (-col("diagonal")).alias("earliness"))
    return (
        diagonals.withColumns({"scaled": scaled_diagonal, "strength": ranking_key})
        .withColumns(
            {
                "is_peak": col("strength") == F.max("strength").over(neighbour_window),
                "votes": F.sum("votes").over(neighbour_window),
                "start": F.min("head").over(neighbour_window)["at"],
                "stop": F.max("tail").over(neighbour_window)["at"],
                "pieces": collect_list("pieces").over(neighbour_window),
            }
        )
        .filter(col("is_peak") & (col("votes") >= col("min_votes")))
        .filter(col("start") < col("stop"))
        .select("row", "doc_id", "text_hash", "template", "start", "stop", "pieces")
    )


def _with_span_words(candidates: DataFrame) -> DataFrame:
    """Rebuild each span's words from its votes as `found`, padding gaps with `GAP_PLACEHOLDER`."""

    def pad_or_truncate(piece: Column, index: Column) -> Column:
        distance_to_next = get("pieces", index + 1)["position"] - piece["position"]
        padded = concat(
            piece["seen"], array_repeat(lit(GAP_PLACEHOLDER), distance_to_next)
        )
        return coalesce(F.slice(padded, 1, distance_to_next), piece["seen"])

    start, stop = col("start"), col("stop")
    start_offset = start - col("pieces")[0]["position"]
    span_words = F.slice(
        flatten(transform("pieces", pad_or_truncate)), start_offset + 1, stop - start
    )
    with_sorted_pieces = candidates.withColumn(
        "pieces", once(sort_array(flatten("pieces")))
    )
    return with_sorted_pieces.withColumn("found", span_words).drop("pieces")


def _fill_span_gaps(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Re-read spans with gaps from the source text, sharing one result across duplicate texts."""
    has_gap = array_contains("found", GAP_PLACEHOLDER)
    span_keys = ["text_hash", "start", "stop"]
    spans = materialize(candidates, with_gaps=count_if(has_gap))
    if not spans.totals["with_gaps"]:
        return spans.rows
    incomplete_spans = spans.rows.filter(has_gap).drop("found")
    distinct_spans = materialize(incomplete_spans.select(*span_keys).distinct()).rows
    span_bounds = collect_list(struct("start", "stop"))
    spans_by_text = distinct_spans.groupBy("text_hash").agg(span_bounds.alias("cuts"))
    span_words = F.slice("words", col("start") + 1, col("stop") - col("start"))
    span_words_lookup = materialize(
        dimension_join(
            docs.select(_text_hash(), "text"),
            spans_by_text,
            ["text_hash"],
            elements=distinct_spans,
        )
        .select("text_hash", "cuts", once(words(col("text"))).alias("words"))
        .select("text_hash", "words", inline("cuts"))
        .select(*span_keys, span_words.alias("found"))
        .dropDuplicates(span_keys)
    ).rows
    return spans.rows.filter(~has_gap).unionByName(
        lookup_join(incomplete_spans, span_words_lookup, span_keys, "inner")
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _filter_by_edit_distance(
    candidates: DataFrame, templates: DataFrame, max_length: int
) -> DataFrame:
    """Keep the spans whose word-level edit distance to their template is at most `max_edits`."""
    alphabet = split(
        lit("".join(chr(_FIRST_LETTER + n) for n in range(max_length + 1))), ""
    )

    def encode_as_string(words_col: str) -> Column:
        def encode_word(word: Column) -> Column:
            return get(alphabet, array_position("words", word).cast("int"))

        return array_join(transform(words_col, encode_word), "")

    start, stop = col("start"), col("stop")
    distance = levenshtein(encode_as_string("found"), encode_as_string("words"))
    return (
        candidates.join(broadcast(templates), "template")
        .withColumn(
            "edits", once(when(col("found") == col("words"), 0).otherwise(distance))
        )
        .filter(col("edits") <= col("max_edits"))
        .withColumns(
            {
                "start": start.cast("long"),
                "stop": stop.cast("long"),
                "similarity": 1 - col("edits") / size("words"),
                "wording": array_join("found", " "),
                "fit": size("words") - 2 * col("edits"),
            }
        )
    )


def _resolve_overlapping_notices(spans: DataFrame) -> DataFrame:
    """Keep only the best-matching notice per passage, e.g. drop the GPL match on an LGPL notice.

    A notice starts a new passage unless an earlier one extends past its midpoint.
    """
    span_window = Window.partitionBy("row", "kind").orderBy("start", "template", "stop")
    previous_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_window = Window.partitionBy("row", "kind", "passage")
    return (
        spans.withColumn(
            "is_new", 2 * zeroifnull(previous_max_stop) <= col("start") + col("stop")
        )
        .withColumn("passage", count_if("is_new").over(span_window))
        .withColumn(
            "rank",
            row_number().over(passage_window.orderBy(desc("fit"), "template", "start")),
        )
        .filter((col("kind") != NOTICE) | (col("rank") == 1))
        .select("row", "doc_id", "text_hash", *SPAN_COLUMNS)
    )
