"""Vocabulary divergence between the sources of a language, and each source's most distinctive terms.

A term's probability in a source depends only on its count in that source (the `level` column). The
divergence between two sources therefore only needs their contingency table: the number of terms
with each pair of counts. Given a one-hot matrix with one column per (source, count), its Gram
matrix contains all of these tables. Any divergence measure can then be computed from them alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    try_multiply,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buzztape.llm.runtime import (
    concat_utf8_bytes,
    map_batches,
    release_memory,
    materialize,
    iter_slices,
)
from buzztape.operators.joins import dimension_join
from buzztape.operators.rows import top_per_group

GROUP = ["lang", "source"]
PAIR_KEYS = ["lang", "member", "other_member"]

# Probabilities are stored as fixed-point integers with this scale factor.
SCALE = 1_000_000_000

# Each task multiplies about this many terms for two panels of sources, which bounds its memory use.
BLOCK_TERMS = 4096
PANEL_SOURCES = 32

# Rows and left-hand columns per dense matrix product. Sums stay far below 2**24, so float32 is exact.
STRIP_TERMS = 256
STRIP_COLUMNS = 1024

_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "term": pa.string(),
        "level": pa.int64(),
        "documents": pa.int64(),
    }
)
_PRODUCTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "member": pa.int32(),
        "other_member": pa.int32(),
        "level": pa.int64(),
        "other_level": pa.int64(),
        "terms": pa.int64(),
    }
)

DivergenceFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class TermCounts:
    """Per-source term counts over each language's filtered vocabulary.

    `cells` has one row per observed (lang, source, term), with the count in the source as `level`
    and the count in the language as `lang_level`. `groups` has one row per (lang, source), with the
    source index `member`, the number of sources in the language `members`, the source's `total`
    count, the `lang_total`, and the `vocabulary` size.
    """

    cells: DataFrame
    groups: DataFrame


def absolute_gap(p: Column, q: Column) -> Column:
    """Return one term's contribution to the L1 distance."""
    return F.abs(p - q)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Return one term's contribution to the Jensen-Shannon divergence, in bits."""
    mixture = (p + q) / 2
    return (p * log2(p / mixture) + q * log2(q / mixture)) / (2.0 * SCALE)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    divergence_fn: DivergenceFn = absolute_gap,
) -> DataFrame:
    """For each (lang, source), rank the other sources by distance and its overrepresented terms.

    Returns lang, source, `part` ('pair' or 'term'), `item` (the other source or the term), `value`
    and `rank`. Ranks start at 1 in descending value order, with ties broken by item in UTF-8 order.

    A null text, lang or source is treated as empty. A source with no vocabulary terms is still
    compared, using smoothing alone, and all distances are 0 in a language with an empty vocabulary.
    Texts are not truncated and rows are not deduplicated. Other columns are ignored. Empty input
    returns no rows.
    """
    counts = count_terms(docs, min_documents)
    order = [desc("value"), "item"]
    pairs = compute_divergences(
        build_contingency_tables(counts), counts, smoothing, divergence_fn
    ).withColumn("rank", row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))
    terms = top_per_group(
        find_overrepresented_terms(counts, smoothing, divergence_fn),
        GROUP,
        order,
        top_terms,
        "rank",
    )
    pairs, terms = (
        df.select(*GROUP, lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", pairs), ("term", terms))
    )
    return pairs.unionByName(terms)


def count_terms(docs: DataFrame, min_documents: int) -> TermCounts:
    """Count the terms that occur in at least `min_documents` documents of their language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased.
    """
    filled = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in (*GROUP, "text"))
    )
    # After aggregation each term has one row per source, so frequent terms don't skew this window.
    term_window = Window.partitionBy("lang", "term")
    cells = materialize(
        map_batches(filled, _count_batches, _COUNTS_SCHEMA)
        .groupBy(*GROUP, "term")
        .agg(F.sum("level").alias("level"), F.sum("documents").alias("documents"))
        .withColumn("lang_level", F.sum("level").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .where(col("documents") >= min_documents)
        .drop("documents")
    ).rows
    vocab_sizes = cells.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    lang_window = Window.partitionBy("lang")
    groups = (
        filled.select(*GROUP, lit(0).alias("level"))
        .unionByName(cells.select(*GROUP, "level"))
        .groupBy(*GROUP)
        .agg(F.sum("level").alias("total"))
        .join(vocab_sizes, "lang", "left")
        .withColumns(
            {
                "member": row_number().over(lang_window.orderBy("source")) - 1,
                "members": F.count("*").over(lang_window).cast("int"),
                "lang_total": F.sum("total").over(lang_window),
                "vocabulary": zeroifnull("vocabulary"),
            }
        )
    )
    return TermCounts(cells, materialize(groups).rows)


def build_contingency_tables(
    counts: TermCounts,
    block_terms: int = BLOCK_TERMS,
    panel_sources: int = PANEL_SOURCES,
) -> DataFrame:
    """Count `terms` by (`level`, `other_level`) for each lang and pair `member` < `other_member`.

    Terms are hash-partitioned into blocks and sources are split into panels. Each task multiplies
    the indicator matrices of two panels for one block, and Spark sums the partial products. The
    number of terms absent from both sources is derived by subtracting from the vocabulary size.
    """

    def multiply_tile(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        lang, num_members, _, *panels = (part.as_py() for part in key)
        left, right = (
            range(num_members)[panel * panel_sources :][:panel_sources]
            for panel in panels
        )
        products = _level_products(cells, left, right)
        return pa.table(
            [pa.repeat(lang, len(products[0])), *products], schema=_PRODUCTS_SCHEMA
        )

    source_panel, last_panel = (
        floor(n / panel_sources) for n in (col("member"), col("members") - 1)
    )
    block = pmod(xxhash64("term"), ceil(col("vocabulary") / block_terms))
    tile_keys = {
        "block": block,
        "left": least(source_panel, "panel"),
        "right": greatest(source_panel, "panel"),
    }
    observed = materialize(
        dimension_join(counts.cells, counts.groups, GROUP)
        .withColumn("panel", explode(sequence(lit(0), last_panel)))
        .withColumns(tile_keys)
        .select("lang", "members", *tile_keys, "term", "member", "level")
        .groupBy("lang", "members", *tile_keys)
        .applyInArrow(multiply_tile, from_arrow_schema(_PRODUCTS_SCHEMA))
        .groupBy(*PAIR_KEYS, "level", "other_level")
        .agg(F.sum("terms").alias("terms"))
    ).rows
    absent = (
        _expand_member_pairs(counts.groups)
        .select(*PAIR_KEYS, col("vocabulary").alias("terms"))
        .unionByName(observed.select(*PAIR_KEYS, (-col("terms")).alias("terms")))
        .groupBy(*PAIR_KEYS)
        .agg(
            lit(0).alias("level"),
            lit(0).alias("other_level"),
            F.sum("terms").alias("terms"),
        )
    )
    return observed.unionByName(absent)


def compute_divergences(
    tables: DataFrame, counts: TermCounts, smoothing: int, divergence_fn: DivergenceFn
) -> DataFrame:
    """Sum `divergence_fn` over all terms as `value`, per lang, source and other source (`item`)."""
    other_sources = counts.groups.select(
        "lang",
        *(col(name).alias(f"other_{name}") for name in ("member", "source", "total")),
    )
    pairs = materialize(
        _expand_member_pairs(counts.groups).join(
            other_sources, ["lang", "other_member"]
        )
    ).rows
    probabilities = dimension_join(tables, pairs, PAIR_KEYS).withColumns(
        {
            "p": _smoothed_probability("level", "total", smoothing),
            "q": _smoothed_probability("other_level", "other_total", smoothing),
        }
    )

    def sum_divergence(source: str, item: str, p: str, q: str) -> Column:
        value = zeroifnull(F.sum(col("terms") * divergence_fn(col(p), col(q))))
        pair_columns = col(source).alias("source"), col(item).alias("item")
        return struct(*pair_columns, value.alias("value"))

    both_directions = array(
        sum_divergence("source", "other_source", "p", "q"),
        sum_divergence("other_source", "source", "q", "p"),
    )
    divergences = probabilities.groupBy(*GROUP, "other_source").agg(
        both_directions.alias("both_ways")
    )
    return divergences.select("lang", inline("both_ways"))


def find_overrepresented_terms(
    counts: TermCounts, smoothing: int, divergence_fn: DivergenceFn
) -> DataFrame:
    """Return terms (`item`) more probable in a source than in its language, scored as `value`."""
    cells = dimension_join(counts.cells, counts.groups, GROUP).withColumns(
        {
            "p": _smoothed_probability("level", "total", smoothing),
            "q": _smoothed_probability("lang_level", "lang_total", smoothing),
        }
    )
    p, q = col("p"), col("q")
    return cells.where(p > q).select(
        *GROUP, cells.term.alias("item"), divergence_fn(p, q).alias("value")
    )


def _expand_member_pairs(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per higher-indexed `other_member` in the same language."""
    first = col("member") + 1
    last = col("members") - 1
    other_members = explode(sequence(first, last))
    return groups.where(first <= last).withColumn("other_member", other_members)


def _smoothed_probability(count: str, total: str, smoothing: int) -> Column:
    """Return floor(smoothed probability * SCALE) + 1, or null if the vocabulary is empty.

    Falls back to decimal arithmetic when the product would overflow 64 bits.
    """
    numerator = col(count) + smoothing
    denominator = col(total) + col("vocabulary") * smoothing
    products = (
        try_multiply(numerator, lit(SCALE)),
        numerator.cast("decimal(20,0)") * SCALE,
    )
    return when(
        denominator > 0,
        1 + coalesce(*(call_function("div", x, denominator) for x in products)),
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield _count_slice(batch[row_slice])
    release_memory()


def _count_slice(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term frequency and document frequency per (lang, source, term) for a batch slice."""
    docs = docs.sort_by([(name, "ascending") for name in GROUP])
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP
    )
    terms, doc_indices = _extract_terms(docs["text"])
    term_ids = terms.indices.to_numpy().astype(np.int64)
    term_doc_keys, term_freqs = np.unique(
        term_ids * len(docs) + doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(term_doc_keys, len(docs))
    group_keys = np.stack([term_ids, langs[doc_indices], sources[doc_indices]])
    group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
    columns = [
        *(docs[name].take(doc_indices[group_starts]) for name in GROUP),
        terms.dictionary.take(term_ids[group_starts]),
        np.add.reduceat(term_freqs, group_starts),
        np.diff(group_starts, append=len(term_ids)),
    ]
    return pa.record_batch(columns, schema=_COUNTS_SCHEMA)


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts into a flat array of terms, plus the index of the text each term came from."""
    data, lengths = concat_utf8_bytes(pc.ascii_lower(texts))
    text_ends = np.cumsum(lengths)
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_term_byte = np.concatenate([[False], is_term_byte])
    follows_term_byte[text_ends] = False
    is_term_start = is_term_byte & ~follows_term_byte[:-1]
    offsets = np.flatnonzero(np.append(is_term_start[is_term_byte], True)).astype(
        np.int32
    )
    terms = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[is_term_byte])
    )
    return terms.dictionary_encode(), np.searchsorted(
        text_ends, np.flatnonzero(is_term_start), "right"
    )


def _level_products(
    cells: pa.Table, left_panel: range, right_panel: range
) -> list[np.ndarray]:
    """Return the nonzero entries of a block's product: both members, both levels, number of terms."""
    left_columns, left_members, left_levels = _indicator_columns(cells, left_panel)
    right_columns, right_members, right_levels = _indicator_columns(cells, right_panel)
    # Terms of similar frequency share indicator columns, so sorting keeps each strip's matrices narrow.
    frequency_order = np.argsort(left_levels[left_columns].sum(axis=1))
    pair_keys, counts = [], []
    for row_start in range(0, len(frequency_order), STRIP_TERMS):
        strip = frequency_order[row_start : row_start + STRIP_TERMS]
        left_used, left_matrix = _one_hot(left_columns[strip])
        right_used, right_matrix = _one_hot(right_columns[strip])
        for col_start in range(0, len(left_used), STRIP_COLUMNS):
            product = (
                left_matrix[:, col_start : col_start + STRIP_COLUMNS].T @ right_matrix
            )
            rows, columns = np.nonzero(product)
            left_idx = left_used[col_start + rows]
            right_idx = right_used[columns]
            is_ordered_pair = left_members[left_idx] < right_members[right_idx]
            mask = is_ordered_pair & (
                left_levels[left_idx] + right_levels[right_idx] > 0
            )
            pair_keys.append((left_idx * len(right_levels) + right_idx)[mask])
            counts.append(product[rows, columns][mask])
    unique_keys, inverse = np.unique(np.concatenate(pair_keys), return_inverse=True)
    num_terms = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    left_idx, right_idx = np.divmod(unique_keys, len(right_levels))
    return [
        left_members[left_idx],
        right_members[right_idx],
        left_levels[left_idx],
        right_levels[right_idx],
        num_terms,
    ]


def _indicator_columns(
    cells: pa.Table, panel: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the one-hot column index per (term, panel member), and each column's member and level."""
    terms = cells["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    member_offsets = cells["member"].to_numpy() - panel.start
    in_panel = (member_offsets >= 0) & (member_offsets < len(panel))
    levels = np.zeros((len(terms.dictionary), len(panel)), np.int64)
    levels[term_ids[in_panel], member_offsets[in_panel]] = cells["level"].to_numpy()[
        in_panel
    ]
    column_keys, columns = np.unique(
        levels * len(panel) + np.arange(len(panel)), return_inverse=True
    )
    column_levels, column_offsets = np.divmod(column_keys, len(panel))
    return (
        columns.reshape(levels.shape),
        (panel.start + column_offsets).astype(np.int32),
        column_levels,
    )


def _one_hot(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct column indices and a one-hot matrix restricted to those columns."""
    used_columns, inverse = np.unique(columns, return_inverse=True)
    matrix = np.zeros((len(columns), len(used_columns)), np.float32)
    np.put_along_axis(matrix, inverse.reshape(columns.shape), 1, axis=1)
    return used_columns, matrix
