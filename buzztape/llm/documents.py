"""Document column expressions, and helpers that join operator results back to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from buzztape.operators.rows import top_per_group

# ASCII whitespace, for use inside a regex character class. These characters delimit words.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "long"
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a pseudorandom value strictly between 0 and 1, stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def document_key_columns() -> list[Column]:
    """Return `doc_id` and `text_hash`, which identify documents even with duplicate or null ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_documents(
    results: DataFrame, docs: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each result to its full document row, added as the struct column `document`.

    The join key is `document_key_columns` plus `extra_keys`. Documents are deduplicated on that
    key, keeping an arbitrary row.
    """
    keyed_docs = docs.select(
        struct(*document_key_columns(), *extra_keys).alias("key"),
        struct("*").alias("document"),
    )
    unique_docs = top_per_group(keyed_docs, ["key"], ["key"], 1, "copy").drop("copy")
    keyed_results = results.withColumn(
        "key", struct("doc_id", "text_hash", *extra_keys)
    )
    return keyed_results.join(unique_docs, "key").drop("key")


def filter_kept_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all their columns, that are flagged `kept` in `results`."""
    kept_keys = results.filter("kept").select("doc_id", "text_hash")
    return join_documents(kept_keys, docs).select("document.*")
