"""Score documents with a Stupid Backoff word n-gram model.

Based on Brants et al., "Large Language Models in Machine Translation". A word's score is the
relative frequency of the longest observed n-gram ending with it, multiplied by a penalty for each
longer unseen n-gram. Each order has its own hash-partitioned count table. The documents' exploded
n-grams are joined to it, and the log scores are summed per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, try_divide

from buzztape.llm.hashed_counts import (
    BLOCK_BYTES,
    DocumentBlocks,
    build_count_table,
    join_counts,
    count_repeated_keys,
)
from buzztape.llm.words import Words

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_unknown": pa.int64(),
        "log_score": pa.float64(),
    }
)


def score_documents(
    docs_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unknown`, `log_score` and `perplexity` for each document.

    N-gram counts come from all texts in `corpus_df`. If it is omitted, `docs_df` is scored
    leave-one-out, since a document would otherwise match all of its own n-grams. Out-of-vocabulary
    words back off once more, to 1 / (number of words counted). Scores use natural logarithms.

    A text that is null or has no words gets `log_score` 0 and a null `perplexity`. IDs are passed
    through and may be null or duplicated; duplicate rows count as separate documents. Texts are
    never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    doc_blocks = DocumentBlocks.pack(docs_df, block_bytes)
    corpus_blocks = (
        None if corpus_df is None else DocumentBlocks.pack(corpus_df, block_bytes)
    )

    def look_up_counts(n: int) -> DataFrame:
        key_fn = partial(_ngram_keys, order=n)
        if corpus_blocks is None:
            return count_repeated_keys(doc_blocks, key_fn).rows
        count_table = build_count_table(
            corpus_blocks.explode(key_fn, corpus_blocks.buckets)
        )
        return join_counts(
            doc_blocks.explode(key_fn, corpus_blocks.buckets), count_table
        ).rows

    # Process one order at a time, largest first, to minimize shuffle data on disk.
    counts_by_order = [look_up_counts(n) for n in range(order, 0, -1)][::-1]
    total_words = (corpus_blocks or doc_blocks).words
    score_fn = partial(
        _sum_scores, penalty=penalty, leave_out=corpus_df is None, total=total_words
    )
    scores_df = doc_blocks.with_counts(counts_by_order, score_fn, _SCORES_SCHEMA)
    return scores_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    return Words(texts).ngrams(order)[0]


def _sum_scores(
    documents: pa.RecordBatch,
    found: list[np.ndarray],
    penalty: float,
    leave_out: bool,
    total: int,
) -> list:
    words = Words(documents["text"])
    context_counts = np.maximum(total - leave_out * words.counts[words.owners], 1)
    scores = 1 / context_counts
    for order, key_counts in enumerate(found, 1):
        counts = _ngram_counts_per_word(words, order, key_counts, leave_out)
        scores[words.places >= order - 1] *= penalty
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        if order == 1:
            oov_counts = np.bincount(
                words.owners[counts == 0], minlength=len(documents)
            )
        context_counts = np.roll(counts, 1)
    log_scores = np.bincount(words.owners, np.log(scores), len(documents)).astype(
        np.float64
    )
    return [documents["doc_id"], words.counts, oov_counts, log_scores]


def _ngram_counts_per_word(
    words: Words, order: int, key_counts: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if too few words precede it."""
    keys, doc_indices = words.ngrams(order)
    key_indices = np.unique(keys, return_inverse=True)[1]
    counts = key_counts[key_indices]
    if leave_out:
        is_known = counts > 0
        doc_key_pairs = doc_indices[is_known] * len(key_counts) + key_indices[is_known]
        _, pair_indices, pair_counts = np.unique(
            doc_key_pairs, return_inverse=True, return_counts=True
        )
        counts[is_known] -= pair_counts[pair_indices]
    counts_per_word = np.zeros(len(words.places), np.int64)
    counts_per_word[words.places >= order - 1] = counts
    return counts_per_word
