"""Select documents that resemble a target corpus using importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling". Two
bag-of-n-grams models are fitted on hashed unigrams and bigrams, one on the target and one on the
raw corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise
to the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, log

from buzztape.llm.documents import document_key_columns, deterministic_uniform
from buzztape.llm.runtime import (
    map_batches,
    materialize,
    iter_slices,
    with_arrow_columns,
)
from buzztape.llm.words import Words
from buzztape.operators.rows import add_global_row_number

ORDERS = (1, 2)
BUCKETS = 10_000

_COUNTS_SCHEMA = pa.schema({"bucket": pa.int64(), "count": pa.int64()})
_WEIGHTS_SCHEMA = pa.schema({"n_words": pa.int64(), "log_weight": pa.float64()})


def count_ngrams_by_bucket(docs: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits its partial sums only once."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for features, _ in _hash_ngram_features(
                    Words(batch["text"][row_slice]), num_buckets
                ):
                    totals += np.bincount(features, minlength=num_buckets)
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], schema=_COUNTS_SCHEMA
        )

    partial_counts = map_batches(docs.select("text"), count_partition, _COUNTS_SCHEMA)
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["count"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return log(target probability / raw corpus probability) for each bucket.

    The raw model uses add-one smoothing. The target model adds the same total pseudocount,
    distributed according to the raw model, so that a small target does not favour rare buckets and
    an empty target is neutral.
    """
    num_buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts / raw_probs + num_buckets) / (target_counts.sum() + num_buckets)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Sample the fraction `share` of `docs`, favouring rows whose `text` resembles `target`.

    Returns `doc_id`, `n_words`, `log_weight`, `rank` (1 is sampled first), `kept` and `text_hash`
    for each row. The noise is a hash of the id, the text and the seed, so results are reproducible.

    Null texts and texts with no words have a null weight and rank and are never kept. Ids may be
    null. Duplicate rows tie and get consecutive ranks. With an empty target, sampling is uniform.
    Texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(
            count_ngrams_by_bucket(target, num_buckets),
            count_ngrams_by_bucket(docs, num_buckets),
        )
    )

    def compute_log_weights(texts: pa.Array) -> list:
        words = Words(texts)
        log_weights = np.zeros(len(texts))
        for features, doc_indices in _hash_ngram_features(words, num_buckets):
            log_weights += np.bincount(
                doc_indices, broadcast_ratios.value[features], len(texts)
            )
        return [words.counts, pa.array(log_weights, mask=words.counts == 0)]

    weighted = with_arrow_columns(
        docs.select(*document_key_columns(), "text"),
        compute_log_weights,
        ["text"],
        _WEIGHTS_SCHEMA,
    )
    gumbel_noise = -log(-log(deterministic_uniform("doc_id", "text_hash", lit(seed))))
    scored = weighted.drop("text").withColumn(
        "turn", -(col("log_weight") + gumbel_noise)
    )
    staged = materialize(scored, rows=count("*"))
    ranked, _ = add_global_row_number(
        staged.rows.filter(isnotnull("turn")), "turn", "rank"
    )
    all_rows = ranked.unionByName(
        staged.rows.filter(isnull("turn")), allowMissingColumns=True
    )
    is_selected = coalesce(
        col("rank") <= round(share * staged.totals["rows"]), lit(False)
    )
    return all_rows.select(
        "doc_id",
        "n_words",
        "log_weight",
        "rank",
        is_selected.alias("kept"),
        "text_hash",
    )


def _hash_ngram_features(
    words: Words, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for order in ORDERS:
        hashes, doc_indices = words.ngrams(order)
        yield ((hashes >> 32) * num_buckets >> 32).view(np.int64), doc_indices
