"""Standard distances between source vocabularies, computed from shared contingency tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log2, sqrt

from buzztape.llm import divergence
from buzztape.llm.divergence import SCALE, DivergenceFn
from buzztape.llm.runtime import materialize

# Per-term contribution to each measure. Jensen-Shannon and Kullback-Leibler are in bits.
MEASURES: dict[str, DivergenceFn] = {
    "total_variation": lambda p, q: F.abs(p - q) / (2.0 * SCALE),
    "squared_hellinger": lambda p, q: F.pow(sqrt(p) - sqrt(q), 2) / (2.0 * SCALE),
    "jensen_shannon": divergence.jensen_shannon,
    "kullback_leibler": lambda p, q: p * log2(p / q) / SCALE,
}


def compute_source_distances(
    docs_df: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    measures: Mapping[str, DivergenceFn] = MEASURES,
) -> DataFrame:
    """Compute the distance `value` from `source` to `other_source` per `lang` and `measure`.

    Term counts and contingency tables are computed once and reused for all measures. Nulls,
    duplicate rows, languages with no retained terms and empty input are handled as in
    `divergence.audit_sources`.
    """
    term_counts = divergence.count_terms(docs_df, min_documents)
    contingency_df = materialize(divergence.build_contingency_tables(term_counts)).rows
    distance_dfs = (
        divergence.compute_divergences(
            contingency_df, term_counts, smoothing, divergence_fn
        )
        .select("lang", "source", "item", lit(name).alias("measure"), "value")
        .withColumnRenamed("item", "other_source")
        for name, divergence_fn in measures.items()
    )
    return reduce(DataFrame.unionByName, distance_dfs)
