"""Exact top-k search by inner product.

Based on Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems".
Candidates are scanned by descending norm, and a query stops once the product of the two norms is
below its k-th best score. Until then, only the leading coordinates in the SVD basis are multiplied.
Cauchy-Schwarz bounds the rest, and only pairs that can still reach the top k are scored exactly.

Candidates are range-partitioned by norm into bands, and queries are hashed into blocks of similar
size. Bands are processed in waves, each a few times larger than all earlier waves combined. Between
waves, each query's score threshold (`floor`) is raised to its current k-th best score, so a wave
returns only a small multiple of k hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buzztape.llm.runtime import (
    list_array,
    map_batches,
    positions_within_groups,
    materialize,
)
from buzztape.operators.rows import top_per_group

BAND_BYTES = 32 << 20
WAVE_GROWTH = 4
STEP_QUERIES = 2048
STEP_VECTORS = 1024
GATHER_BYTES = 16 << 20

# The rotation's dimension is this quantile of the vector dimensions, capped at MAX_ROTATED.
USUAL_SHARE = 0.99
MAX_ROTATED = 2048

# Fraction of the vectors' total squared norm captured by the leading coordinates.
LEADING_ENERGY = 0.85

# Tolerance added to bounds, relative to the product of the two norms. Far exceeds rounding error.
SLACK = 1e-9

_HIT = pa.struct({"vec_id": pa.int64(), "score": pa.float64()})
_FOUND = pa.schema({"row": pa.int64(), "query_id": pa.int64(), "hits": pa.list_(_HIT)})
_GRAM = pa.schema({"cell": pa.int64(), "value": pa.float64()})


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, band_bytes: int = BAND_BYTES
) -> DataFrame:
    """Return the top `k` other rows by inner product for each row matching `is_query`.

    Reads `vec_id` and `embedding`, and returns `query_id`, `rank`, `vec_id` and `score`. Scores are
    doubles, and exact for integers up to 2**53. Ties are broken by ascending id, nulls last.

    Vectors that are null, contain a null or have a non-finite norm are excluded. Shorter vectors
    are zero-padded, and an unusually long one is scored in full without padding the others.
    Duplicate rows and ids are treated as separate rows. Other columns are ignored. The result is
    empty if there are no queries or no candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid = materialize(
        vectors.select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long").alias("vec_id"),
            col("embedding").cast("array<double>").alias("vector"),
            is_query.alias("is_query"),
        )
        .withColumn("norm", sqrt(squared_norm))
        .where(col("norm") < math.inf),
        rows=count("*"),
        queries=count_if("is_query"),
        width=percentile_approx(size("vector"), USUAL_SHARE),
    )
    width = min(valid.totals["width"] or 1, MAX_ROTATED)
    parallelism = spark.sparkContext.defaultParallelism
    num_bands = max(
        parallelism, math.ceil(valid.totals["rows"] * width * 8 / band_bytes)
    )
    queries_per_block = max(STEP_QUERIES, band_bytes // (8 * width + 16 * k))
    num_blocks = max(2, math.ceil(valid.totals["queries"] / queries_per_block))

    by_norm = valid.rows.repartitionByRange(num_bands, desc("norm"), "row")
    banded = materialize(by_norm.withColumn("band", spark_partition_id())).rows
    valid.discard()
    search = spark.sparkContext.broadcast(
        SearchContext(k, *_compute_svd_rotation(banded, width))
    )
    candidates = banded.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    queries = banded.where("is_query").withColumn(
        "block", pmod(F.hash("row"), lit(num_blocks))
    )

    top_k = None
    order = [desc("score"), asc_nulls_last("vec_id")]
    for first, last, max_norm in _plan_waves(banded):
        active = queries.withColumn("floor", lit(-math.inf))
        if top_k:
            thresholds = (
                top_k.rows.where(col("rank") == k)
                .select("row", "score")
                .toDF("row", "floor")
            )
            active = queries.join(thresholds.hint("merge"), "row", "left").fillna(
                -math.inf, "floor"
            )
            active = active.where(col("norm") * (1 + SLACK) * max_norm >= col("floor"))
            if active.isEmpty():
                break
        band_queries = active.withColumn(
            "band", explode(sequence(lit(first), lit(last)))
        )
        results = _meet(
            band_queries, candidates.where(col("band").between(first, last)), search
        )
        hits = results.select("row", "query_id", inline("hits"))
        merged_hits = hits.unionByName(top_k.rows.drop("rank")) if top_k else hits
        previous = top_k
        top_k = materialize(top_per_group(merged_hits, ["row"], order, k, "rank"))
        if previous:
            previous.discard()
    return top_k.rows.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class SearchContext:
    """State broadcast to every task: `k`, the rotation matrix and its `leading` column count."""

    k: int
    rotation: np.ndarray
    leading: int

    def scan(self, queries: pa.Table, band: pa.Table) -> pa.Table:
        """Return each query's top hits in the band that score at least its `floor`."""
        band = band.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        query_matrix, band_matrix = (
            _to_matrix(t["vector"], len(self.rotation)) for t in (queries, band)
        )
        query_rows = queries["row"].to_numpy()
        band_rows = band["row"].to_numpy()
        query_norm_bounds = queries["norm"].to_numpy() * (1 + SLACK)
        band_norms = band["norm"].to_numpy()
        query_tails = _Tails(queries["vector"], len(self.rotation))
        band_tails = _Tails(band["vector"], len(self.rotation))
        thresholds = queries["floor"].to_numpy().copy()
        reduced_queries = self._bounders(query_matrix, query_tails.norms)

        # Running top-k pairs: query index, candidate index (also the tiebreaker) and score.
        top_k = (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))
        for batch in _steps(np.argsort(-band_norms, kind="stable"), self.k + 1):
            active = np.flatnonzero(
                query_norm_bounds * band_norms[batch[0]] >= thresholds
            )
            if not len(active):
                break
            bounds = (
                reduced_queries[active]
                @ self._bounders(band_matrix[batch], band_tails.norms[batch]).T
            )
            query_idx, candidate_idx = np.nonzero(bounds >= thresholds[active, None])
            query_idx = active[query_idx]
            candidate_idx = batch[candidate_idx]
            scores = _products(query_matrix, query_idx, band_matrix, candidate_idx)
            scores += query_tails.products(query_idx, band_tails, candidate_idx)
            is_hit = (scores >= thresholds[query_idx]) & (
                query_rows[query_idx] != band_rows[candidate_idx]
            )
            new_hits = (query_idx[is_hit], candidate_idx[is_hit], scores[is_hit])
            top_k = self._keep_best(
                *map(np.concatenate, zip(top_k, new_hits)), thresholds
            )

        query_idx, candidate_idx, scores = top_k
        ids = band["vec_id"].combine_chunks().take(candidate_idx)
        hits = pa.StructArray.from_arrays([ids, scores], type=_HIT)
        hits_per_query = list_array(
            hits, np.bincount(query_idx, minlength=len(thresholds))
        )
        return pa.table(
            [queries["row"], queries["vec_id"], hits_per_query], schema=_FOUND
        )

    def _bounders(self, vectors: np.ndarray, tail_norms: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the exact scores."""
        rotated = vectors @ self.rotation
        residual = np.hypot(
            np.linalg.norm(rotated[:, self.leading :], axis=1), tail_norms
        )
        margin = np.hypot(np.linalg.norm(vectors, axis=1), tail_norms) * math.sqrt(
            SLACK
        )
        return np.column_stack([rotated[:, : self.leading], residual, margin])

    def _keep_best(
        self,
        who: np.ndarray,
        whom: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top `k` pairs, updating its threshold in place once it has `k`."""
        order = np.lexsort((whom, -scores, who))
        ranks = positions_within_groups(np.bincount(who, minlength=len(thresholds)))
        kth_idx = order[ranks == self.k - 1]
        top_k_idx = order[ranks < self.k]
        thresholds[who[kth_idx]] = scores[kth_idx]
        return who[top_k_idx], whom[top_k_idx], scores[top_k_idx]


class _Tails:
    """Sparse storage for coordinates beyond `width`, with every vector's tail norm in `norms`."""

    def __init__(self, vectors: pa.ChunkedArray, width: int) -> None:
        oversized_idx = np.flatnonzero(pc.list_value_length(vectors).to_numpy() > width)
        self._values = {
            i: vectors[i].values[width:].to_numpy() for i in oversized_idx.tolist()
        }
        self.norms = np.zeros(len(vectors))
        self.norms[oversized_idx] = [
            np.linalg.norm(tail) for tail in self._values.values()
        ]

    def products(self, who: np.ndarray, other: _Tails, whom: np.ndarray) -> np.ndarray:
        """Return the tails' contribution to the score of each (`who`, `whom`) index pair."""
        scores = np.zeros(len(who))
        for pair_idx in np.flatnonzero((self.norms[who] > 0) & (other.norms[whom] > 0)):
            left = self._values[who[pair_idx]]
            right = other._values[whom[pair_idx]]
            scores[pair_idx] = left[: len(right)] @ right[: len(left)]
        return scores


def _plan_waves(banded: DataFrame) -> list[tuple[int, int, float]]:
    """Return (first band, last band, max norm) for each wave. There is always at least one."""
    wave = floor(log(float(WAVE_GROWTH), col("band") + 0.5))
    waves = banded.groupBy(wave.alias("wave")).agg(
        F.min("band"), F.max("band"), F.max("norm")
    )
    return sorted(waves.drop("wave").collect()) or [(0, 0, 0.0)]


def _meet(queries: DataFrame, partners: DataFrame, search: Broadcast) -> DataFrame:
    def scan_block(block: pa.Table, band: pa.Table) -> pa.Table:
        starts = range(0, len(block), STEP_QUERIES)
        results = (
            search.value.scan(block[start : start + STEP_QUERIES], band)
            for start in starts
        )
        return pa.concat_tables([_FOUND.empty_table(), *results])

    # Both sides derive from the same DataFrame, so re-alias to avoid ambiguous column references.
    columns = ("band", "block", "row", "vec_id", "vector", "norm")
    query_df = queries.select(*(col(name).alias(name) for name in (*columns, "floor")))
    candidate_df = partners.select(*columns)
    cogrouped = query_df.groupBy("band", "block").cogroup(
        candidate_df.groupBy("band", "block")
    )
    return cogrouped.applyInArrow(scan_block, from_arrow_schema(_FOUND))


def _compute_svd_rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors by descending singular value, and the leading count."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], width)
            gram += matrix.T @ matrix
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], schema=_GRAM)

    partial_grams = map_batches(vectors.select("vector"), compute_partial_gram, _GRAM)
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = np.nan_to_num(cells["value"].to_numpy())
    _, energies, basis = np.linalg.svd(
        gram.reshape(width, width) / (np.abs(gram).max() or 1)
    )
    num_leading = (
        np.searchsorted(np.cumsum(energies), LEADING_ENERGY * energies.sum()) + 1
    )
    return basis.T, int(num_leading)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy()
    truncated = pc.list_slice(vectors, 0, width) if (lengths > width).any() else vectors
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(truncated).to_numpy()
    return matrix


def _steps(order: np.ndarray, first: int) -> Iterator[np.ndarray]:
    """Yield batches that double in size, so thresholds rise before many pairs are evaluated."""
    start = 0
    while start < len(order):
        batch_size = min(max(start, first), STEP_VECTORS)
        yield order[start : start + batch_size]
        start += batch_size


def _products(
    left: np.ndarray, who: np.ndarray, right: np.ndarray, whom: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(who))
    batch_size = max(1, GATHER_BYTES // (8 * left.shape[1]))
    for start in range(0, len(who), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("ij,ij->i", left[who[batch]], right[whom[batch]])
    return scores
