"""Cluster tickers by their put, call, pump and dump mention rates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from buzztape.functions.numbers import sum_or_zero
from buzztape.operators.mentions import ACTION_COUNTS, ACTIONS
from buzztape.operators.rollup import to_typed_rollup
from buzztape.sources.workspace import stage

RATE_COLUMNS = tuple(f"{action}_rate" for action in ACTIONS)

# k-means converges to a local optimum, so run several initializations in parallel.
NUM_INITIALIZATIONS = 6
MAX_ITERATIONS = 200


def compute_action_rates(rollup: DataFrame, min_posts: int = 10) -> DataFrame:
    """Compute action mentions per post for each ticker with at least `min_posts` total posts."""
    total_posts = F.sum("post_count")
    rates = [
        (sum_or_zero(count) / total_posts).alias(rate)
        for count, rate in zip(ACTION_COUNTS, RATE_COLUMNS)
    ]
    valid_rows = to_typed_rollup(rollup).filter(
        isnotnull("ticker") & isnotnull("post_count")
    )
    totals = valid_rows.groupBy("ticker").agg(
        total_posts.alias("posts"), when(total_posts > 0, struct(*rates)).alias("rates")
    )
    return totals.filter(col("posts") >= min_posts).select("ticker", "rates.*")


def cluster(rates: DataFrame, num_clusters: int) -> DataFrame:
    """Add each ticker's `cluster_id` and its Euclidean `distance` from the cluster centroid."""
    tickers = stage(rates).rows
    features = array_to_vector(array(*RATE_COLUMNS)).alias("features")
    points = stage(
        tickers.groupBy(*RATE_COLUMNS).count().select(features, "count"),
        points=F.count("*"),
    )
    if points.totals["points"] < 2:
        return tickers.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    model = _fit_best_model(points.rows, min(num_clusters, points.totals["points"]))
    assignments = model.transform(tickers.select("*", features)).drop("features")
    centroids = assignments.groupBy("cluster_id").agg(
        *(avg(r).alias(f"mean_{r}") for r in RATE_COLUMNS)
    )
    distance = sqrt(
        sum((col(rate) - col(f"mean_{rate}")) ** 2 for rate in RATE_COLUMNS)
    )
    # Safe to broadcast: `centroids` has one row per cluster.
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(*assignments.columns, distance.alias("distance"))


def _fit_best_model(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the model with the most non-empty clusters, breaking ties by lowest training cost."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_clusters,
            # Random initialization always picks distinct centroids, even with barely enough points.
            initMode="k-means||" if seed else "random",
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=1e-12,
            weightCol="count",
            predictionCol="cluster_id",
        ).fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, float(f"{model.summary.trainingCost:.9g}"), model

    with ThreadPoolExecutor(NUM_INITIALIZATIONS) as pool:
        results = pool.map(
            inheritable_thread_target(points.sparkSession)(fit),
            range(NUM_INITIALIZATIONS),
        )
    return min(results, key=lambda result: result[:2])[2]
