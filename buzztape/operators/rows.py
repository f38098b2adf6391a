"""Skew-resistant helpers for deduplicating, ranking, numbering and repartitioning rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    percentile_approx,
    split,
    struct,
    zeroifnull,
)

# Ranges are hash-partitioned, so several per partition are needed to balance the load. Capping
# their number bounds the size of the query plan.
RANGES_PER_PARTITION = 8
MAX_RANGES = 50_000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the lowest `order` per key, aggregating map-side before the shuffle."""
    return _one_per_key(rows, keys, min_by(_values(rows, keys), order))


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the highest `order` per key. Null struct fields sort lowest."""
    return _one_per_key(rows, keys, max_by(_values(rows, keys), order))


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_column`.

    Spark applies a limit on row_number in every map task (up to k = 1000 by default), so a skewed
    group sends its reducer at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    slab: Column,
    order: Sequence[Column | str],
    /,
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum per key for each of `values`, starting at 0.

    Rows are ordered by the bucket expression `slab`, then by `order`. Each bucket is summed in its
    own window partition and only the bucket totals are combined, so a skewed group is distributed
    over many tasks. Null keys are grouped like any other value. `rows` is read twice.
    """
    bucketed = rows.withColumn(
        "cell", struct(struct(*keys).alias("keys"), slab.alias("slab"))
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy("cell").orderBy(*order).rowsBetween(*preceding_frame)
    )
    key_window = (
        Window.partitionBy("cell.keys")
        .orderBy("cell.slab")
        .rowsBetween(*preceding_frame)
    )
    offsets = struct(*(F.sum(name).over(key_window).alias(name) for name in values))
    bucket_offsets = (
        bucketed.groupBy("cell")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "cell",
            offsets.alias("carried"),
            count("*").over(key_window).alias("slabs_before"),
        )
        .filter(col("slabs_before") > 0)
        .drop("slabs_before")
    )
    prefix_sums = {
        name: zeroifnull(col("carried")[name])
        + zeroifnull(F.sum(value).over(bucket_window))
        for name, value in values.items()
    }
    # Use a sort-merge join, since the window needs the same partitioning and sort order anyway.
    joined = bucketed.join(bucket_offsets.hint("merge"), "cell", "left")
    return joined.withColumns(prefix_sums).drop("cell", "carried")


def add_global_row_number(
    rows: DataFrame, order: str, output_column: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 by a unique, non-null numeric column, and also return the row count.

    A row's number is its position within its range plus the exact size of all preceding ranges.
    """
    bucketed = with_quantile_ranges(rows, order)
    range_sizes = dict(bucketed.groupBy("range").count().collect())
    ordered_sizes = (
        range_sizes.get(index, 0) for index in range(max(range_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    offset = get(_array_literal(offsets, "long"), col("range"))
    row_number = F.row_number().over(Window.partitionBy("range").orderBy(order))
    return (
        bucketed.withColumn(output_column, offset + row_number).drop("range"),
        offsets[-1],
    )


def with_quantile_ranges(
    rows: DataFrame, order: str, num_ranges: int | None = None
) -> DataFrame:
    """Add `range`, which buckets a non-null numeric column into roughly equal-sized quantiles."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(num_ranges or num_partitions * RANGES_PER_PARTITION, MAX_RANGES)
    probabilities = _array_literal(
        [index / num_ranges for index in range(num_ranges)], "double"
    )
    quantiles = percentile_approx(
        col(order).cast("double"), probabilities, 10 * num_ranges
    )
    boundaries = rows.agg(quantiles).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(boundaries)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="range").transform(
        rows
    )
    return bucketed.withColumn("range", col("range").cast("int"))


def repartition_small_scan(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition a scan that has too few splits to parallelise per-row work across the cluster.

    A large scan is returned unchanged, so this never shuffles a big table. A stream is always
    repartitioned, since its micro-batches are often a single file.
    """
    if rows.isStreaming or has_few_splits(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
    return rows


def repartition_evenly(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition rows evenly across cores, for work that costs far more than the shuffle."""
    return rows.repartition(
        2 * rows.sparkSession.sparkContext.defaultParallelism, row_id
    )


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether the cluster can read the whole scan in one wave of tasks."""
    return (
        scan.rdd.getNumPartitions() <= scan.sparkSession.sparkContext.defaultParallelism
    )


def _array_literal(values: list[float], element_type: str) -> Column:
    """Build an array literal without the per-element JVM call that F.lit would make."""
    return split(lit(" ".join(map(repr, values))), " ").cast(f"array<{element_type}>")


def _values(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in keys))


def _one_per_key(rows: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    deduplicated = rows.groupBy(*keys).agg(agg_expr.alias("chosen"))
    return deduplicated.select(*keys, "chosen.*").select(*rows.columns)
