"""Join helpers for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
an aggregated lookup table does not. These helpers detect hot keys first and handle them separately.
Without hot keys each falls back to a plain join, and the strategy never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from buzztape.sources.workspace import stage

HOT_KEY_ROWS_SETTING = "spark.buzztape.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.buzztape.broadcastRows"

# Maximum number of keys that get skew handling. Any other key holds under 1/10,000 of the rows
# and uses a regular join.
MAX_HOT_KEYS = 10_000

HASH_BYTES = 8

# Many-to-many joins multiply rows, so they use this fraction of the hot key threshold.
PAIRING_FRACTION = 1 / 25

# More salt buckets per shuffle partition would only increase replication of the other side.
MAX_SALT_BUCKETS_PER_PARTITION = 4


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, "100000"))


def is_below_skew_threshold(rows: DataFrame, row_count: int | None) -> bool:
    """Return whether `row_count` is known and too low for any key to be hot."""
    return row_count is not None and row_count <= get_hot_key_threshold(
        rows.sparkSession
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, int]:
    """Map each hot key's hash to its row count. Null is treated like any other key."""
    hashes = rows.select(xxhash64(*keys).alias("key"))
    if estimated_bytes(hashes) <= threshold * HASH_BYTES:
        return {}
    hot_keys = hashes.groupBy("key").count().filter(col("count") > threshold)
    return dict(hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table of narrow rows is small enough to broadcast.

    Skips the count when the estimated size in bytes is already within the row limit.
    """
    row_limit = int(rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "1000000"))
    return estimated_bytes(rows) <= row_limit or rows.count() <= row_limit


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table of any size that has at most one row per key.

    Rows with a hot key avoid the shuffle: their matching lookup rows, at most MAX_HOT_KEYS, are
    broadcast. `rows` is read more than once, so it should be a scan or a staged table. Hot key
    detection is skipped if `row_count` is given and too low for any key to be hot.
    """
    hot_keys = (
        {}
        if is_below_skew_threshold(rows, row_count)
        else find_hot_keys(rows, keys, get_hot_key_threshold(rows.sparkSession))
    )
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    is_hot = xxhash64(*keys).isin(list(hot_keys))
    shuffle_joined = rows.filter(~is_hot).join(lookup, list(keys), how)
    # Align key types: equal numbers of different types match in a join but hash differently.
    cast_keys = (
        lookup[key.name].try_cast(key.dataType) for key in rows.select(*keys).schema
    )
    hot_lookup = lookup.filter(xxhash64(*cast_keys).isin(list(hot_keys)))
    broadcast_joined = rows.filter(is_hot).join(broadcast(hot_lookup), list(keys), how)
    return shuffle_joined.unionByName(broadcast_joined)


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    elements: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a dimension table, falling back to `lookup_join` if it is too large.

    For a table with array columns, pass the pre-aggregation rows as `elements` for the size check.
    """
    if fits_broadcast(dimension if elements is None else elements):
        return rows.join(broadcast(dimension), list(keys), how)
    return lookup_join(rows, dimension, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two tables, salting keys that are hot on either or both sides.

    Each side splits its hot keys into salt buckets by its id column and is replicated once per
    bucket of the other side, so every matching pair appears exactly once. The salt is a hash
    rather than a random number, which keeps task retries deterministic.
    """
    rows_per_bucket = math.ceil(
        get_hot_key_threshold(left.sparkSession) * PAIRING_FRACTION
    )
    bucket_counts = [
        _salt_bucket_count(side, keys, rows_per_bucket) for side in (left, right)
    ]
    if all(count is None for count in bucket_counts):
        return left.join(right, list(keys))
    left_buckets, right_buckets = (
        lit(1) if count is None else count for count in bucket_counts
    )
    left = left.withColumn("left_slice", _row_salt(left_id, left_buckets))
    left = left.withColumn("right_slice", _explode_salts(right_buckets))
    right = right.withColumn("right_slice", _row_salt(right_id, right_buckets))
    right = right.withColumn("left_slice", _explode_salts(left_buckets))
    salt_columns = ["left_slice", "right_slice"]
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def prepare_salted_join(
    rows: DataFrame,
    keys: Sequence[str],
    id_column: str,
    how: str = "inner",
    row_keys: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Salt `rows` once and return a function that joins it to any table with one row per key.

    Unlike `lookup_join`, each join reads both sides only once. Pass `row_keys` to detect hot keys
    from a cheaper source of the key columns of `rows`.
    """
    key_source = rows if row_keys is None else row_keys
    num_buckets = _salt_bucket_count(
        key_source, keys, get_hot_key_threshold(rows.sparkSession)
    )
    if num_buckets is None:
        return lambda lookup: rows.join(lookup, list(keys), how)
    salted = rows.withColumn("slice", _row_salt(id_column, num_buckets))

    def join(lookup: DataFrame) -> DataFrame:
        replicated = lookup.withColumn("slice", _explode_salts(num_buckets))
        return salted.join(replicated, [*keys, "slice"], how).drop("slice")

    return join


def deduplicate_wide_rows(rows: DataFrame) -> DataFrame:
    """Return distinct rows, optimised for wide rows with few duplicates. Reads `rows` three times.

    Only rows with a duplicate hash are shuffled, unless there are too many hashes to broadcast.
    """
    hashed = rows.withColumn("row_hash", xxhash64(*rows.columns))
    hash_counts = hashed.groupBy("row_hash").count()
    duplicate_hashes = stage(
        hash_counts.filter(col("count") > 1).select("row_hash")
    ).rows
    if not fits_broadcast(duplicate_hashes):
        return rows.distinct()
    unique_rows = hashed.join(broadcast(duplicate_hashes), "row_hash", "left_anti")
    candidate_duplicates = hashed.join(
        broadcast(duplicate_hashes), "row_hash", "left_semi"
    )
    return unique_rows.unionByName(candidate_duplicates.distinct()).drop("row_hash")


def exclude_words(rows: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Drop rows whose `column` matches a `word` in a manually maintained exclusion list."""
    exclusions = words.select(col("word").alias(column))
    return dimension_join(rows, exclusions, [column], "left_anti").select(*rows.columns)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the file-based size estimate shown by `explain("cost")`, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> Column | None:
    """Return the number of salt buckets per key, or None if no key needs salting.

    Counts are rounded up to powers of two to keep the expression small.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_by_bucket_count: dict[int, list[int]] = {}
    for key_hash, count in find_hot_keys(rows, keys, rows_per_bucket).items():
        num_buckets = 2 ** math.ceil(math.log2(count / rows_per_bucket))
        hashes_by_bucket_count.setdefault(
            min(num_buckets, num_partitions * MAX_SALT_BUCKETS_PER_PARTITION), []
        ).append(key_hash)
    cases = [
        when(xxhash64(*keys).isin(hashes), n)
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def _row_salt(id_column: str, num_buckets: Column) -> Column:
    return pmod(F.hash(id_column), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))
