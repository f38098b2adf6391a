"""An incrementally loaded Spark table, bucketed and sorted by a string key for batch lookups."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, array, col, explode, left, lit
from pyspark.sql.types import StructType

from buzztape.sources.folders import list_folder, qualify_path
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, stage

# The bucket count, fixed at table creation; defaults to a multiple of the core count.
BUCKETS_SETTING = "spark.buzztape.archiveBuckets"

# One task sorts a bucket's rows, which take about twenty times their Parquet size in memory.
BUCKET_BYTES = 16 * 2**20

# Every 16th load compacts the previous 15, every 256th the previous 15 compacted loads, and so on.
FAN_IN = 16

# Approximate maximum number of key ranges in a lookup filter, one per distinct key prefix.
MAX_RANGES = 64
PREFIX_LENGTHS = (0, 1, 2, 3, 4, 5, 6, 8, 12)


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table written in loads numbered from 0, with snapshot reads as of any load.

    A lookup never shuffles the table, scans a logarithmic number of load partitions, and skips
    Parquet pages outside its key ranges. If ids increase over time, old loads are therefore
    skipped. Loads that were compacted into later ones may be expired by a retention policy.
    """

    spark: SparkSession
    name: str
    columns: list[str]
    key: str
    buckets: int

    def add(self, rows: DataFrame, load_no: int) -> None:
        """Write a load idempotently, overwriting any earlier attempt."""
        rows = rows.select(*self.columns, lit(load_no).cast("long").alias("added_in"))
        loads_to_compact = sorted(
            set(_get_active_loads(load_no)) - set(_get_active_loads(load_no + 1))
        )
        # Stage the rows first: Spark cannot overwrite a partition of a table it is also reading.
        staged = (
            stage(rows.unionByName(self._loads(loads_to_compact)))
            if loads_to_compact
            else None
        )
        bucketed_df = (staged.rows if staged else rows).repartition(
            self.buckets, self.key
        )
        insert_sql = f"INSERT OVERWRITE {self.name} PARTITION (load_no = {load_no}) SELECT * FROM {{rows}}"
        bucketed_df.sparkSession.sql(insert_sql, rows=bucketed_df)
        self.spark.catalog.refreshTable(self.name)
        if staged:
            staged.discard()

    def read(self, num_loads: int, since: int = 0) -> DataFrame:
        """Return the rows added in loads `since` (inclusive) to `num_loads` (exclusive)."""
        snapshot_df = self._loads(
            [load_no for load_no in _get_active_loads(num_loads) if load_no >= since]
        )
        return snapshot_df.filter(col("added_in") >= since).drop("added_in")

    def look_up(self, keys: DataFrame, num_loads: int) -> DataFrame:
        """Return rows matching `keys` in the first `num_loads` loads. Evaluates `keys` 3 times."""
        lookup_keys = keys.select(self.key).dropna()
        candidates = self.read(num_loads).filter(
            _build_key_range_filter(lookup_keys, self.key) if num_loads else lit(False)
        )
        # Match the bucket count; otherwise Spark shuffles whichever side has fewer partitions.
        bucketed_keys = lookup_keys.distinct().repartition(self.buckets, self.key)
        return candidates.join(
            bucketed_keys.hint("shuffle_hash"), self.key, "left_semi"
        )

    def _loads(self, load_numbers: list[int]) -> DataFrame:
        """Read the given loads, registering only their partitions to avoid listing the others."""
        if load_numbers:
            partitions = " ".join(
                f"PARTITION (load_no = {load_no})" for load_no in load_numbers
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        return (
            self.spark.table(self.name)
            .filter(col("load_no").isin(load_numbers))
            .drop("load_no")
        )


@contextmanager
def open_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, load_bytes: int = 0
) -> Iterator[BucketedTable]:
    """Temporarily register the table at `path` in the catalog so Spark can use its bucketing.

    The table is external, so dropping it on exit preserves its files. A new table gets enough
    buckets to sort a load made from `load_bytes` of Parquet files without spilling.
    """
    existing_buckets = [
        name.removeprefix("buckets=") for name in list_folder(spark, path)
    ]
    requested_buckets = spark.conf.get(
        BUCKETS_SETTING, str(_compute_bucket_count(spark, load_bytes))
    )
    name = f"buzztape_{uuid.uuid4().hex}"
    buckets = int(existing_buckets[0] if existing_buckets else requested_buckets)
    spark.sql(
        f"""CREATE TABLE {name} ({schema}, added_in bigint, load_no bigint) USING parquet
            OPTIONS (compression '{HIGH_COMPRESSION_CODEC}')
            PARTITIONED BY (load_no) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS
            LOCATION :path""",
        {"path": qualify_path(spark, f"{path}/buckets={buckets}")},
    )
    try:
        yield BucketedTable(spark, name, StructType.fromDDL(schema).names, key, buckets)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _compute_bucket_count(spark: SparkSession, load_bytes: int) -> int:
    """Return a multiple of the core count, targeting at most BUCKET_BYTES of a load per bucket."""
    cores = spark.sparkContext.defaultParallelism
    buckets_per_core = max(math.ceil(load_bytes / (cores * BUCKET_BYTES)), 1)
    return min(
        cores * buckets_per_core,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def _get_active_loads(count: int) -> Iterator[int]:
    """Yield the load numbers whose partitions cover the first `count` loads without overlap."""
    while count:
        yield count - 1
        span = 1
        while count % (span * FAN_IN) == 0:
            span *= FAN_IN
        count -= span


def _build_key_range_filter(keys: DataFrame, key: str) -> Column:
    """Build a pushdown predicate covering all `keys`, with one min/max range per key prefix."""
    prefix_counts = (
        keys.withColumn("length", explode(array(*map(lit, PREFIX_LENGTHS))))
        .groupBy("length")
        .agg(approx_count_distinct(left(key, "length")))
        .collect()
    )
    # The ranges cover all keys at any prefix length, so approximate counts suffice to choose one.
    prefix_length = max(
        (length for length, count in prefix_counts if count <= MAX_RANGES), default=0
    )
    ranges = (
        keys.groupBy(left(key, lit(prefix_length)))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicates = (col(key).between(low, high) for _, low, high in ranges)
    return reduce(or_, predicates, lit(False))
