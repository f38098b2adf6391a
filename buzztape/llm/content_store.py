"""A bucketed Spark table for looking up row content without shuffling the content.

Rows are bucketed by the task that wrote them, so content stays in its input partition. A fetch
shuffles only the requested addresses to those buckets, regardless of how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from buzztape.llm.runtime import unique_column_name, setting, materialize
from buzztape.sources.folders import resolve_hadoop_path, qualify_path
from buzztape.sources.workspace import StagedTable, job_folder

ADDRESS_COLUMNS = ["load", "block", "row"]

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

# When enabled, Spark ignores bucketing if the join keys include more than the bucket columns.
CO_PARTITION_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class ContentStore:
    """A table with a `content` column, keyed by ADDRESS_COLUMNS and partitioned by load."""

    spark: SparkSession
    name: str
    buckets: int

    def add(self, df: DataFrame) -> DataFrame:
        """Write a new load partition and return its rows with addresses instead of `content`."""
        load_id = unique_column_name("load")
        block_id = xxhash64(lit(load_id), spark_partition_id())
        self.spark.sql(
            f"INSERT INTO {self.name} PARTITION (load = '{load_id}') BY NAME SELECT * FROM {{rows}}",
            rows=df.withColumns(
                {"block": block_id, "row": monotonically_increasing_id()}
            ),
        )
        return self._loads([load_id]).drop("content")

    def fetch(self, addresses_df: DataFrame) -> StagedTable:
        """Join each row of `addresses_df` to its stored content. The input is evaluated twice."""
        with setting(self.spark, CO_PARTITION_KEYS_SETTING, "false"):
            return materialize(self._joined(addresses_df))

    def _joined(self, addresses_df: DataFrame) -> DataFrame:
        load_ids = [
            row.load for row in addresses_df.select("load").distinct().collect()
        ]
        repartitioned_df = addresses_df.repartition(self.buckets, "block").hint(
            "shuffle_hash"
        )
        return (
            self._loads(load_ids)
            .select(*ADDRESS_COLUMNS, "content")
            .join(repartitioned_df, ADDRESS_COLUMNS)
        )

    def _loads(self, load_ids: list[str]) -> DataFrame:
        """Register and read only the given load partitions, to avoid listing the others."""
        if load_ids:
            partitions = " ".join(
                f"PARTITION (load = '{load_id}')" for load_id in load_ids
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(self.name).filter(col("load").isin(load_ids))


@contextmanager
def open_store(
    spark: SparkSession, path: str, schema: str, buckets: int
) -> Iterator[ContentStore]:
    """Open the store at `path`, registering it as an external table until the context exits."""
    table_name = unique_column_name("buzztape")
    buckets = min(buckets, MAX_BUCKETS)
    spark.sql(
        f"""CREATE TABLE {table_name} ({schema}, block bigint, row bigint, load string) USING parquet
            PARTITIONED BY (load) CLUSTERED BY (block) INTO {buckets} BUCKETS LOCATION :path""",
        {"path": qualify_path(spark, path)},
    )
    try:
        yield ContentStore(spark, table_name, buckets)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_store(
    spark: SparkSession, schema: str, buckets: int
) -> Iterator[ContentStore]:
    """Create a temporary store in the shared directory and delete it when the context exits."""
    temp_dir = job_folder(spark, "contents")
    try:
        with open_store(spark, temp_dir, schema, buckets) as store:
            yield store
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)
