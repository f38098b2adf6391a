"""Replay a stored table as an ordered stream, regardless of its file order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from buzztape.operators.joins import estimated_bytes
from buzztape.operators.rows import with_quantile_ranges
from buzztape.sources.folders import resolve_hadoop_path, move, list_folder
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC
from buzztape.streaming.runner import BATCH_BYTES_PER_CORE, StreamJob

MIN_STEPS = 3


def replay_in_order(
    job: StreamJob, df: DataFrame, order: Column, key: str
) -> Iterator[DataFrame]:
    """Land a table in ascending ranges of numeric `order`, yielding a stream to run after each.

    The file source sorts by modification time, which says nothing about row order. The table is
    therefore range-partitioned in one pass, and each range lands only after the previous one is
    processed. A resumed job finishes the landed files, then replays rows not yet landed, identified
    by their unique `key`.
    """
    spark = job.spark
    landing_dir = job.path("landing")

    def read_landed(reader) -> DataFrame:
        return (
            reader.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(landing_dir)
        )

    num_landed_steps = len(list_folder(spark, landing_dir))
    remaining_df = df
    if num_landed_steps:
        yield read_landed(spark.readStream)
        remaining_df = df.join(read_landed(spark.read), key, "left_anti")

    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    num_ranges = max(MIN_STEPS, math.ceil(estimated_bytes(df) / batch_bytes))
    staging_dir = job.path(f"pending-{uuid.uuid4().hex}")
    ranged_df = with_quantile_ranges(
        remaining_df.withColumn("order", order.cast("double")), "order", num_ranges
    )
    ranged_df.drop("order").write.partitionBy("range").parquet(
        staging_dir, compression=HIGH_COMPRESSION_CODEC
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(hadoop_path)

    partition_values = (
        name.partition("range=")[2] for name in list_folder(spark, staging_dir)
    )
    for step, range_id in enumerate(
        sorted(map(int, filter(None, partition_values))), num_landed_steps
    ):
        move(spark, f"{staging_dir}/range={range_id}", f"{landing_dir}/{step}")
        yield read_landed(spark.readStream)
    file_system.delete(hadoop_path, True)
