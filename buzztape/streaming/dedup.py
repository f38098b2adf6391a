"""Exact deduplication for streams with hot keys and arbitrarily late duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, unix_date

from buzztape.functions.times import EPOCH
from buzztape.sources.sinks import append_batch, read_days, run_concurrently
from buzztape.streaming.runner import StreamJob, collect_distinct_days

# Keys are evicted from streaming state once their day is this far behind the latest day seen.
WATERMARK_DELAY = timedelta(days=3)


def run_deduplicated(
    job: StreamJob,
    stream: DataFrame,
    key_cols: Sequence[str],
    batch_handler: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Call `batch_handler` with each batch's new keys, all its rows and its ID, using bounded state.

    `key_cols` must include a non-null `day`. A watermark evicts keys from streaming state, and every
    key is also appended to the `seen` table. Spark would drop rows behind the watermark, so those are
    deduplicated against their day partitions of `seen` instead, and no late data is lost. A day far
    in the future sends all subsequent rows through this fallback, which is slower but still exact.
    """
    event_time = timestamp_seconds(unix_date("day") * timedelta(days=1).total_seconds())
    deduplicated_keys = (
        _deduplicate_arrow_batches(stream.select(*key_cols))
        .withColumn("clock", event_time)
        .withWatermark("clock", f"{WATERMARK_DELAY.days} days")
        .dropDuplicates()
        .select(*key_cols, lit(True).alias("unseen"))
    )
    watermark_log = job.notes("expired_days")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Mirror Spark's watermark: start at the epoch and trail the latest day of earlier batches.
        watermark = EPOCH.date() + timedelta(watermark_log.read(batch_id - 1, 0))
        with job.scratch() as materialize:
            batch_df = materialize(batch_df)
            rows = batch_df.filter(isnull("unseen")).drop("unseen")
            days = collect_distinct_days(batch_df)
            new_keys = batch_df.filter(col("unseen") & (col("day") > watermark)).select(
                *key_cols
            )
            if expired_days := [day for day in days if day <= watermark]:
                schema = new_keys.schema.toDDL()
                seen_keys = read_days(
                    job.spark, job.path("seen"), schema, expired_days, batch_id
                )
                late_keys = (
                    rows.filter(col("day") <= watermark).select(*key_cols).distinct()
                )
                new_keys = materialize(new_keys.union(late_keys.subtract(seen_keys)))
            run_concurrently(
                job.spark,
                lambda: append_batch(
                    new_keys, job.path("seen"), batch_id, divided_by="day"
                ),
                lambda: batch_handler(new_keys, rows, batch_id),
            )
        if batch_id not in watermark_log:
            watermark_log.write(
                batch_id,
                (
                    max([watermark + WATERMARK_DELAY, *days])
                    - WATERMARK_DELAY
                    - EPOCH.date()
                ).days,
            )

    job.run(
        deduplicated_keys.unionByName(stream, allowMissingColumns=True), process_batch
    )


def _deduplicate_arrow_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming dropDuplicates shuffles every row, so all duplicates of a hot key would go to one
    task. This substitutes for the partial aggregation that Spark applies to a static table.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
