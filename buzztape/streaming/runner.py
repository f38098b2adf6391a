"""Read a landing directory as a stream, and run streams through a foreachBatch handler."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from buzztape.sources.folders import is_file
from buzztape.sources.notes import CommitLog
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC, is_local, stage

# Keep state in RocksDB rather than on the heap, and evict old keys with the next non-empty batch.
# These are defaults; values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Maximum batch size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20

# Exponential backoff bounds in seconds. The delay doubles with each failure of the same batch.
FIRST_PAUSE, LONGEST_PAUSE = 0.5, 300

BatchHandler = Callable[[DataFrame, int], None]

# Loads a static table for a stream. Called on every batch to pick up new files.
TableReader = Callable[[], DataFrame]

# A stream copies the session config on startup, so streams must start one at a time.
_START_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


def read_landing_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing directory of Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
    return reader.parquet(_to_source_path(spark, path))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes that one batch reads from a backlog."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's output directory, checkpoint location and trigger interval.

    Without an `interval`, such as '5 minutes', it processes the available data and stops. A failed
    batch is retried up to `restarts` times, and each retried failure is recorded under `errors`.
    """

    spark: SparkSession
    output_dir: str
    restart_dir: str
    interval: str | None = None
    restarts: int = 0

    def path(self, table: str) -> str:
        """Return the directory of one of the job's tables."""
        return f"{self.output_dir}/{table}"

    def notes(self, name: str) -> CommitLog:
        """Return the job's commit log with the given name."""
        return CommitLog(self.spark, self.path(name))

    def run(
        self, stream: DataFrame, handle_batch: BatchHandler, mode: str = "append"
    ) -> None:
        """Run the handler on each micro-batch. An unfinished batch is replayed after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        last_batch_id, failures = None, 0

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_batch_id, failures
            if batch_id != last_batch_id:
                last_batch_id, failures = batch_id, 0
            handle_batch(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        while True:
            with _START_LOCK, _state_defaults(self.spark):
                query = writer.option("checkpointLocation", self.restart_dir).start()
            try:
                query.awaitTermination()
                return
            except StreamingQueryException as error:
                if failures >= self.restarts:
                    raise
                logger.error(
                    "Batch %s failed; the stream restarts: %s", last_batch_id, error
                )
                time.sleep(min(FIRST_PAUSE * 2 ** min(failures, 32), LONGEST_PAUSE))
                failures, error_log = failures + 1, self.notes("errors")
                error_log.write(
                    len(error_log), {"batch_id": last_batch_id, "error": str(error)}
                )
            finally:
                query.stop()

    @contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that materializes DataFrames via `detached`, cleaning up on exit."""
        with ExitStack() as stack:
            yield lambda rows: stack.enter_context(self.detached(rows))

    @contextmanager
    def detached(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a batch as a static DataFrame that is discarded on exit.

        It can be read repeatedly without recomputing the stream's stateful operators, and it uses
        adaptive query execution, which Spark disables inside a stateful stream.
        """
        staged = stage(batch_df, HIGH_COMPRESSION_CODEC)
        try:
            yield staged.read_with(self.spark)
        finally:
            staged.discard()


def collect_distinct_days(rows: DataFrame) -> list[date | None]:
    """Collect the distinct `day` values, used to prune partitions of a stored table."""
    return [row.day for row in rows.select("day").distinct().collect()]


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Convert a file path to a glob, since the file source accepts only directories and globs."""
    directory, separator, name = path.rpartition("/")
    return f"{directory}{separator}{{{name}}}" if is_file(spark, path) else path


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and 200 state stores are excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing = {
        name: value
        for name, value in settings.items()
        if not spark.conf.get(name, None)
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
