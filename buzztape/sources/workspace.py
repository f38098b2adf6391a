"""Working space in the cluster's shared folder, `spark.checkpoint.dir`.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost
executor, and their real size lets Spark choose the next join well.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from buzztape.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet codec for text-heavy tables. Files are about a third smaller than with Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"

logger = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="buzztape-"))
    return sc.getCheckpointDir()


def job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return a job's output folder: `output_dir` if given, else a new path in the shared folder."""
    folder = output_dir or _new_path(spark, job_name)
    logger.info("%s writes to %s", job_name, folder)
    return folder


@dataclass(frozen=True)
class StagedTable:
    """An intermediate table written by `stage`, with the metrics observed during the write."""

    rows: DataFrame
    totals: dict[str, Any]
    _path: str

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the staged table in another Spark session."""
        return spark.read.schema(self.rows.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the staged files. Call only when the table has no remaining readers."""
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def stage(
    rows: DataFrame, codec: str | None = None, /, **totals: Column
) -> StagedTable:
    """Materialize `rows` and truncate their lineage. The files are deleted on application exit.

    `totals` are aggregates over all rows, observed during the write without an extra Spark job.
    """
    spark = rows.sparkSession
    path = _new_path(spark, "staged")
    observation = Observation()
    if totals:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in totals.items())
        )
    rows.write.parquet(path, compression=codec)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return StagedTable(staged_df, observation.get if totals else {}, path)


def _new_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/buzztape/{prefix}-{uuid.uuid4().hex}"
