"""Make this library importable in the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from buzztape.sources.folders import resolve_hadoop_path, qualify_path, write_bytes
from buzztape.sources.workspace import job_folder

ARCHIVE_NAME = "buzztape.zip"

_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and ship the library once per application, unless it was loaded from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        path = qualify_path(spark, f"{job_folder(spark, 'code')}/{ARCHIVE_NAME}")
        write_bytes(spark, path, buffer.getvalue())
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path.getParent())
        sc.addPyFile(path)
