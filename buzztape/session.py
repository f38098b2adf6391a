"""SparkSession factory with default settings tuned for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches repeat the same stages, so reuse the cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "buzztape", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Master, memory and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
