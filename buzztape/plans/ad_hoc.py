"""Run ad hoc SQL queries against the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buzztape.sources.folders import exists
from buzztape.sources.schemas import SCHEMAS
from buzztape.sources.tables import read_table, table_path


def sql(
    spark: SparkSession, data_dir: str, statement: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run a Spark SQL statement with the input tables registered as temporary views.

    Each NAME=VALUE entry in `bind` binds the named parameter :NAME. Values are never interpolated
    into the SQL string.
    """
    for name in SCHEMAS:
        if exists(spark, table_path(spark, data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement, dict(entry.split("=", 1) for entry in bind))
