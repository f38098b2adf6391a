"""In-place rewrites of day partitions, for changes that must not retain old versions.

Spark overwrites a partition by deleting it and moving the new one in, so a failure in between would
lose rows. The new partitions are therefore written to a journal first, which is cleared afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from buzztape.sources.sinks import (
    append_if_absent,
    create_empty_df,
    read_output,
    replace_partitions,
)


def rewrite_days(
    rows: DataFrame, days: Sequence[date | None], path: str, journal: str
) -> None:
    """Overwrite the partitions for `days` from `rows`, which may be derived from the same table."""
    if not days:
        return
    spark = rows.sparkSession
    day_filter = col("day").isin(*days) | (isnull("day") & lit(None in days))
    rows.filter(day_filter).write.parquet(journal, "overwrite")
    replace_partitions(read_output(spark, journal, rows.schema), path, "day")
    create_empty_df(spark, rows.schema).write.parquet(journal, "overwrite")


def restore_missing_rows(
    spark: SparkSession, path: str, journal: str, schema: StructType, key: str
) -> None:
    """Use the journal to restore rows lost in an interrupted rewrite."""
    journal_df = read_output(spark, journal, schema)
    if not journal_df.isEmpty():
        append_if_absent(journal_df, path, [key], divided_by="day")
        create_empty_df(spark, schema).write.parquet(journal, "overwrite")
