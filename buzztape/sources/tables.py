"""Readers for the input tables, each a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from buzztape.sources.folders import is_file
from buzztape.sources.schemas import SCHEMAS, TYPED_ROLLUP_SCHEMA

# Set `<prefix><table name>` to override a table's path, e.g. to read a job's output.
TABLE_SETTING_PREFIX = "spark.buzztape.table."


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, applying any configured override."""
    return spark.conf.get(
        TABLE_SETTING_PREFIX + name, f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read an input table with its declared columns only, from `path` if one is given."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = spark.read.schema(schema).parquet(path or table_path(spark, data_dir, name))
    return df.select(*schema.names)


def read_rollup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the daily rollup from the external feed (string columns) or a job's typed output."""
    path = path or table_path(spark, data_dir, "mention_rollup")
    if is_file(spark, path) or "stock_match_date" in _read_column_names(spark, path):
        return read_table(spark, data_dir, "mention_rollup", path)
    return spark.read.schema(TYPED_ROLLUP_SCHEMA).parquet(path)


def read_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Read a curated word list ('skip_funds', 'skip_wide', 'non_noun') as a `word` column."""
    word_lists_df = read_table(spark, data_dir, "word_lists")
    return word_lists_df.filter(col("list_name") == list_name).select("word")


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a Parquet folder, or an empty list if it has no files."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
