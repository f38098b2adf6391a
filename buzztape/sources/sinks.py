"""Idempotent writes: rerunning a job or batch never duplicates its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, struct
from pyspark.sql.types import StructType

from buzztape.sources.folders import MARK_SUCCESS, exists, list_folder, qualify_path
from buzztape.sources.workspace import HIGH_COMPRESSION_CODEC

BATCH_COLUMN = "batch_id"

# JSON logs repeat every field name in every record. Readers infer the codec from the extension.
LOG_CODEC = "gzip"

# The folder name that Spark gives a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently, since a small write leaves most cores idle.

    Returns their results. Errors are raised only after all writes have finished.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        # Each thread inherits a copy of the job group, so stopping a stream cancels its writes too.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def partition_path(path: str, column: str, value: object) -> str:
    """Return the partition path for a column value, escaped so it always stays under `path`."""
    return f"{path}/{column}={NULL_PARTITION if value is None else quote(str(value), safe='')}"


def read_output(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.load(path, file_format, struct_type, **options).select(
        *struct_type.names
    )


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Read the partitions for the given values of `column` without listing any others."""
    folders = (partition_path(path, column, value) for value in set(values))
    return _read_folders(spark, path, schema, folders)


def _read_folders(
    spark: SparkSession, path: str, schema: str, folders: Iterable[str]
) -> DataFrame:
    existing_folders = [folder for folder in folders if exists(spark, folder)]
    if not existing_folders:
        return create_empty_df(spark, schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*existing_folders)
    return rows.select(*StructType.fromDDL(schema).names)


def read_days(
    spark: SparkSession,
    path: str,
    schema: str,
    days: Iterable[date | None],
    before_batch: int,
    column: str = "day",
) -> DataFrame:
    """Read the rows appended to the given day partitions by batches before `before_batch`."""
    rows = read_partitions(
        spark, path, f"{schema}, {BATCH_COLUMN} bigint", column, days
    )
    return rows.filter(col(BATCH_COLUMN) < before_batch).drop(BATCH_COLUMN)


def read_batch_for_days(
    spark: SparkSession,
    path: str,
    schema: str,
    days: Iterable[date | None],
    batch_id: int,
) -> DataFrame:
    """Read one batch from the given day partitions without listing other batches."""
    day_folders = (partition_path(path, "day", day) for day in set(days))
    folders = (partition_path(folder, BATCH_COLUMN, batch_id) for folder in day_folders)
    return _read_folders(spark, path, schema, folders)


def read_batches(
    spark: SparkSession, path: str, schema: str, before_batch: int
) -> DataFrame:
    """Read the rows appended by batches before `before_batch`."""
    rows = read_output(spark, path, f"{schema}, {BATCH_COLUMN} bigint")
    return rows.filter(col(BATCH_COLUMN) < before_batch).drop(BATCH_COLUMN)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Read one batch from a table partitioned only by batch id."""
    return read_output(spark, partition_path(path, BATCH_COLUMN, batch_id), schema)


def read_key_candidates(
    rows: DataFrame,
    path: str,
    schema: str,
    keys: Sequence[str],
    divided_by: str | None = None,
) -> DataFrame:
    """Read stored rows that could share a key with `rows`. The keys must determine `divided_by`.

    Partition pruning and predicate pushdown limit the scan to the partitions in `rows` and the
    Parquet pages within every key column's range, so cost scales with load size, not table size.
    """
    spark = rows.sparkSession
    dtypes = dict(rows.dtypes)
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    min_max = (array(F.min(key), F.max(key)).cast("array<string>") for key in keys)
    *ranges, partitions = rows.agg(
        *min_max, collect_set(struct(divided_by or lit(0)))
    ).first()
    if divided_by:
        df = read_partitions(
            spark, path, schema, divided_by, (value for (value,) in partitions)
        )
    else:
        df = read_output(spark, path, schema)
    for key, bounds in zip(keys, ranges):
        df = df.filter(
            col(key).between(*(lit(bound).cast(dtypes[key]) for bound in bounds))
        )
    return df


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    file_format: str = "parquet",
    asked: DataFrame | Sequence = (),
    **options: object,
) -> None:
    """Write `rows` partitioned by `column`, overwriting only the partitions in `rows` or `asked`.

    `asked` holds the partition values the job was run for; any that no longer have rows are
    emptied. Rebalancing spreads large partitions across tasks and gives small ones a single file.
    """
    spark = rows.sparkSession
    if isinstance(asked, DataFrame):
        values_df = asked.select(column).distinct()
        asked = (
            [value for (value,) in values_df.collect()] if exists(spark, path) else []
        )
    folders = (partition_path(path, column, value) for value in asked)
    previous_files = {folder: list_folder(spark, folder) for folder in folders}
    overwrite_partitions(
        rows.hint("rebalance", column), path, [column], file_format, **options
    )
    for folder, files in previous_files.items():
        # Every write generates new file names, so an unchanged listing means a stale partition.
        if files and files == list_folder(spark, folder):
            empty_df = create_empty_df(spark, rows.drop(column).schema)
            empty_df.write.save(folder, file_format, "overwrite", **options)


def append_batch(
    rows: DataFrame,
    path: str,
    batch_id: int | str,
    divided_by: str | None = None,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Append a batch in its own partitions, so a replay overwrites the previous attempt."""
    if divided_by:
        batch_df = rows.hint("rebalance", divided_by).withColumn(
            BATCH_COLUMN, lit(batch_id)
        )
        overwrite_partitions(
            batch_df, path, [divided_by, BATCH_COLUMN], file_format, **options
        )
    else:
        folder = partition_path(path, BATCH_COLUMN, batch_id)
        rows.write.save(folder, file_format, "overwrite", **options)


def append_to_days(rows: DataFrame, path: str, batch_id: int) -> None:
    """Like `append_batch` by `day`, but with no shuffle: each task writes one file per day."""
    batch_df = rows.withColumn(BATCH_COLUMN, lit(batch_id))
    overwrite_partitions(
        batch_df,
        path,
        ["day", BATCH_COLUMN],
        "parquet",
        compression=HIGH_COMPRESSION_CODEC,
    )


def append_if_absent(
    rows: DataFrame, path: str, keys: Sequence[str], divided_by: str | None = None
) -> None:
    """Append rows whose key is not yet in the table. Keys must be non-null and unique in `rows`."""
    stored_df = read_key_candidates(
        rows, path, rows.schema.toDDL(), keys, divided_by
    ).select(*keys)
    new_df = rows.join(stored_df, list(keys), "left_anti").select(*rows.columns)
    new_df.write.parquet(path, "append", divided_by)


def seed_table(rows: DataFrame, path: str, divided_by: str | None = None) -> None:
    """Initialize a table with `rows`, unless an earlier run already did."""
    spark = rows.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        return
    if exists(spark, path):
        # An interrupted commit left partial output, so append only the missing rows.
        rows = rows.exceptAll(read_output(spark, path, rows.schema))
    rows.write.options(**MARK_SUCCESS).parquet(path, "append", divided_by)


def publish_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Write `rows` to the new folder `path` and point the catalog table `name` at it.

    Readers see the previous version until the new one is complete.
    """
    spark = rows.sparkSession
    # The catalog would resolve a relative path against its warehouse, unlike the writer.
    path = qualify_path(spark, path)
    rows.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            {"name": name, "path": path},
        )
    else:
        spark.catalog.createTable(name, path, "parquet", rows.schema)
    return spark.table(name)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: list[str],
    file_format: str,
    **options: object,
) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions present in `rows`."""
    rows.write.save(
        path,
        file_format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="dynamic",
        **options,
    )
