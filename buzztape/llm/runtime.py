"""Helpers to run Arrow code on executors in bounded slices and to stage intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from buzztape.sources.workspace import StagedTable, stage
from buzztape.workers import ship_library

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Approximate bytes of text per Python call, and a fixed overhead counted even for empty rows.
SLICE_BYTES = 2 << 20
ROW_BYTES = 64


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, unless it was loaded from an archive.

    Also cap the session's Arrow batch size, unless it is already configured.
    """
    if not spark.conf.get(BATCH_BYTES_SETTING, None):
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark)


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file from `path`, defaulting to `default_name` in TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or name its folder in TOKENIZER_DIR."
        )
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def materialize(rows: DataFrame, /, **aggregates: Column) -> StagedTable:
    """Stage a DataFrame in the shared directory and clean up its upstream shuffle files."""
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return stage(rows, **aggregates)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into consecutive slices of about `target_size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Prepare the workers, then apply a function from this library with `mapInArrow`."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(function, from_arrow_schema(schema))


def with_arrow_columns(
    rows: DataFrame,
    function: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    schema: pa.Schema,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `inputs` leave the JVM.

    `function` receives the inputs as Arrow arrays, sliced by the size of the first input, and
    returns one sequence of values per output column.
    """

    def compute(*arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                list(function(*(array[row_slice] for array in arrays))), schema=schema
            )
            for row_slice in iter_slices(arrays[0])
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    prepare_workers(rows.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    compute_udf = arrow_udf(compute, from_arrow_schema(schema)).asNondeterministic()
    result_column = unique_column_name("computed")
    fields = {name: col(result_column)[name] for name in schema.names}
    return (
        rows.withColumn(result_column, compute_udf(*inputs))
        .withColumns(fields)
        .drop(result_column)
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since workers are reused across different tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's byte length. Nulls count as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    joined = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return joined, np.diff(offsets).astype(np.int64)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given `lengths`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within consecutive groups of the given `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
