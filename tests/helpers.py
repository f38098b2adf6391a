"""Helpers for building small input tables and inspecting query plans."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buzztape.functions.times import EPOCH, LOCAL_OFFSET
from buzztape.sources.schemas import SCHEMAS

NOON = datetime(2021, 1, 28, 12)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert all(set(row) <= set(schema.names) for row in rows)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all input tables to a directory and return its path."""
    assert set(rows) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, rows.get(table, []))
    return str(directory)


def to_epoch_seconds(local_time: datetime) -> float:
    """Convert a local time to Unix epoch seconds."""
    return (local_time - LOCAL_OFFSET - EPOCH).total_seconds()


def delivery(seq: int, body: str | None = "hello", **fields: object) -> dict:
    """Build a valid forum_comments row."""
    return {
        "arrival_seq": seq,
        "received_at": NOON,
        "full_name": f"c_{fields.get('comment_id', seq)}",
        "comment_id": str(seq),
        "comment_body": body,
        "created_epoch": to_epoch_seconds(NOON),
        **fields,
    }


def mention(ticker: str | None, comment_id: object, **fields: object) -> dict:
    """Build a stored_mentions row."""
    return {
        "ticker": ticker,
        "comment_id": str(comment_id),
        "full_name": f"c_{comment_id}",
        "created_utc": NOON,
        "comment_body": "hello",
        "post_type": "comment",
        **fields,
    }


def make_listings(*symbols: str | None) -> list[dict]:
    """Build one ticker_listings row per symbol."""
    return [{"symbol": symbol, "source_file": "exchange.csv"} for symbol in symbols]


def evaluate(
    spark: SparkSession,
    values: list,
    expression: Callable[[Column], Column],
    data_type: str = "string",
) -> list:
    """Evaluate an expression for each value, passed to it as the column `value`."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(df["value"])).collect()]


def run_cases_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run `func` on each case in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
