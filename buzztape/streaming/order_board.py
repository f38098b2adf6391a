"""Maintain the order board: each symbol's latest rank and order counts, updated as pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct

from buzztape.operators.order_pages import QUANTITIES, ROW_KEY, parse_pages
from buzztape.operators.rows import last_per_key
from buzztape.sources.keyed_table import KeyedTable
from buzztape.streaming.runner import StreamJob

BOARD_SCHEMA = """
    symbol string, process_datetime timestamp_ntz, page_id bigint, order_rank string,
    buy_order_quantity bigint, sell_order_quantity bigint
"""


def board_table(job: StreamJob) -> KeyedTable:
    """Return the order board table, keyed by symbol."""
    return KeyedTable(job.spark, job.path("order_board"), BOARD_SCHEMA, ["symbol"])


def update_board(job: StreamJob, pages: DataFrame) -> None:
    """Upsert each symbol's row from its latest run, breaking ties by first page, then first row."""
    parsed_rows = parse_pages(pages).filter(col("symbol") != "")
    board_rows = parsed_rows.select(
        "symbol", "process_datetime", *ROW_KEY, "order_rank", *QUANTITIES
    )
    precedence = struct(
        "process_datetime", bitwise_not("page_id"), bitwise_not("row_no")
    )
    latest = last_per_key(board_rows, ["symbol"], precedence).drop("row_no")
    job.run(latest, board_table(job).upsert, "update")
