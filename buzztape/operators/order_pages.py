"""Parse fetched HTML pages into validated rows for the order table."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    replace,
    struct,
    transform,
    when,
)

from buzztape.functions import markup
from buzztape.functions.evaluation import once
from buzztape.functions.numbers import parse_number
from buzztape.functions.text import digest
from buzztape.operators.joins import lookup_join
from buzztape.operators.rows import repartition_small_scan, first_per_key

ORDER_TABLE_ID = "topOrdersTable"
BROKER_HOST = "https://broker.example"

# The order table has one row per symbol per snapshot.
LOAD_KEY = ("process_datetime", "symbol")
ROW_KEY = ("page_id", "row_no")

# Order table constraints: maximum string lengths in code points, and the 32-bit integer columns.
TEXT_WIDTHS = {
    "order_rank": 10,
    "symbol": 20,
    "company_name": 100,
    "news_title": 500,
    "new_url": 1000,
}
QUANTITIES = ("buy_order_quantity", "sell_order_quantity")

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"

# Capture percentages from a price cell, '+1.50 (2.00%)', and a buy/sell split title,
# '60% Buys, 40% Sells'. The price percentage must span from the first '(' to the last '%)'.
PRICE_PERCENT = rf"(?s)\A[^(]*+\(\s*({_DECIMAL})\s*%\)(?!.*%\))"
BUY_PERCENT = rf"\A({_DECIMAL})\s*%\sBuys"
SELL_PERCENT = rf"\A[^,]*+,\s+({_DECIMAL})\s*%\sSells"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's order table into typed rows. Pages without the table produce no rows.

    A missing or unparseable value sets only that column to null.
    """
    rows = repartition_small_scan(pages, "page_id").select(
        "page_id",
        "process_datetime",
        posexplode(_table_cells()).alias("position", "cells"),
    )
    field_names, cleaned_texts = _cell_texts()
    fields = {name: col("texts")[index] for index, name in enumerate(field_names)}
    return rows.withColumn("texts", once(cleaned_texts)).select(
        "page_id",
        (col("position") + 1).alias("row_no"),
        "process_datetime",
        fields["rank"].alias("order_rank"),
        fields["symbol"].alias("symbol"),
        fields["company"].alias("company_name"),
        parse_number(fields["price_move"], _DECIMAL, "double").alias(
            "abs_price_change"
        ),
        _parse_percentage(fields["price_cell"], PRICE_PERCENT).alias(
            "rel_price_change"
        ),
        _parse_quantity(fields["buys"]).alias("buy_order_quantity"),
        _parse_percentage(fields["split"], BUY_PERCENT).alias("buy_ratio"),
        _parse_percentage(fields["split"], SELL_PERCENT).alias("sell_ratio"),
        _parse_quantity(fields["sells"]).alias("sell_order_quantity"),
        fields["headline"].alias("news_title"),
        concat(lit(BROKER_HOST), fields["link"]).alias("new_url"),
    )


def rejection_reason() -> Column:
    """Return the reason a parsed row violates the order table's constraints, or null if valid."""
    too_long = reduce(
        or_, (length(name) > width for name, width in TEXT_WIDTHS.items())
    )
    out_of_range = reduce(
        or_, (~col(name).between(-(2**31), 2**31 - 1) for name in QUANTITIES)
    )
    return (
        when(isnull("symbol") | (col("symbol") == ""), "no_symbol")
        .when(too_long, "too_long")
        .when(out_of_range, "out_of_range")
    )


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that fail validation, with the `reason`."""
    return parsed.withColumn("reason", rejection_reason()).filter(isnotnull("reason"))


def new_rows(parsed: DataFrame, order_flow: DataFrame) -> DataFrame:
    """Return the rows to append: the first valid row for each key not yet in `order_flow`."""
    deduplicated = first_per_key(
        parsed.filter(rejection_reason().isNull()), LOAD_KEY, struct(*ROW_KEY)
    )
    inserts = deduplicated.join(_existing_keys(order_flow), list(LOAD_KEY), "left_anti")
    return inserts.to(order_flow.schema)


def refused_rows(parsed: DataFrame, order_flow: DataFrame) -> DataFrame:
    """Return every parsed row that `new_rows` excludes, with the `reason`."""
    valid_rows = parsed.filter(rejection_reason().isNull())
    stored_keys = _existing_keys(order_flow).withColumn("stored", lit(True))
    key_status = (
        valid_rows.groupBy(*LOAD_KEY)
        .agg(F.min(struct(*ROW_KEY)).alias("first_row"))
        .join(stored_keys, list(LOAD_KEY), "left")
    )
    is_duplicate = struct(*ROW_KEY) != col("first_row")
    reason = when(col("stored"), "already_stored").when(is_duplicate, "repeat")
    classified = lookup_join(valid_rows, key_status, LOAD_KEY).select(
        *parsed.columns, reason.alias("reason")
    )
    return get_rejected_rows(parsed).unionByName(classified.filter(isnotnull("reason")))


def summarise_load(
    parsed: DataFrame, checked_keys: DataFrame, appended: DataFrame
) -> DataFrame:
    """Count a load's parsed, rejected, skipped and appended rows and checked keys per `day`."""
    outcomes = (
        parsed.select(
            "day",
            when(rejection_reason().isNull(), "sound")
            .otherwise("rejected")
            .alias("fate"),
        )
        .union(checked_keys.select("day", lit("checked")))
        .union(appended.select("day", lit("appended")))
    )
    valid_count, rejected_count, checked_count, appended_count = (
        count_if(col("fate") == outcome)
        for outcome in ("sound", "rejected", "checked", "appended")
    )
    return outcomes.groupBy("day").agg(
        (valid_count + rejected_count).alias("parsed_rows"),
        rejected_count.alias("rejected_rows"),
        (valid_count - appended_count).alias("skipped_rows"),
        appended_count.alias("appended_rows"),
        checked_count.alias("keys_checked"),
    )


def summarise_run_status(pages: DataFrame) -> DataFrame:
    """Classify each fetch run, including its retries, as ok, empty or failed."""
    page_stats = repartition_small_scan(pages, "page_id").select(
        "process_datetime",
        "page_id",
        digest(col("html")).alias("page_key"),
        array_size(_table_rows()).alias("row_count"),
    )
    max_rows = F.max("row_count")
    status = when(max_rows > 0, "ok").when(max_rows == 0, "empty").otherwise("failed")
    return page_stats.groupBy("process_datetime").agg(
        count("*").alias("attempts"),
        count_if(isnull("row_count")).alias("failed_attempts"),
        count_distinct("page_key").alias("distinct_pages"),
        coalesce(max_rows, lit(0)).alias("most_rows"),
        status.alias("run_status"),
        F.min(when(col("row_count") > 0, col("page_id"))).alias("first_good_page"),
    )


# Cached because these expressions take thousands of JVM calls to build and never vary by table.
@cache
def _table_rows() -> Column:
    return markup.children(markup.extract_table_body(col("html"), ORDER_TABLE_ID), "tr")


@cache
def _table_cells() -> Column:
    return transform(_table_rows(), lambda row: markup.children(row, "td"))


@cache
def _cell_texts() -> tuple[list[str], Column]:
    """Return the field names and their text, extracted by position from a row's eight `cells`."""
    rank, symbol, company, price, buys, split, sells, news = (
        get("cells", n) for n in range(8)
    )
    span_cells = {
        "rank": rank,
        "symbol": symbol,
        "price_move": price,
        "buys": buys,
        "sells": sells,
    }
    spans = transform(
        array(*span_cells.values()),
        lambda cell: markup.extract_first_element(cell, "span"),
    )
    other_fields = {
        "company": company,
        "price_cell": price,
        "split": markup.extract_first_attribute(split, "img", "title"),
        "headline": markup.extract_first_attribute(news, "a", "title"),
        "link": markup.extract_first_attribute(news, "a", "href"),
    }
    fields = concat(spans, array(*other_fields.values()))
    return [*span_cells, *other_fields], transform(fields, markup.plain_text)


def _parse_quantity(text: Column) -> Column:
    return parse_number(replace(text, lit(",")), "[+-]?[0-9]+", "long")


def _parse_percentage(text: Column, percent_pattern: str) -> Column:
    """Return the percentage captured by the pattern as a fraction."""
    return markup.extract_first_match(text, percent_pattern).try_cast("double") / 100


def _existing_keys(order_flow: DataFrame) -> DataFrame:
    return order_flow.select(*LOAD_KEY).distinct()
