"""Security master of all listed, held or ordered symbols and their detectability in comments."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from buzztape.functions.text import TOKEN
from buzztape.functions.times import EPOCH, timestamp_literal
from buzztape.operators.mentions import AMBIGUOUS_SYMBOL


def security_master(
    listings: DataFrame,
    positions: DataFrame,
    order_flow: DataFrame,
    common_words: DataFrame,
) -> DataFrame:
    """Return one row per unnormalised symbol with its name, `source_files`, `held` and `ordered`.

    The name is the lexicographically smallest listed name, falling back to the broker's latest.
    `blind_spot` is the reason the collector can never match the symbol in a comment, or null if it
    can. All inputs are unioned into one aggregation, so a symbol with many order rows is partially
    aggregated map-side.
    """
    name = nullif("company_name", lit(""))
    # The minimum (age, name) struct gives the latest name, breaking ties by the smallest name.
    age = timestamp_literal(EPOCH) - col("process_datetime")
    broker_name = when(name.isNotNull(), struct(age.alias("age"), name.alias("name")))
    sources = (
        listings.select("symbol", name.alias("listed_name"), "source_file"),
        positions.select(col("securityid").alias("symbol"), lit(True).alias("held")),
        order_flow.select(
            "symbol", broker_name.alias("broker_name"), lit(True).alias("ordered")
        ),
        common_words.select(col("word").alias("symbol"), lit(True).alias("common")),
    )
    symbol = col("symbol")
    is_listed = size("source_files") > 0
    undetectable_reason = (
        when(~is_listed & (symbol != AMBIGUOUS_SYMBOL), "unlisted")
        .when(~symbol.rlike(rf"\A(?:{TOKEN})\z"), "not_a_token")
        .when(col("common"), "common_word")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .filter(symbol != "")
        .groupBy("symbol")
        .agg(
            coalesce(F.min("listed_name"), F.min("broker_name")["name"]).alias(
                "company_name"
            ),
            sort_array(collect_set("source_file")).alias("source_files"),
            *((count(flag) > 0).alias(flag) for flag in ("held", "ordered", "common")),
        )
        .filter(is_listed | col("held") | col("ordered"))
        .withColumn("blind_spot", undetectable_reason)
        .drop("common")
    )
