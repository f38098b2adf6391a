"""Approximate aggregations. Tasks shuffle one bounded, mergeable sketch per group, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from buzztape.functions.text import extract_symbol_candidates
from buzztape.functions.times import (
    EPOCH,
    day_of,
    local_time,
    timestamp_literal,
    seconds_between,
)
from buzztape.operators.rows import repartition_small_scan

# The reducer for a hot key merges one sketch from every task, so large scans are coalesced to at
# most this many partitions. Coalescing does not require a shuffle.
MAX_SKETCHING_TASKS = 32_000

# An author sketch retains the 2^13 smallest hashes: at most 64 kB, exact up to 8,192 authors, with
# a standard error of 1.1% above that. It depends only on the set of authors, not on row order.
AUTHOR_SKETCH_BITS = 13

# Tracking 10,000 terms limits the count error to about 0.02% of a day's total. The threshold is
# halfway between the 1% share that must be reported and the 0.5% share that must not.
TRACKED_TERMS = 10_000
TRENDING_SHARE = 0.0075

# The rank error of a quantile is at most 1/2,000 of the day's row count.
QUANTILE_ACCURACY = 2_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def author_sketches(mentions: DataFrame) -> DataFrame:
    """Compute the exact `mention_rows` count and a theta sketch of `authors` per day and ticker."""
    # Hash names first because the sketch ignores empty strings.
    author_sketch = theta_sketch_agg(xxhash64("comment_author"), AUTHOR_SKETCH_BITS)
    return (
        mentions.dropna(subset=["ticker", "comment_author", "created_utc"])
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy(day_of("created_utc").alias("day"), "ticker")
        .agg(count("*").alias("mention_rows"), author_sketch.alias("authors"))
    )


def rolling_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct author counts using only the sketches."""
    is_same_day = col("age") == 0
    weekly_sketch = theta_union_agg("authors", AUTHOR_SKETCH_BITS)
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("day"), "ticker")
        .agg(
            F.max(when(is_same_day, col("mention_rows"))).alias("mention_rows"),
            F.max(when(is_same_day, theta_sketch_estimate("authors"))).alias(
                "authors_day"
            ),
            theta_sketch_estimate(weekly_sketch).alias("authors_7d"),
        )
        .filter(isnotnull("mention_rows"))
    )


def trending_terms(
    deliveries: DataFrame, min_share: float = TRENDING_SHARE
) -> DataFrame:
    """Find symbol candidates that account for at least `min_share` of a day's occurrences."""
    repartitioned = repartition_small_scan(
        deliveries.coalesce(MAX_SKETCHING_TASKS), "arrival_seq"
    )
    with_day = repartitioned.withColumn("day", day_of(local_time(col("created_epoch"))))
    terms = with_day.filter(isnotnull("day")).select(
        "day", explode(extract_symbol_candidates(col("comment_body"))).alias("term")
    )
    # At most 1/min_share terms can reach the threshold; double that to allow for overestimates.
    top_terms = call_function(
        "approx_top_k", col("term"), lit(int(2 / min_share)), lit(TRACKED_TERMS)
    )
    return (
        terms.groupBy("day")
        .agg(top_terms.alias("frequent"), count("*").alias("day_total"))
        .select("day", inline("frequent").alias("term", "approx_count"), "day_total")
        .filter(col("approx_count") >= col("day_total") * min_share)
    )


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Compute quantiles of creation-to-arrival latency, in seconds, per arrival day."""
    received_epoch = seconds_between(timestamp_literal(EPOCH), col("received_at")).cast(
        "double"
    )
    delays = deliveries.filter(isnotnull("created_epoch")).select(
        day_of("received_at").alias("day"),
        (received_epoch - col("created_epoch")).alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    per_day = delays.coalesce(MAX_SKETCHING_TASKS).groupBy("day")
    return per_day.agg(
        count("*").alias("deliveries"),
        count_if(col("delay") > 3600).alias("over_one_hour"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )
