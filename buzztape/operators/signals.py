"""Time-series signals derived from ticker mentions.

Rows are aggregated by day and ticker first, so each ticker's window partition holds one row per
calendar day, regardless of input skew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    min_by,
    sequence,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from buzztape.functions.numbers import sum_or_zero, to_wide_decimal
from buzztape.functions.times import week_start
from buzztape.operators.order_flow import daily_orders
from buzztape.operators.rollup import (
    valid_mentions,
    daily_counts,
    valid_rollup_rows,
    filter_from_day,
)
from buzztape.sources.workspace import stage

# Number of preceding days used as the baseline for the daily volume check.
HEALTH_LOOKBACK_DAYS = 14


def day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a window partitioned by `key`, with inclusive day offsets from the current row."""
    return (
        Window.partitionBy(key)
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def detect_spikes(
    rollup: DataFrame,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    min_posts: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days when a ticker's post count has a rolling z-score above `z_threshold`.

    The comparison uses integers scaled by the number of baseline days, so floating-point error
    cannot flag a day that is exactly at the threshold.
    """
    baseline_window = day_range_window("ticker", -lookback_days, -1)
    posts = col("post_count")
    days = col("baseline_days")
    total = col("total")
    history = _daily_posts(rollup).withColumns(
        {
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "total": to_wide_decimal(F.sum(posts).over(baseline_window)),
            "squares": F.sum(to_wide_decimal(posts) * posts).over(baseline_window),
        }
    )
    excess = days * to_wide_decimal(posts) - total
    scaled_variance = days * col("squares") - total * total
    is_spike = (excess > 0) & (excess * excess > z_threshold**2 * scaled_variance)
    scaled_stddev = sqrt(scaled_variance)
    return history.filter(
        (days >= min_baseline_days) & (posts >= min_posts) & is_spike
    ).select(
        "day",
        "ticker",
        "post_count",
        "baseline_days",
        (total.cast("double") / days).alias("baseline_mean"),
        (scaled_stddev / days).alias("baseline_stddev"),
        try_divide(excess, scaled_stddev).alias("z_score"),
    )


def check_daily_volume(
    rollup: DataFrame, lookback_days: int = HEALTH_LOOKBACK_DAYS, factor: int = 3
) -> DataFrame:
    """Return a data quality `status` for each day and each date gap in the rollup.

    A day is 'thin' or 'swollen' if its post count is more than `factor` times below or above the
    trailing median; such days distort week-over-week changes. Each gap produces a single
    'missing' row spanning `day` to `last_day`, regardless of its length.
    """
    totals = (
        valid_rollup_rows(rollup)
        .groupBy("day")
        .agg(
            count("*").alias("rollup_rows"),
            sum_or_zero("post_count").alias("post_count"),
        )
    )
    daily = stage(totals).rows
    medians = (
        daily.withColumn("age", explode(sequence(lit(1), lit(lookback_days))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(median("post_count").alias("usual_posts"))
    )
    status = (
        when(col("post_count") * factor < col("usual_posts"), "thin")
        .when(col("post_count") > col("usual_posts") * factor, "swollen")
        .otherwise("ok")
    )
    observed = daily.select(
        "day", col("day").alias("last_day"), "rollup_rows", "post_count"
    )
    classified = observed.join(medians, "day", "left").withColumn("status", status)
    gaps = daily.select(
        date_add("day", 1).alias("day"),
        date_sub(lead("day").over(Window.orderBy("day")), 1).alias("last_day"),
        lit("missing").alias("status"),
    ).filter(col("day") <= col("last_day"))
    report = classified.unionByName(gaps, allowMissingColumns=True)
    return report.fillna(0, ["rollup_rows", "post_count"])


def find_anomalous_days(rollup: DataFrame, start: date, end: date) -> list[date]:
    """Return the days with abnormally low or high volume from `start` to `end`, inclusive."""
    health = check_daily_volume(
        filter_from_day(rollup, start - timedelta(days=HEALTH_LOOKBACK_DAYS))
    )
    is_anomalous = col("status").isin("thin", "swollen") & col("day").between(
        start, end
    )
    return [row.day for row in health.filter(is_anomalous).collect()]


def put_call_bias(rollup: DataFrame) -> DataFrame:
    """Compute each ticker's rolling 7-day puts, calls, bias (`lean`) and change flag (`turned`)."""
    week_window = day_range_window("ticker", -6, 0)
    puts, calls = col("puts_7d"), col("calls_7d")
    bias = when(puts > calls, "bearish").when(calls > puts, "bullish").otherwise("even")
    previous_bias = lag("lean").over(Window.partitionBy("ticker").orderBy("day"))
    rolling = daily_counts(rollup).select(
        "day",
        "ticker",
        coalesce(F.sum("put_count").over(week_window), lit(0)).alias("puts_7d"),
        coalesce(F.sum("call_count").over(week_window), lit(0)).alias("calls_7d"),
    )
    with_bias = rolling.withColumns(
        {"put_call_ratio": try_divide(puts, calls), "lean": bias}
    )
    return with_bias.withColumn(
        "turned", coalesce(col("lean") != previous_bias, lit(False))
    )


def lagged_correlation(
    rollup: DataFrame, order_flow: DataFrame, max_lag_days: int = 3, min_pairs: int = 5
) -> DataFrame:
    """Compute the Pearson correlation of a ticker's posts with order volume `lag_days` later."""
    lags = explode(sequence(lit(-max_lag_days), lit(max_lag_days)))
    orders = (
        daily_orders(order_flow)
        .withColumnRenamed("symbol", "ticker")
        .withColumn("lag_days", lags)
        .withColumn("day", date_sub("day", "lag_days"))
    )

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev_pop(name))

    covariance = covar_pop("post_count", "orders")
    pearson = try_divide(
        covariance, stddev_or_null("post_count") * stddev_or_null("orders")
    )
    correlation = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        _daily_posts(rollup)
        .join(orders, ["day", "ticker"])
        .groupBy("ticker", "lag_days")
        .agg(count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(col("pair_count") >= min_pairs)
    )


def concentration(mentions: DataFrame, min_comments: int = 5) -> DataFrame:
    """Return the top author and the Herfindahl index of author shares per week and ticker."""
    comments = col("comments")
    per_author = (
        valid_mentions(mentions)
        .filter(isnotnull("comment_author"))
        .groupBy(week_start("day").alias("week_start"), "ticker", "comment_author")
        .agg(count_distinct("comment_id").alias("comments"))
    )
    per_ticker = per_author.groupBy("week_start", "ticker").agg(
        F.sum(comments).alias("comment_count"),
        count("*").alias("author_count"),
        min_by("comment_author", struct(-comments, "comment_author")).alias(
            "top_author"
        ),
        (F.max(comments) / F.sum(comments)).alias("top_share"),
        (F.sum(comments**2) / F.sum(comments) ** 2).alias("concentration"),
    )
    return per_ticker.filter(col("comment_count") >= min_comments)


def _daily_posts(rollup: DataFrame) -> DataFrame:
    return daily_counts(rollup).select("day", "ticker", "post_count").dropna()
