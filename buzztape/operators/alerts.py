"""Generate, backfill and audit ticker alerts for analysts.

Mentions are always aggregated by day and ticker before being joined to positions, so high-volume
tickers do not skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    min_by,
    sort_array,
    struct,
    timestamp_add,
    try_divide,
    when,
)

from buzztape.functions.times import (
    day_of,
    is_on_date,
    timestamp_literal,
    seconds_between,
)
from buzztape.operators.joins import dimension_join
from buzztape.operators.rollup import valid_mentions

# Minimum distinct comments per ticker and day to trigger an alert.
ALERT_THRESHOLD = 5

# Symbols excluded from alerts because they are also common abbreviations.
MUTED_TICKERS = ("TV", "RH")

ALERT_ZONE = ZoneInfo("America/Los_Angeles")
CHECK_INTERVAL = timedelta(minutes=5)

# Deduplication key: at most one alert per day, analyst and ticker.
ALERT_KEY = ["day", "analyst", "ticker"]


def to_alert_timezone(run_time: datetime) -> datetime:
    """Convert `run_time` to a naive datetime in `ALERT_ZONE`. Naive input is treated as UTC."""
    aware_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC)
    return aware_time.astimezone(ALERT_ZONE).replace(tzinfo=None)


def get_alert_subscriptions(positions: DataFrame) -> DataFrame:
    """Return one row per analyst and unmuted ticker, with the minimum `position_type`."""
    eligible = positions.filter(
        isnotnull("analyst") & ~col("securityid").isin(*MUTED_TICKERS)
    )
    return eligible.groupBy("analyst", col("securityid").alias("ticker")).agg(
        F.min("position_type").alias("position_type")
    )


def count_daily_comments(mentions: DataFrame) -> DataFrame:
    """Count distinct comments per day and ticker as `comment_num`."""
    grouped = valid_mentions(mentions).groupBy("day", "ticker")
    return grouped.agg(count_distinct("comment_id").alias("comment_num"))


def find_pending_alerts(
    counts: DataFrame,
    positions: DataFrame,
    alert_log: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return alerts whose daily comment count meets the threshold and that are not yet logged.

    `carry` lists additional columns of `counts` to pass through.
    """
    due = counts.filter(col("comment_num") >= threshold).join(
        get_alert_subscriptions(positions), "ticker"
    )
    logged = alert_log.withColumn("day", day_of("alert_datetime")).select(*ALERT_KEY)
    pending = due.join(logged, ALERT_KEY, "left_anti")
    return pending.select(*ALERT_KEY, "position_type", "comment_num", *carry)


def check_alerts(
    mentions: DataFrame,
    positions: DataFrame,
    alert_log: DataFrame,
    contacts: DataFrame,
    now: datetime,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return pending alerts for the local date of `now`. `routed` flags analysts with an email."""
    counts = count_daily_comments(
        mentions.filter(is_on_date(col("created_utc"), now.date()))
    )
    pending = find_pending_alerts(counts, positions, alert_log, threshold)
    return pending.join(contacts, "analyst", "left").select(
        "analyst",
        "ticker",
        "position_type",
        "comment_num",
        timestamp_literal(now).alias("alert_datetime"),
        "first_name",
        "email",
        isnotnull("email").alias("routed"),
    )


def summarise_alert_log(alert_log: DataFrame) -> DataFrame:
    """Aggregate the log by day, analyst and ticker to get the alert suppression state."""
    return alert_log.groupBy(
        day_of("alert_datetime").alias("day"), "analyst", "ticker"
    ).agg(
        F.max("alert_datetime").alias("last_alert_time"),
        F.max("comment_num").alias("last_comment_num"),
        count("*").alias("log_rows"),
    )


def audit_alert_log(
    mentions: DataFrame, positions: DataFrame, alert_log: DataFrame, threshold: int
) -> DataFrame:
    """Reconcile due and logged alerts, labelling each 'ok', 'missed', 'repeated' or 'unfounded'."""
    counts = count_daily_comments(mentions)
    due = counts.filter(col("comment_num") >= threshold).join(
        get_alert_subscriptions(positions), "ticker"
    )
    logged = summarise_alert_log(alert_log).select(*ALERT_KEY, "log_rows")
    joined = (
        due.select(*ALERT_KEY, lit(True).alias("due"))
        .join(logged, ALERT_KEY, "full")
        .join(counts, ["day", "ticker"], "left")
        .fillna({"comment_num": 0, "log_rows": 0})
    )
    finding = (
        when(isnull("due"), "unfounded")
        .when(col("log_rows") == 0, "missed")
        .when(col("log_rows") == 1, "ok")
        .otherwise("repeated")
    )
    comment_count = col("comment_num").alias("comment_count")
    return joined.select(
        *ALERT_KEY, comment_count, "log_rows", finding.alias("finding")
    )


def backfill_alerts(
    mentions: DataFrame, positions: DataFrame, threshold: int
) -> DataFrame:
    """Return the alerts that a check every five minutes would have raised on each stored day.

    Checks are not replayed. Each comment is bucketed into the first check at or after its creation
    time, so the running total covers at most 288 rows per day and ticker.
    """
    step = int(CHECK_INTERVAL.total_seconds())
    check_no = ceil(seconds_between(col("day"), col("created_utc")) / step).cast("int")
    counts_per_check = (
        valid_mentions(mentions)
        .groupBy("day", "ticker", "comment_id")
        .agg(F.min("created_utc").alias("created_utc"))
        .groupBy("day", "ticker", check_no.alias("check_no"))
        .count()
        .filter(col("check_no") < timedelta(days=1) // CHECK_INTERVAL)
    )
    running_total = F.sum("count").over(
        Window.partitionBy("day", "ticker").orderBy("check_no")
    )
    first_triggers = (
        counts_per_check.withColumn("seen", running_total)
        .filter(col("seen") >= threshold)
        .groupBy("day", "ticker")
        .agg(F.min("check_no").alias("check_no"), F.min("seen").alias("comment_num"))
    )
    alert_time = timestamp_add(
        "SECOND", col("check_no") * step, col("day").cast("timestamp_ntz")
    )
    alerts = first_triggers.join(get_alert_subscriptions(positions), "ticker")
    return alerts.select(*ALERT_KEY, alert_time.alias("alert_datetime"), "comment_num")


def sweep_thresholds(
    mentions: DataFrame, positions: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute alert volume per analyst at each threshold, aggregating the mentions only once."""
    threshold_col = explode(lit(sorted(set(thresholds))))
    keys = ["min_comments", "analyst"]
    alerts = (
        count_daily_comments(mentions)
        .join(get_alert_subscriptions(positions), "ticker")
        .withColumn("min_comments", threshold_col)
        .filter(col("comment_num") >= col("min_comments"))
    )
    grouped = alerts.groupingSets(
        [[*keys, "day"], [*keys, "ticker"]], *keys, "day", "ticker"
    )
    daily_count = when(isnotnull("day"), col("count"))
    stats = (
        grouped.count()
        .groupBy(*keys)
        .agg(
            F.sum(daily_count).alias("alert_count"),
            count("ticker").alias("ticker_count"),
            count("day").alias("day_count"),
            F.max(daily_count).alias("busiest_day_alerts"),
        )
    )
    analysts = positions.select("analyst").dropna().distinct()
    return (
        analysts.withColumn("min_comments", threshold_col)
        .join(stats, keys, "left")
        .fillna(0)
    )


def with_later_alerts(df: DataFrame, time_col: str, alerts: DataFrame) -> DataFrame:
    """Add `later_alerts`: the ticker's same-day alert timestamps at or after `time_col`.

    Rows with the same list fall between the same two alerts. They can be pre-aggregated before
    being joined to the alerts, which avoids join fan-out on high-volume tickers.
    """
    alert_times = alerts.groupBy("ticker", day_of("alert_datetime").alias("day")).agg(
        sort_array(collect_set("alert_datetime")).alias("later_alerts")
    )
    dated = df.withColumn("day", day_of(time_col))
    dated = dimension_join(
        dated, alert_times, ["ticker", "day"], "left", elements=alerts
    )
    return dated.withColumn(
        "later_alerts", F.filter("later_alerts", lambda ts: ts >= col(time_col))
    )


def join_nearest_snapshots(
    alert_log: DataFrame, order_flow: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join each alert to its ticker's nearest snapshots before and after, within `tolerance`.

    This is an as-of join in both directions. Only the first and last snapshots between two alerts
    can be nearest to either, so each ticker's window partition holds one row per day and per alert.
    """
    alerts = alert_log.select("alert_datetime", "ticker").distinct()
    snapshots = order_flow.filter(
        isnotnull("symbol") & isnotnull("buy_order_quantity")
    ).select(
        col("symbol").alias("ticker"),
        col("process_datetime").alias("time"),
        col("buy_order_quantity").alias("buys"),
    )
    snapshot = struct("time", "buys")
    boundary_snapshots = (
        with_later_alerts(snapshots, "time", alerts)
        .groupBy("ticker", "day", array_size("later_alerts"))
        .agg(
            min_by(snapshot, struct("time", bitwise_not("buys"))).alias("first"),
            F.max(snapshot).alias("last"),
        )
        .select("ticker", "first", "last")
    )
    # On timestamp ties, a snapshot precedes the alert because its null alert_datetime sorts first.
    sort_key = struct(coalesce("alert_datetime", "last.time"), "alert_datetime")

    def find_nearest_snapshot(column: str, order: Column) -> Column:
        nearest = last(column, ignorenulls=True).over(
            Window.partitionBy("ticker").orderBy(order)
        )
        gap_seconds = F.abs(seconds_between(nearest["time"], col("alert_datetime")))
        return when(gap_seconds <= tolerance.total_seconds(), nearest)

    matched = (
        alerts.unionByName(boundary_snapshots, allowMissingColumns=True)
        .withColumn("before", find_nearest_snapshot("last", sort_key.asc()))
        .withColumn("after", find_nearest_snapshot("first", sort_key.desc()))
        .filter(isnotnull("alert_datetime"))
    )
    buy_delta = col("after.buys").cast("long") - col("before.buys")
    return matched.select(
        "alert_datetime",
        "ticker",
        col("before.time").alias("before_time"),
        col("after.time").alias("after_time"),
        col("before.buys").alias("buys_before"),
        col("after.buys").alias("buys_after"),
        try_divide(buy_delta, col("before.buys")).alias("buy_change"),
    )
