"""DuckDB reference queries for the weekly mention reports and the portfolio reports."""

from buzztape.plans.common_sql import (
    VALID_ROLLUP,
    relative_change,
    folded,
    not_in_word_list,
)
from buzztape.plans.upkeep_sql import DAILY_ROLLUP_FROM_COMMENTS

_SUMS = ", ".join(
    f"sum({name}_count)::BIGINT AS {name}_count"
    for name in ("post", "put", "call", "pump", "dump")
)

_METRIC_COLUMNS = f"""
    c.post_count, {relative_change("c.post_count", "p.post_count")} AS wow_post_count_change,
    c.put_count, {relative_change("c.put_count", "p.put_count")} AS wow_put_count_change,
    c.call_count, {relative_change("c.call_count", "p.call_count")} AS wow_call_count_change,
    c.pump_count, c.dump_count
"""

_COLUMNS_WITH_BORROW_DATA = """
    ticker, sedol, description, post_count, wow_post_count_change, put_count, wow_put_count_change,
    call_count, wow_call_count_change, pump_count, dump_count, utilization_band, demand_1d_pct,
    demand_1w_pct, demand_1m_pct, demand_3m_pct, demand_ytd_pct
    FROM report LEFT JOIN short_interest ON bbg = ticker
"""

_POSITION_TYPE_FILTER = "position_type IN ('LONG', 'SHORT', 'PIPELINE', 'PASS')"


def _weekly_changes_sql(rollup: str, skip_list: str) -> str:
    return f"""(
        SELECT ticker, {_METRIC_COLUMNS}
        FROM (SELECT ticker, {_SUMS} FROM {rollup} WHERE day >= '2021-01-25' GROUP BY 1) c
        LEFT JOIN (SELECT ticker, {_SUMS} FROM {rollup}
                   WHERE day BETWEEN '2021-01-18' AND '2021-01-24' GROUP BY 1) p USING (ticker)
        WHERE {not_in_word_list("ticker", skip_list)}
    )"""


def _growth_segment_sql(current_posts: str, previous_posts: str) -> str:
    return f"""CASE WHEN {current_posts} < 10 THEN 'quiet' WHEN {previous_posts} = 0 THEN 'new'
        WHEN {relative_change(current_posts, previous_posts)} > 0 THEN 'growth'
        WHEN {relative_change(current_posts, previous_posts)} < 0 THEN 'decline' ELSE 'flat' END"""


WEEKLY_MENTIONS = f"""
WITH report AS (FROM {_weekly_changes_sql(VALID_ROLLUP, "skip_wide")} WHERE post_count > 10)
SELECT {_COLUMNS_WITH_BORROW_DATA}
"""

COMMENTS_TO_WEEKLY_REPORT = f"""
WITH daily AS MATERIALIZED ({DAILY_ROLLUP_FROM_COMMENTS}),
report AS (FROM {_weekly_changes_sql("daily", "skip_wide")} WHERE post_count > 10)
SELECT {_COLUMNS_WITH_BORROW_DATA}
"""

MENTIONS_BY_GROWTH = f"""
WITH notable AS (FROM {_weekly_changes_sql(VALID_ROLLUP, "skip_wide")} WHERE post_count >= 10),
report AS (
    (SELECT 'new' AS segment, * FROM notable WHERE wow_post_count_change IS NULL
     ORDER BY post_count DESC, ticker LIMIT 30)
    UNION ALL
    (SELECT 'growth', * FROM notable WHERE wow_post_count_change > 0
     ORDER BY wow_post_count_change DESC, ticker LIMIT 30)
    UNION ALL
    (SELECT 'decline', * FROM notable WHERE wow_post_count_change < 0
     ORDER BY wow_post_count_change, ticker LIMIT 30)
)
SELECT segment, {_COLUMNS_WITH_BORROW_DATA}
"""

MENTIONS_BY_PORTFOLIO = f"""
WITH report AS (
    SELECT * FROM {_weekly_changes_sql(VALID_ROLLUP, "skip_funds")} JOIN positions ON securityid = ticker
    WHERE post_count >= 5 AND {_POSITION_TYPE_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY position_type
        ORDER BY post_count DESC, put_count DESC NULLS LAST, call_count DESC NULLS LAST, ticker,
                 analyst NULLS LAST
    ) <= 100
)
SELECT position_type, analyst, {_COLUMNS_WITH_BORROW_DATA}
"""

WEEKLY_MENTIONS_BACKFILL = f"""
WITH days AS (SELECT *, date_trunc('week', day)::DATE AS week_start FROM {VALID_ROLLUP})
SELECT c.week_start, c.ticker, {_METRIC_COLUMNS}
FROM (SELECT week_start, ticker, {_SUMS} FROM days WHERE day <> '2020-09-16' GROUP BY 1, 2) c
LEFT JOIN (SELECT week_start, ticker, {_SUMS} FROM days GROUP BY 1, 2) p
    ON p.ticker = c.ticker AND p.week_start = c.week_start - 7
WHERE c.post_count > 10 AND {not_in_word_list("c.ticker", "skip_wide")}
"""

GROWTH_SEGMENT_TRANSITIONS = f"""
WITH weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, ticker, sum(post_count) AS posts
    FROM {VALID_ROLLUP} WHERE {not_in_word_list("ticker", "skip_wide")} GROUP BY 1, 2
), recent AS (
    SELECT week_start, ticker,
           coalesce(sum(posts) FILTER (week = week_start), 0) AS this_week,
           coalesce(sum(posts) FILTER (week = week_start - 7), 0) AS last_week,
           coalesce(sum(posts) FILTER (week = week_start - 14), 0) AS week_before
    FROM (SELECT DISTINCT week AS week_start FROM weekly)
    JOIN weekly ON week BETWEEN week_start - 14 AND week_start
    GROUP BY 1, 2
)
SELECT week_start, {_growth_segment_sql("last_week", "week_before")} AS from_segment,
       {_growth_segment_sql("this_week", "last_week")} AS to_segment, count(*) AS ticker_count
FROM recent WHERE this_week >= 10 OR last_week >= 10
GROUP BY 1, 2, 3
"""

SHORT_SQUEEZE_WATCHLIST = f"""
WITH shorts AS (
    SELECT securityid AS ticker, list_sort(list_distinct(list(analyst))) AS analysts
    FROM positions WHERE position_type = 'SHORT' AND securityid IS NOT NULL GROUP BY 1
), figures AS (
    SELECT *,
        (SELECT coalesce(sum(post_count), 0)::BIGINT FROM {VALID_ROLLUP} r
         WHERE r.ticker = s.ticker AND day >= '2021-01-25') AS posts_current,
        (SELECT coalesce(sum(post_count), 0)::BIGINT FROM {VALID_ROLLUP} r
         WHERE r.ticker = s.ticker AND day BETWEEN '2021-01-18' AND '2021-01-24') AS posts_previous,
        (SELECT coalesce(sum(buy_order_quantity), 0)::BIGINT FROM order_flow
         WHERE symbol = s.ticker AND process_datetime > '2021-01-25') AS buy_total,
        (SELECT coalesce(sum(sell_order_quantity), 0)::BIGINT FROM order_flow
         WHERE symbol = s.ticker AND process_datetime > '2021-01-25') AS sell_total,
        (SELECT max(demand_1w_pct) FROM short_interest WHERE bbg = s.ticker) AS demand_1w_pct
    FROM shorts s
)
SELECT *,
       posts_current > 10 AND posts_current > posts_previous AND buy_total > sell_total AS at_risk
FROM figures
"""

ANALYST_EXPOSURE_TOTALS = f"""
WITH held AS (FROM positions WHERE securityid IS NOT NULL AND analyst IS NOT NULL AND {_POSITION_TYPE_FILTER}),
members AS (
    SELECT 'analyst_position' AS total_level, analyst, position_type, securityid FROM held
    UNION SELECT 'analyst', analyst, NULL, securityid FROM held
    UNION SELECT 'position', NULL, position_type, securityid FROM held
    UNION SELECT 'book', NULL, NULL, securityid FROM held
)
SELECT total_level, analyst, position_type, count(DISTINCT securityid) AS ticker_count,
       coalesce(sum(post_count), 0)::BIGINT AS post_count,
       coalesce(sum(put_count), 0)::BIGINT AS put_count,
       coalesce(sum(call_count), 0)::BIGINT AS call_count
FROM members LEFT JOIN {VALID_ROLLUP} ON ticker = securityid AND day >= '2021-01-25'
GROUP BY 1, 2, 3
"""

POSITION_SHORT_INTEREST_MATCH = f"""
SELECT securityid, match_key, count(*) FILTER (bbg = securityid) AS exact_matches,
       count(bbg) AS loose_matches,
       CASE WHEN exact_matches > 0 THEN 'exact' WHEN loose_matches > 0 THEN 'loose' ELSE 'none'
       END AS match_kind,
       list_sort(list_distinct(list(sedol))) AS sedols
FROM (SELECT DISTINCT securityid, {folded("rtrim(securityid, ' ')")} AS match_key
      FROM positions WHERE securityid IS NOT NULL)
LEFT JOIN short_interest ON {folded("rtrim(bbg, ' ')")} = match_key
GROUP BY 1, 2
"""

GROWTH_REPORT_BACKTEST = f"""
WITH days AS (SELECT *, date_trunc('week', day)::DATE + 7 AS as_of FROM {VALID_ROLLUP}),
weeks AS (
    SELECT c.as_of, c.ticker, c.post_count, {relative_change("c.post_count", "p.post_count")} AS wow
    FROM (SELECT as_of, ticker, {_SUMS} FROM days WHERE day <> '2020-09-16' GROUP BY 1, 2) c
    LEFT JOIN (SELECT as_of, ticker, {_SUMS} FROM days GROUP BY 1, 2) p
        ON p.ticker = c.ticker AND p.as_of = c.as_of - 7
    WHERE c.post_count >= 10 AND {not_in_word_list("c.ticker", "skip_wide")}
), picks AS (
    SELECT *, CASE WHEN wow IS NULL THEN 'new' WHEN wow > 0 THEN 'growth' ELSE 'decline'
              END AS segment
    FROM weeks WHERE wow IS DISTINCT FROM 0
    QUALIFY row_number() OVER (
        PARTITION BY as_of, segment ORDER BY coalesce(abs(wow), post_count) DESC, ticker
    ) <= 30
), moves AS (
    FROM order_flow
    WHERE symbol IS NOT NULL AND isfinite(rel_price_change) AND isodow(process_datetime) <= 5
    QUALIFY row_number() OVER (
        PARTITION BY symbol, process_datetime::DATE
        ORDER BY process_datetime DESC, rel_price_change DESC
    ) = 1
), factors AS (
    SELECT date_trunc('week', process_datetime)::DATE AS as_of, symbol AS ticker,
           count(*)::INT AS days, product(1 + rel_price_change) AS price_factor
    FROM moves GROUP BY 1, 2
)
SELECT as_of, ticker, segment, post_count, coalesce(days, 0) AS priced_days, price_factor,
       (SELECT avg(f.price_factor) FROM factors f WHERE f.as_of = picks.as_of) AS market_factor
FROM picks LEFT JOIN factors USING (as_of, ticker)
"""
