"""DuckDB queries for the signal jobs."""

from buzztape.plans.common_sql import (
    VALID_MENTIONS,
    VALID_ROLLUP,
    LOCAL_TIME,
    VALID_DELIVERIES,
    find_tickers_sql,
)

_DAILY_POSTS = f"""(
    SELECT day, ticker, sum(post_count)::BIGINT AS posts FROM {VALID_ROLLUP}
    WHERE post_count IS NOT NULL GROUP BY 1, 2
)"""

MENTION_SPIKES = f"""
SELECT d.day, d.ticker, d.posts AS post_count, count(*)::INT AS baseline_days,
       avg(b.posts) AS baseline_mean, stddev_pop(b.posts) AS baseline_stddev,
       (d.posts - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM {_DAILY_POSTS} d
JOIN {_DAILY_POSTS} b ON b.ticker = d.ticker AND b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY 1, 2, 3
HAVING baseline_days >= 7 AND d.posts >= 10 AND d.posts > baseline_mean + 3 * baseline_stddev + 1e-9
"""

ROLLUP_DAY_HEALTH = f"""
WITH days AS MATERIALIZED (
    SELECT day, count(*) AS row_count, coalesce(sum(post_count), 0)::BIGINT AS posts
    FROM {VALID_ROLLUP} GROUP BY 1
), judged AS (
    SELECT *, (SELECT median(posts) FROM days WHERE d.day - day BETWEEN 1 AND 14) AS usual_posts,
           (SELECT min(day) FROM days WHERE day > d.day) AS next_day
    FROM days d
)
SELECT day, day AS last_day, row_count AS rollup_rows, posts AS post_count, usual_posts,
       CASE WHEN posts * 3 < usual_posts THEN 'thin' WHEN posts > usual_posts * 3 THEN 'swollen'
            ELSE 'ok' END AS status
FROM judged
UNION ALL SELECT day + 1, next_day - 1, 0, 0, NULL, 'missing' FROM judged WHERE next_day > day + 1
"""

PUT_CALL_TREND = f"""
WITH rolling AS (
    SELECT d.day, d.ticker, coalesce(sum(put_count), 0)::BIGINT AS puts_7d,
           coalesce(sum(call_count), 0)::BIGINT AS calls_7d,
           puts_7d / nullif(calls_7d, 0) AS put_call_ratio,
           CASE WHEN puts_7d > calls_7d THEN 'bearish' WHEN calls_7d > puts_7d THEN 'bullish'
                ELSE 'even' END AS lean
    FROM (SELECT DISTINCT day, ticker FROM {VALID_ROLLUP}) d
    JOIN {VALID_ROLLUP} r ON r.ticker = d.ticker AND r.day BETWEEN d.day - 6 AND d.day
    GROUP BY 1, 2
)
SELECT *, lean <> lag(lean, 1, lean) OVER (PARTITION BY ticker ORDER BY day) AS turned FROM rolling
"""

MENTION_FLOW_CORRELATION = f"""
WITH volumes AS (
    SELECT symbol, process_datetime::DATE AS order_day,
           avg(buy_order_quantity::BIGINT + sell_order_quantity) AS volume
    FROM order_flow GROUP BY 1, 2 HAVING volume IS NOT NULL
)
SELECT ticker, (order_day - day)::INT AS lag_days, count(*) AS pair_count,
       CASE WHEN count(DISTINCT posts) > 1 AND count(DISTINCT volume) > 1 THEN corr(posts, volume)
       END AS correlation
FROM {_DAILY_POSTS} JOIN volumes ON symbol = ticker AND order_day - day BETWEEN -3 AND 3
GROUP BY 1, 2 HAVING pair_count >= 5
"""

AUTHOR_CONCENTRATION = f"""
WITH shares AS (
    SELECT *, comments / sum(comments) OVER (PARTITION BY week_start, ticker) AS part
    FROM (
        SELECT date_trunc('week', day)::DATE AS week_start, ticker, comment_author,
               count(DISTINCT comment_id) AS comments
        FROM {VALID_MENTIONS} WHERE comment_author IS NOT NULL GROUP BY 1, 2, 3
    )
)
SELECT week_start, ticker, sum(comments)::BIGINT AS comment_count, count(*) AS author_count,
       first(comment_author ORDER BY comments DESC, comment_author) AS top_author,
       max(part) AS top_share, sum(part * part) AS concentration
FROM shares GROUP BY 1, 2 HAVING comment_count >= 5
"""

AUTHOR_TRACK_RECORD = f"""
WITH tips AS (
    SELECT DISTINCT comment_author, {LOCAL_TIME}::DATE AS day, ticker, action
    FROM {find_tickers_sql(VALID_DELIVERIES, "comment_body")}
    WHERE action IN ('put', 'call') AND comment_author IS NOT NULL AND created_epoch IS NOT NULL
), judged AS (
    SELECT comment_author, CASE action WHEN 'call' THEN 1 ELSE -1 END * (
        SELECT rel_price_change FROM order_flow
        WHERE symbol = ticker AND process_datetime::DATE > day AND isfinite(rel_price_change)
        ORDER BY process_datetime::DATE, process_datetime DESC, rel_price_change DESC LIMIT 1
    ) AS gain
    FROM tips
)
SELECT comment_author, count(*) AS tips, count(gain) AS judged_tips,
       count(*) FILTER (gain > 0) AS hits, hits / nullif(judged_tips, 0) AS hit_rate,
       avg(gain) AS mean_gain
FROM judged GROUP BY 1
"""
