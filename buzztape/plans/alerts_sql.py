"""DuckDB reference queries for the alert jobs."""

from buzztape.plans.common_sql import VALID_MENTIONS, MENTIONS

_ALERT_SUBSCRIPTIONS = """(
    SELECT analyst, securityid AS ticker, min(position_type) AS position_type FROM positions
    WHERE analyst IS NOT NULL AND securityid NOT IN ('TV', 'RH') GROUP BY 1, 2
)"""

_DAILY_COMMENT_COUNTS = f"""(
    SELECT day, ticker, count(DISTINCT comment_id) AS comment_num FROM {VALID_MENTIONS} GROUP BY 1, 2
)"""

ALERT_LOG_SUMMARY = """
SELECT alert_datetime::DATE AS day, analyst, ticker, max(alert_datetime) AS last_alert_time,
       max(comment_num) AS last_comment_num, count(*) AS log_rows
FROM alert_log GROUP BY 1, 2, 3
"""


def _pending_alerts_sql(counts: str) -> str:
    return f"""(
        SELECT day, analyst, ticker, position_type, comment_num
        FROM {counts} JOIN {_ALERT_SUBSCRIPTIONS} USING (ticker)
        ANTI JOIN ({ALERT_LOG_SUMMARY}) USING (day, analyst, ticker)
        WHERE comment_num >= 5
    )"""


OWED_ALERTS = f"SELECT * EXCLUDE (position_type) FROM {_pending_alerts_sql(_DAILY_COMMENT_COUNTS)}"

MENTION_ALERTS = f"""
SELECT analyst, ticker, position_type, comment_num,
       TIMESTAMP '2021-01-28 23:55:00' AS alert_datetime, first_name, email,
       email IS NOT NULL AS routed
FROM {_pending_alerts_sql(_DAILY_COMMENT_COUNTS)} LEFT JOIN analyst_contacts USING (analyst)
WHERE day = '2021-01-28'
"""

COMMENTS_TO_ALERTS = f"""
WITH counts AS (
    SELECT created_utc::DATE AS day, ticker, count(DISTINCT comment_id) AS comment_num
    FROM {MENTIONS} WHERE created_utc IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (position_type) FROM {_pending_alerts_sql("counts")}
"""

ALERT_EVIDENCE = """
SELECT created_utc::DATE AS day, ticker,
       row_number() OVER (
           PARTITION BY created_utc::DATE, ticker
           ORDER BY submission_ups DESC NULLS LAST, created_utc DESC, comment_id NULLS FIRST,
                    comment_ups NULLS FIRST, comment_author NULLS FIRST,
                    substr(m.comment_body, 1, 100), submission_permalink NULLS FIRST
       )::INT AS evidence_rank,
       comment_id, created_utc, comment_author, substr(m.comment_body, 1, 100) AS comment_body,
       comment_ups, submission_ups, submission_permalink
FROM stored_mentions m WHERE ticker IS NOT NULL AND created_utc IS NOT NULL
QUALIFY evidence_rank <= 10
"""

ALERT_MESSAGES_WITHOUT_HTML = """
SELECT a.*, email, strftime(alert_datetime, '%m/%d/%Y %H:%M:%S') AS as_of_text,
       coalesce((
           SELECT list(full_name
                       ORDER BY submission_ups DESC NULLS LAST, created_utc DESC, full_name)
           FROM stored_mentions m
           WHERE m.ticker = a.ticker AND created_utc BETWEEN alert_datetime::DATE AND alert_datetime
       )[1:10], []) AS evidence_names
FROM (SELECT DISTINCT * FROM alert_log) a JOIN analyst_contacts USING (analyst)
"""

ALERT_SCHEDULE_BACKFILL = f"""
WITH checks AS (
    SELECT day, ticker, day + INTERVAL 5 MINUTE * unnest(range(288)) AS checked_at
    FROM {_DAILY_COMMENT_COUNTS} WHERE comment_num >= 5
), hits AS (
    SELECT day, ticker, checked_at AS alert_datetime, count(DISTINCT comment_id) AS comment_num
    FROM checks JOIN {VALID_MENTIONS} USING (day, ticker) WHERE created_utc <= checked_at
    GROUP BY 1, 2, 3 HAVING comment_num >= 5
    QUALIFY row_number() OVER (PARTITION BY day, ticker ORDER BY checked_at) = 1
)
SELECT day, analyst, ticker, alert_datetime, comment_num FROM hits JOIN {_ALERT_SUBSCRIPTIONS} USING (ticker)
"""

ALERT_LOG_AUDIT = f"""
WITH due AS (
    SELECT day, analyst, ticker, true AS is_due
    FROM {_DAILY_COMMENT_COUNTS} JOIN {_ALERT_SUBSCRIPTIONS} USING (ticker) WHERE comment_num >= 5
)
SELECT day, analyst, ticker, coalesce(comment_num, 0) AS comment_count,
       coalesce(a.log_rows, 0) AS log_rows,
       CASE WHEN is_due IS NULL THEN 'unfounded' WHEN a.log_rows IS NULL THEN 'missed'
            WHEN a.log_rows = 1 THEN 'ok' ELSE 'repeated' END AS finding
FROM (FROM due FULL JOIN ({ALERT_LOG_SUMMARY}) USING (day, analyst, ticker)) a
LEFT JOIN {_DAILY_COMMENT_COUNTS} USING (day, ticker)
"""

ALERT_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT unnest([3, 5, 10, 25, 100, 1000]) AS min_comments, analyst
    FROM (SELECT DISTINCT analyst FROM positions WHERE analyst IS NOT NULL)
), alerts AS (
    SELECT s.*, day, ticker, count(day) OVER (PARTITION BY min_comments, s.analyst, day) AS that_day
    FROM settings s LEFT JOIN (FROM {_DAILY_COMMENT_COUNTS} JOIN {_ALERT_SUBSCRIPTIONS} USING (ticker)) c
        ON c.analyst = s.analyst AND comment_num >= min_comments
)
SELECT min_comments, analyst, count(day) AS alert_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT day) AS day_count, max(that_day) AS busiest_day_alerts
FROM alerts GROUP BY 1, 2
"""

ALERT_FOLLOW_THROUGH = """
WITH nearest AS (
    SELECT alert_datetime, ticker,
           max(process_datetime) FILTER (process_datetime <= alert_datetime) AS before_time,
           min(process_datetime) FILTER (process_datetime > alert_datetime) AS after_time
    FROM alert_log LEFT JOIN order_flow ON symbol = ticker AND buy_order_quantity IS NOT NULL
        AND process_datetime >= alert_datetime - INTERVAL 72 HOUR
        AND process_datetime <= alert_datetime + INTERVAL 72 HOUR
    GROUP BY 1, 2
), buys AS (
    SELECT *,
           (SELECT max(buy_order_quantity) FROM order_flow
            WHERE symbol = ticker AND process_datetime = before_time) AS buys_before,
           (SELECT max(buy_order_quantity) FROM order_flow
            WHERE symbol = ticker AND process_datetime = after_time) AS buys_after
    FROM nearest
)
SELECT *, (buys_after::BIGINT - buys_before) / nullif(buys_before, 0) AS buy_change FROM buys
"""
