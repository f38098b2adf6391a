"""DuckDB queries for the expected output of the streaming jobs after all input is processed."""

from buzztape.plans.comments_sql import FLUSH_ACTION_COUNTS
from buzztape.plans.common_sql import (
    VALID_MENTIONS,
    MENTIONS,
    RECORDS,
    VALID_DELIVERIES,
    action_sums,
)
from buzztape.plans.orders_sql import PARSE_ORDER_TABLE

COMMENT_STREAM_INGEST = f"""
SELECT DISTINCT * EXCLUDE (arrival_seq, parent_id, occurrences, action) FROM {MENTIONS}
"""

STREAM_TICKER_ACTIONS = f"""
SELECT created_utc::DATE AS publish_date, ticker, {action_sums("occurrences")}
FROM {MENTIONS} WHERE created_utc IS NOT NULL
GROUP BY 1, 2
"""

KEYED_EVENTS_WITHOUT_VALUE = f"""
SELECT arrival_seq, parent_id AS event_key, comment_id, comment_body, comment_permalink,
       date_trunc('second', created_utc) AS created_utc, submission_id, submission_body
FROM {RECORDS}
"""

ORDERED_EVENTS_WITHOUT_SHARDS = f"""
SELECT arrival_seq, parent_id AS event_key, row_number() OVER per_key AS key_position,
       lag(arrival_seq) OVER per_key AS previous_seq, comment_id, comment_body, submission_id
FROM {RECORDS}
WINDOW per_key AS (PARTITION BY parent_id ORDER BY arrival_seq)
"""

STREAM_COLLECTOR_FLUSHES = f"""
WITH numbered AS MATERIALIZED (
    SELECT arrival_seq, (row_number() OVER (ORDER BY arrival_seq) + 99) // 100 AS flush_no
    FROM {VALID_DELIVERIES}
), sizes AS MATERIALIZED (
    SELECT flush_no, count(*)::INT AS deliveries, max(arrival_seq) AS last_seq
    FROM numbered GROUP BY 1
), stored AS (
    SELECT flush_no, created_utc::DATE AS publish_date, ticker, count(*) AS mention_rows
    FROM (SELECT DISTINCT * EXCLUDE (arrival_seq, parent_id, occurrences, action)
          FROM {MENTIONS} JOIN numbered USING (arrival_seq))
    WHERE flush_no IN (SELECT flush_no FROM sizes WHERE deliveries = 100)
    GROUP BY 1, 2, 3
)
SELECT flush_no, publish_date, ticker, deliveries, last_seq,
       coalesce(mention_rows, 0) AS mention_rows, put_count, call_count, pump_count, dump_count
FROM sizes LEFT JOIN stored USING (flush_no)
LEFT JOIN ({FLUSH_ACTION_COUNTS}) USING (flush_no, publish_date, ticker)
"""

STREAM_DAILY_CLOSE = f"""
SELECT booked_on, day, ticker, count(*) FILTER (is_new) AS new_comments,
       count(*) - new_comments AS repeats,
       (sum(new_comments) OVER (PARTITION BY day, ticker ORDER BY booked_on))::BIGINT AS post_count,
       booked_on > day AND new_comments > 0 AS is_correction
FROM (
    SELECT (received_at - INTERVAL 8 HOUR)::DATE AS booked_on, created_utc::DATE AS day, ticker,
           row_number() OVER (PARTITION BY day, ticker, comment_id ORDER BY booked_on) = 1 AS is_new
    FROM {MENTIONS} JOIN (SELECT arrival_seq, received_at FROM forum_comments) USING (arrival_seq)
    WHERE comment_id IS NOT NULL AND created_utc IS NOT NULL
)
GROUP BY 1, 2, 3
"""

COMMENT_VERSIONS = f"SELECT DISTINCT full_name, comment_body FROM {VALID_DELIVERIES}"

COMMENT_STATE_UPSERT = f"""
SELECT s.full_name, l.comment_id, l.comment_author, l.comment_body, l.comment_score,
       first_seq, last_seq, deliveries, l.comment_body <> f.comment_body AS edited
FROM (
    SELECT full_name, min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq,
           count(*) AS deliveries
    FROM {VALID_DELIVERIES} GROUP BY 1
) s
JOIN forum_comments f ON f.arrival_seq = first_seq
JOIN forum_comments l ON l.arrival_seq = last_seq
"""

STREAM_PARENT_JOIN = f"""
SELECT c.arrival_seq, p.arrival_seq AS parent_seq, c.comment_id, c.parent_id,
       p.comment_ups AS submission_ups, substr(p.comment_body, 1, 1000) AS submission_body
FROM {VALID_DELIVERIES} c LEFT JOIN {VALID_DELIVERIES} p ON p.comment_id = c.parent_id
    AND p.received_at BETWEEN c.received_at - INTERVAL 24 HOUR AND c.received_at + INTERVAL 1 HOUR
"""

STREAM_DISTINCT_COMMENTS = f"""
SELECT day, ticker, count(DISTINCT comment_id) AS comment_count,
       count(DISTINCT comment_author) AS author_count,
       min(created_utc) AS first_comment_at, max(created_utc) AS last_comment_at
FROM {VALID_MENTIONS} GROUP BY 1, 2
"""

STREAM_MENTION_VELOCITY = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ticker,
       count(DISTINCT comment_id) AS comment_count
FROM (
    SELECT ticker, comment_id,
           time_bucket(INTERVAL 5 MINUTE, created_utc) - INTERVAL 5 MINUTE * unnest(range(12))
               AS window_start
    FROM {VALID_MENTIONS}
)
GROUP BY 1, 2, 3 HAVING comment_count >= 5
"""

STREAM_TICKER_BURSTS = f"""
WITH gaps AS (
    SELECT *, created_utc > lag(created_utc) OVER (PARTITION BY ticker ORDER BY created_utc)
                            + INTERVAL 30 MINUTE AS after_silence
    FROM (SELECT DISTINCT ticker, comment_id, created_utc FROM {VALID_MENTIONS})
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY ticker ORDER BY created_utc)
              AS burst
    FROM gaps
)
SELECT ticker, min(created_utc) AS burst_start, max(created_utc) AS burst_end,
       count(*) AS mention_count
FROM numbered GROUP BY ticker, burst HAVING mention_count >= 5
"""

STREAM_ALERT_EVIDENCE = f"""
SELECT day, ticker,
       row_number() OVER (
           PARTITION BY day, ticker
           ORDER BY submission_ups DESC NULLS LAST, created_utc DESC, comment_id
       )::INT AS evidence_rank,
       comment_id, submission_ups, created_utc
FROM (
    SELECT day, ticker, comment_id, max(submission_ups) AS submission_ups,
           max(created_utc) AS created_utc
    FROM {VALID_MENTIONS} GROUP BY 1, 2, 3
)
QUALIFY evidence_rank <= 10
"""

STREAM_ORDER_BOARD = f"""
SELECT symbol, process_datetime, page_id, order_rank, buy_order_quantity, sell_order_quantity
FROM ({PARSE_ORDER_TABLE}) WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY process_datetime DESC, page_id, row_no) = 1
"""
