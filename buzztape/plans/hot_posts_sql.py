"""DuckDB queries for the jobs over the daily snapshots of hot posts."""

from buzztape.plans.common_sql import (
    VALID_DELIVERIES,
    find_tickers_sql,
    epoch_to_timestamp,
)

_RUN_FOLDER = "strftime(run_at, '%Y-%m-%d-%H-%M-%S') AS run_folder"
_FIELDS = "item_id, full_name, body, author, permalink, likes, ups, downs, score"

_RECENT_ITEMS = f"""(
    SELECT run_at, post_type, {_FIELDS}, {epoch_to_timestamp("created_epoch")} AS created_utc
    FROM (
        SELECT run_at, hot_rank, 'post' AS post_type, run_at::DATE - INTERVAL 1 DAY AS oldest,
               {_FIELDS}, created_epoch
        FROM hot_listings
        UNION ALL
        SELECT run_at, hot_rank, 'comment', run_at - INTERVAL 24 HOUR,
               unnest(comments, recursive := true)
        FROM hot_listings
    )
    WHERE hot_rank <= 10 AND created_utc >= oldest
)"""

HOT_POSTS_DAILY_EXPORT = (
    f"SELECT DISTINCT {_RUN_FOLDER}, * EXCLUDE (run_at) FROM {_RECENT_ITEMS}"
)

HOT_LISTINGS_JSON_ARCHIVE = f"""
SELECT {_RUN_FOLDER}, board, hot_rank, item_id AS post_id, comment_no::INT AS comment_no,
       item.item_id AS comment_id, item.body AS comment_body, item.ups AS comment_ups
FROM (
    SELECT * EXCLUDE (comments), unnest(comments) AS item,
           generate_subscripts(comments, 1) AS comment_no
    FROM hot_listings
    UNION ALL BY NAME
    SELECT * EXCLUDE (comments) FROM hot_listings WHERE coalesce(len(comments), 0) = 0
)
"""

HOT_POST_MENTIONS = f"""
SELECT run_at, ticker, count(DISTINCT item_id) FILTER (post_type = 'post') AS post_count,
       count(DISTINCT item_id) FILTER (post_type = 'comment') AS comment_count,
       count(DISTINCT author) AS author_count
FROM {find_tickers_sql(_RECENT_ITEMS, "body")}
GROUP BY 1, 2
"""

DUMP_STREAM_RECONCILIATION = f"""
WITH fetched AS (
    SELECT post_id, item.item_id AS id, item.body AS body
    FROM (SELECT item_id AS post_id, unnest(comments) AS item FROM hot_listings)
), checked AS (
    SELECT *, EXISTS (FROM {VALID_DELIVERIES} WHERE comment_id = id) AS streamed,
           EXISTS (FROM {VALID_DELIVERIES} WHERE comment_id = id AND comment_body = body) AS same_text
    FROM fetched
)
SELECT post_id, count(DISTINCT id) AS fetched_comments,
       count(DISTINCT id) FILTER (NOT streamed) AS missed_comments,
       count(DISTINCT id) FILTER (streamed AND body IS NOT NULL AND NOT same_text)
           AS changed_comments,
       missed_comments / nullif(fetched_comments, 0) AS miss_rate
FROM (SELECT DISTINCT item_id AS post_id FROM hot_listings) LEFT JOIN checked USING (post_id)
GROUP BY 1
"""
