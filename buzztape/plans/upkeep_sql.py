"""DuckDB reference queries for the jobs that maintain the rollup and mention tables."""

from buzztape.plans.common_sql import (
    VALID_MENTIONS,
    VALID_ROLLUP,
    MENTIONS,
    RECORDS,
    TYPED_ROLLUP,
    action_sums,
)

DAILY_ROLLUP_FROM_COMMENTS = f"""
SELECT created_utc::DATE AS day, ticker, count(DISTINCT comment_id) AS post_count,
       count(DISTINCT comment_author) AS author_count, {action_sums("occurrences")}
FROM {MENTIONS} WHERE created_utc IS NOT NULL
GROUP BY 1, 2
"""

ROLLUP_TYPED_LOAD = rf"""
SELECT day, ticker, post_count, author_count,
       CASE WHEN regexp_full_match(score_text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(score_text AS DOUBLE) END AS avg_sentiment_score,
       put_count, call_count, pump_count, dump_count,
       CASE WHEN day IS NULL THEN 'bad_date' WHEN ticker IS NULL THEN 'no_ticker'
            WHEN post_text IS NOT NULL AND post_count IS NULL THEN 'bad_count'
            WHEN author_text IS NOT NULL AND author_count IS NULL THEN 'bad_count'
            ELSE 'ok' END AS load_status
FROM {TYPED_ROLLUP}
"""

ROLLUP_UPSERT = f"""
WITH target AS (
    SELECT day, ticker, sum(COLUMNS('_count$'))::BIGINT, true AS known
    FROM {VALID_ROLLUP} GROUP BY 1, 2
), recount AS (
    SELECT day, ticker, count(DISTINCT comment_id) AS posts,
           count(DISTINCT comment_author) AS authors
    FROM {VALID_MENTIONS} GROUP BY 1, 2
)
SELECT day, ticker, coalesce(posts, post_count) AS post_count,
       coalesce(authors, author_count) AS author_count,
       put_count, call_count, pump_count, dump_count,
       CASE WHEN posts IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted'
       END AS merge_action
FROM target FULL JOIN recount USING (day, ticker)
"""

MENTION_TABLE_COMPACTION = """
SELECT created_utc::DATE AS day, ticker, count(*) AS rows_before, count(DISTINCT m) AS rows_after,
       count(DISTINCT comment_id) AS comment_count
FROM stored_mentions m GROUP BY 1, 2
"""

DELETED_COMMENT_PURGE = f"""
WITH withdrawn AS (
    SELECT id FROM (
        SELECT comment_id AS id, comment_body AS body FROM forum_comments
        UNION ALL SELECT c.item_id, c.body FROM (SELECT unnest(comments) AS c FROM hot_listings)
    ) WHERE id IS NOT NULL AND body IN ('[deleted]', '[removed]')
), marked AS (
    SELECT *, comment_id IN (FROM withdrawn) AS own, submission_id IN (FROM withdrawn) AS parent
    FROM {RECORDS}
)
SELECT arrival_seq, comment_id, created_utc, if(own, NULL, comment_author) AS comment_author,
       if(own, '[deleted]', comment_body) AS comment_body, comment_score, submission_id,
       if(parent, '[deleted]', submission_body) AS submission_body,
       CASE WHEN own AND parent THEN 'both' WHEN own THEN 'own' WHEN parent THEN 'parent'
            ELSE 'none' END AS purge_action
FROM marked
"""
