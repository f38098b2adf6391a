"""DuckDB queries for the batch jobs over raw comments."""

from buzztape.plans.common_sql import (
    LOCAL_TIME,
    MENTIONS,
    RECORDS,
    TOKEN_PATTERN,
    VALID_DELIVERIES,
    action_sums,
    folded,
)

COMMENT_PAYLOADS = f"SELECT * EXCLUDE (parent_id) FROM {RECORDS}"

COMMENT_FIELD_AUDIT = f"""
SELECT received_at::DATE AS day, count(*) AS deliveries, count(*) FILTER (NOT kept) AS dropped,
       count(*) FILTER (kept AND comment_id IS NULL) AS no_id,
       count(*) FILTER (kept AND comment_author IS NULL) AS no_author,
       count(*) FILTER (kept AND created_epoch IS NULL) AS no_time,
       count(*) FILTER (kept AND length(comment_body) > 1000) AS cut_bodies,
       count(*) FILTER (kept AND seen_before) AS redelivered,
       count(*) FILTER (kept AND parent_id IS NOT NULL AND parent_id IS DISTINCT FROM link_id
                        AND NOT has_parent) AS orphans
FROM (
    SELECT *, full_name IS NOT NULL AND comment_body IS NOT NULL AS kept,
           EXISTS (FROM {VALID_DELIVERIES} v WHERE v.full_name = c.full_name AND v.arrival_seq < c.arrival_seq)
               AS seen_before,
           EXISTS (FROM {VALID_DELIVERIES} v WHERE v.comment_id = c.parent_id) AS has_parent
    FROM forum_comments c
)
GROUP BY 1
"""

EXTRACT_MENTIONS = f"""
SELECT arrival_seq, ticker, comment_id, created_utc, occurrences FROM {MENTIONS}
"""

TICKER_ACTIONS = f"""
SELECT publish_date, ticker, {action_sums("occurrences - (turn = 1)::INT")}
FROM (
    SELECT *, created_utc::DATE AS publish_date,
           row_number() OVER (PARTITION BY created_utc::DATE, ticker ORDER BY arrival_seq) AS turn
    FROM {MENTIONS} WHERE created_utc IS NOT NULL
)
GROUP BY 1, 2
"""

ACTION_WORD_AUDIT = f"""
WITH placed AS (
    SELECT ticker, action, occurrences,
           regexp_extract_all(concat_ws(' ', submission_body, comment_body), '{TOKEN_PATTERN}') AS words,
           list_position(words, ticker) AS place
    FROM {MENTIONS} WHERE action IS NOT NULL
), traced AS (
    SELECT *, list_filter(
        [words[place + 1], CASE WHEN place > 1 THEN words[place - 1] END,
         CASE WHEN place > 2 THEN words[place - 2] END],
        lambda near: contains(lower(near), action))[1] AS spelling
    FROM placed
), counted AS (
    SELECT action, upper(spelling) AS word, sum(occurrences)::BIGINT AS occurrences,
           count(DISTINCT ticker) AS tickers
    FROM traced GROUP BY 1, 2
)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY action) AS share,
       regexp_full_match(word, upper(action) || '(S|ED|T?ING)?') AS is_form
FROM counted
"""

FLUSH_ACTION_COUNTS = f"""
WITH flushes AS (
    SELECT * FROM (
        SELECT arrival_seq, (row_number() OVER (ORDER BY arrival_seq) + 99) // 100 AS flush_no
        FROM {VALID_DELIVERIES}
    ) QUALIFY count(*) OVER (PARTITION BY flush_no) = 100
)
SELECT flush_no, publish_date, ticker, {action_sums("occurrences - (turn = 1)::INT")}
FROM (
    SELECT *, created_utc::DATE AS publish_date, row_number() OVER (
        PARTITION BY flush_no, created_utc::DATE, ticker ORDER BY arrival_seq) AS turn
    FROM {MENTIONS} JOIN flushes USING (arrival_seq) WHERE created_utc IS NOT NULL
)
GROUP BY 1, 2, 3
"""

FIRST_TICKER_FALLBACK = f"""
WITH found AS (
    SELECT comment_body, arg_min(word, place) AS word
    FROM (
        SELECT comment_body, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT comment_body, regexp_extract_all(comment_body, '{TOKEN_PATTERN}') AS words
              FROM stored_mentions WHERE ticker IS NULL)
    )
    WHERE word IN (SELECT symbol FROM ticker_listings)
    GROUP BY 1
)
SELECT full_name, created_utc, coalesce(m.ticker, word) AS ticker,
       CASE WHEN m.ticker IS NOT NULL THEN 'stored' WHEN word IS NOT NULL THEN 'text' ELSE 'none'
       END AS ticker_source
FROM stored_mentions m LEFT JOIN found USING (comment_body)
"""

UNLISTED_CASHTAGS = rf"""
SELECT symbol, count(DISTINCT comment_id) AS comment_count,
       count(DISTINCT comment_author) AS author_count,
       min({LOCAL_TIME}) AS first_seen, max({LOCAL_TIME}) AS last_seen
FROM (
    SELECT *, unnest(regexp_extract_all(comment_body, '\$([A-Za-z0-9]+(?:[-.^][A-Za-z0-9])?)', 1))
              AS symbol
    FROM forum_comments WHERE comment_id IS NOT NULL
) ANTI JOIN ticker_listings USING (symbol)
WHERE regexp_full_match(symbol, '[A-Z]{{1,5}}')
GROUP BY 1
"""

AMBIGUOUS_SYMBOL_AUDIT = f"""
WITH bodies AS (
    SELECT regexp_extract_all(arg_min(comment_body, arrival_seq), '{TOKEN_PATTERN}') AS words
    FROM forum_comments WHERE comment_id IS NOT NULL AND comment_body IS NOT NULL
    GROUP BY comment_id
), uses AS (
    SELECT spelling, {folded("spelling")} AS symbol, previous
    FROM (SELECT unnest(words) AS spelling, unnest(list_prepend('', words)) AS previous FROM bodies)
)
SELECT symbol, count(*) FILTER (spelling = symbol) AS exact_uses,
       count(*) FILTER (spelling <> symbol) AS other_uses,
       count(*) FILTER (spelling = symbol AND previous = '$') AS cashtag_uses,
       other_uses / count(*) AS word_share,
       symbol IN (SELECT word FROM word_lists) AS already_listed
FROM uses
WHERE symbol IN (SELECT symbol FROM ticker_listings WHERE regexp_full_match(symbol, '[A-Z]+'))
GROUP BY 1
"""

COMPANY_NAME_MENTIONS = r"""
WITH RECURSIVE companies AS (
    SELECT upper(trim(symbol, ' ')) AS ticker,
           regexp_extract_all(company_name, '[\p{L}\p{Nd}]+') AS words
    FROM ticker_listings WHERE ticker <> ''
), names AS MATERIALIZED (
    SELECT lower(array_to_string(words[:n], ' ')) AS name, n::INT AS word_count, ticker
    FROM (SELECT *, generate_subscripts(words, 1) AS n FROM companies)
    QUALIFY n = len(words) OR count(DISTINCT ticker) OVER (PARTITION BY name) = 1
    UNION SELECT 'restoration hardware', 2, 'RH'
), texts AS (
    SELECT 'comment' AS source, comment_id AS text_key, arg_min(comment_body, arrival_seq) AS text
    FROM forum_comments WHERE comment_id IS NOT NULL AND comment_body IS NOT NULL GROUP BY 2
    UNION SELECT 'headline', news_title, news_title FROM order_flow
    UNION SELECT 'borrow', description, description FROM short_interest
), phrases AS (
    SELECT source, text_key, word_no::INT AS word_no, word_count,
           lower(array_to_string(words[word_no : word_no + word_count - 1], ' ')) AS name
    FROM (SELECT *, generate_subscripts(words, 1) AS word_no
          FROM (SELECT *, regexp_extract_all(text, '[\p{L}\p{Nd}]+') AS words FROM texts)),
         (SELECT DISTINCT word_count FROM names)
), longest AS MATERIALIZED (
    SELECT source, text_key, word_no, ticker, word_count
    FROM phrases JOIN names USING (name, word_count)
    QUALIFY word_count = max(word_count) OVER (PARTITION BY source, text_key, word_no)
), walk(source, text_key, word_no, free_from) AS (
    SELECT DISTINCT source, text_key, 0, 1 FROM longest
    UNION ALL
    SELECT source, text_key, min(l.word_no), arg_min(l.word_no + word_count, l.word_no)
    FROM walk JOIN longest l USING (source, text_key) WHERE l.word_no >= free_from GROUP BY 1, 2
)
SELECT * FROM longest SEMI JOIN walk USING (source, text_key, word_no)
"""
