"""DuckDB queries for the graph jobs. Recursive CTEs traverse one edge per iteration."""

from buzztape.plans.common_sql import (
    FIRST_DELIVERIES,
    not_in_word_list,
    find_tickers_sql,
)

_REPLY_TREE_CTES = f"""
WITH RECURSIVE comments AS MATERIALIZED {FIRST_DELIVERIES},
trees AS (
    SELECT comment_id, comment_id AS root_id, 0 AS depth,
           coalesce(parent_id = link_id, false) AS reaches_post, []::VARCHAR[] AS ancestors
    FROM comments c WHERE NOT EXISTS (FROM comments p WHERE p.comment_id = c.parent_id)
    UNION ALL
    SELECT c.comment_id, root_id, depth + 1, reaches_post, list_prepend(t.comment_id, ancestors)
    FROM trees t JOIN comments c ON c.parent_id = t.comment_id
)
"""

REPLY_TREE_DEPTH = f"""{_REPLY_TREE_CTES}
SELECT comment_id, root_id, depth, reaches_post FROM comments LEFT JOIN trees USING (comment_id)
"""

REPLY_CASCADE_SIZES = f"""{_REPLY_TREE_CTES}
SELECT ancestor AS comment_id, count(*) FILTER (steps = 1) AS direct_replies,
       count(*) AS descendants, max(steps)::INT AS longest_chain,
       coalesce(sum(comment_score), 0)::BIGINT AS descendant_score
FROM (
    SELECT comment_score, unnest(ancestors) AS ancestor, generate_subscripts(ancestors, 1) AS steps
    FROM trees JOIN comments USING (comment_id)
)
GROUP BY 1
"""

TICKER_CONTEXT_INHERITANCE = f"""
WITH RECURSIVE comments AS MATERIALIZED {FIRST_DELIVERIES},
sources AS MATERIALIZED (
    SELECT comment_id AS source_id, ticker
    FROM {find_tickers_sql("comments", "substr(comment_body, 1, 1000)")}
), heirs AS (
    SELECT DISTINCT source_id AS comment_id, source_id, 0 AS hops FROM sources
    UNION ALL
    SELECT c.comment_id, source_id, hops + 1
    FROM heirs h JOIN comments c ON c.parent_id = h.comment_id
    WHERE c.comment_id NOT IN (SELECT source_id FROM sources)
)
SELECT comment_id, ticker, source_id, hops FROM heirs JOIN sources USING (source_id)
"""

_COMMENT_TICKERS = f"""(
    SELECT *, count(*) OVER (PARTITION BY ticker) AS comments
    FROM (SELECT DISTINCT comment_id, ticker FROM stored_mentions)
    WHERE comment_id IS NOT NULL AND ticker IS NOT NULL AND {not_in_word_list("ticker", "skip_wide")}
)"""

TICKER_CO_MENTIONS = f"""
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_comments,
       a.comments AS comments_a, b.comments AS comments_b,
       count(*) / (a.comments + b.comments - count(*)) AS jaccard
FROM {_COMMENT_TICKERS} a JOIN {_COMMENT_TICKERS} b ON a.comment_id = b.comment_id AND a.ticker < b.ticker
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""

TICKER_COMMUNITIES = f"""
WITH RECURSIVE strong AS MATERIALIZED (
    FROM ({TICKER_CO_MENTIONS}) WHERE 21 * shared_comments >= comments_a + comments_b
), links AS MATERIALIZED (
    SELECT ticker_a AS here, ticker_b AS there FROM strong
    UNION ALL SELECT ticker_b, ticker_a FROM strong
), reached AS (
    SELECT DISTINCT ticker, ticker AS origin FROM {_COMMENT_TICKERS}
    UNION
    SELECT there, origin FROM reached JOIN links ON here = ticker WHERE origin < there
)
SELECT ticker, min(origin) AS community, count(*) OVER (PARTITION BY min(origin)) AS community_size,
       (SELECT count(*) FROM links WHERE here = ticker) AS link_count
FROM reached GROUP BY 1
"""
