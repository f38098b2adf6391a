"""DuckDB query for the nightly pipeline: the four reports over the refreshed rollup."""

from buzztape.plans.common_sql import VALID_ROLLUP
from buzztape.plans.dashboard_sql import FLOW_VS_MENTIONS
from buzztape.plans.upkeep_sql import DAILY_ROLLUP_FROM_COMMENTS
from buzztape.plans.weekly_sql import (
    MENTIONS_BY_GROWTH,
    MENTIONS_BY_PORTFOLIO,
    WEEKLY_MENTIONS,
)

NIGHTLY_REPORT_REFRESH = f"""
WITH continued AS MATERIALIZED (
    SELECT day, ticker, sum(COLUMNS('_count$'))::BIGINT FROM {VALID_ROLLUP}
    WHERE day < '2021-01-04' GROUP BY 1, 2
    UNION ALL FROM ({DAILY_ROLLUP_FROM_COMMENTS}) WHERE day >= '2021-01-04'
)
SELECT report, segment, position_type, analyst, day,
       * EXCLUDE (report, segment, position_type, analyst, day)
FROM (
    WITH mention_rollup AS (
        SELECT day::VARCHAR AS stock_match_date, ticker, post_count::VARCHAR AS post_count,
               author_count::VARCHAR AS author_count, NULL::VARCHAR AS avg_sentiment_score,
               put_count, call_count, pump_count, dump_count
        FROM continued
    )
    SELECT 'weekly_mentions' AS report, * FROM ({WEEKLY_MENTIONS})
    UNION ALL BY NAME SELECT 'mentions_by_growth' AS report, * FROM ({MENTIONS_BY_GROWTH})
    UNION ALL BY NAME SELECT 'mentions_by_portfolio' AS report, * FROM ({MENTIONS_BY_PORTFOLIO})
    UNION ALL BY NAME SELECT 'flow_vs_mentions' AS report, * FROM ({FLOW_VS_MENTIONS})
)
"""
