"""DuckDB queries for the dashboard tables. Joins fan out before aggregation, as in a BI tool."""

from buzztape.plans.common_sql import VALID_ROLLUP, TYPED_ROLLUP, digits

_JOINED_RECORDS = f"""
    order_flow FULL JOIN {TYPED_ROLLUP} ON symbol = ticker AND process_datetime::DATE = day
"""


def _unique_value_or_null(value: str) -> str:
    return f"CASE WHEN count(DISTINCT {value}) = 1 THEN min({value}) END"


FLOW_VS_MENTIONS = f"""
SELECT day, ticker, {_unique_value_or_null(digits("order_rank"))} AS order_rank,
       {_unique_value_or_null("buy_order_quantity")} AS buy_order_quantity,
       {_unique_value_or_null("sell_order_quantity")} AS sell_order_quantity,
       sum(post_count)::BIGINT AS post_count, sum(call_count)::BIGINT AS call_count,
       sum(put_count)::BIGINT AS put_count, count(*) AS record_count
FROM {_JOINED_RECORDS} WHERE day >= '2020-12-16'
GROUP BY 1, 2
"""

DASHBOARD_YEARLY_MEASURES = f"""
SELECT year(coalesce(process_datetime::DATE, day))::INT AS calendar_year,
       coalesce(symbol, ticker) AS symbol, count(*) AS record_count,
       count(order_rank) AS ranked_records, count(DISTINCT post_count) AS distinct_post_counts,
       sum(buy_order_quantity)::BIGINT AS buy_total, sum(sell_order_quantity)::BIGINT AS sell_total,
       sum(put_count)::BIGINT AS put_total, sum(call_count)::BIGINT AS call_total
FROM {_JOINED_RECORDS}
GROUP BY 1, 2
"""

FLOW_MENTION_COVERAGE = f"""
SELECT day, symbol,
       CASE WHEN count(is_flow) = 0 THEN 'mentions_only'
            WHEN count(is_flow) = count(*) THEN 'flow_only' ELSE 'both' END AS coverage,
       count(is_flow) AS flow_rows, count(*) - count(is_flow) AS rollup_rows,
       sum(post_count)::BIGINT AS post_count, sum(buy_order_quantity)::BIGINT AS buy_total,
       sum(sell_order_quantity)::BIGINT AS sell_total
FROM (
    SELECT *, process_datetime::DATE AS day, true AS is_flow
    FROM order_flow WHERE symbol IS NOT NULL
    UNION ALL BY NAME SELECT day, ticker AS symbol, post_count FROM {VALID_ROLLUP}
)
GROUP BY 1, 2
"""
