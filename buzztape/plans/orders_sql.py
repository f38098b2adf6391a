"""DuckDB queries for the order jobs. The HTML regexes support well-formed pages only."""

from buzztape.plans.common_sql import (
    relative_change,
    digits,
    hundredths,
    not_in_word_list,
)

_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "''",
    "&#39;": "''",
    "&amp;": "&",
}


def _regex_extract(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, '(?s){pattern}', 1)[1]"


def _extract_text(markup: str) -> str:
    text = f"regexp_replace({markup}, '</?[a-z][^>]*>', '', 'g')"
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, '{entity}', '{character}')"
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _extract_span_text(cell_index: int) -> str:
    return _extract_text(
        _regex_extract(f"cells[{cell_index}]", "<span[^>]*>(.*?)</span>")
    )


def _extract_attribute(cell_index: int, tag: str, attribute: str) -> str:
    element = _regex_extract(f"cells[{cell_index}]", rf"(<{tag}\b[^>]*>)")
    return _extract_text(
        _regex_extract(element, f""" {attribute}=("[^"]*"|''[^'']*'')""") + "[2:-2]"
    )


def _parse_decimal(text: str) -> str:
    return f"try_cast({_regex_extract(text, '^([+-]?[0-9]*[.]?[0-9]*)$')} AS DOUBLE)"


def _parse_quantity(cell_index: int) -> str:
    without_commas = f"replace({_extract_span_text(cell_index)}, ',', '')"
    return f"try_cast({_regex_extract(without_commas, '^([+-]?[0-9]+)$')} AS BIGINT)"


_TABLE = _regex_extract(
    "html", """<table[^>]* id=["'']topOrdersTable["''](.*?)</table>"""
)
_BODY = _regex_extract(_TABLE, "<tbody[^>]*>(.*?)</tbody>")
_ROWS = f"regexp_extract_all({_BODY}, '(?s)<tr[^>]*>(.*?)</tr>', 1)"
_BUY_SELL_SPLIT = _extract_attribute(6, "img", "title")

PARSE_ORDER_TABLE = f"""
SELECT page_id, row_no::INT AS row_no, process_datetime, {_extract_span_text(1)} AS order_rank,
       {_extract_span_text(2)} AS symbol, {_extract_text("cells[3]")} AS company_name,
       {_parse_decimal(_extract_span_text(4))} AS abs_price_change,
       {_parse_decimal(_regex_extract(_extract_text("cells[4]"), "[(](.*)%[)]"))} / 100 AS rel_price_change,
       {_parse_quantity(5)} AS buy_order_quantity,
       {_parse_decimal(_regex_extract(_BUY_SELL_SPLIT, "^(.*)% Buys"))} / 100 AS buy_ratio,
       {_parse_decimal(_regex_extract(_BUY_SELL_SPLIT, ", (.*)% Sells"))} / 100 AS sell_ratio,
       {_parse_quantity(7)} AS sell_order_quantity, {_extract_attribute(8, "a", "title")} AS news_title,
       'https://broker.example' || {_extract_attribute(8, "a", "href")} AS new_url
FROM (
    SELECT page_id, process_datetime, generate_subscripts(table_rows, 1) AS row_no,
           regexp_extract_all(unnest(table_rows), '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM (SELECT page_id, process_datetime, {_ROWS} AS table_rows FROM order_pages)
)
"""

ORDER_PAGE_HEALTH = f"""
SELECT process_datetime, count(*) AS attempts, count(*) - count(row_count) AS failed_attempts,
       count(DISTINCT html) AS distinct_pages, coalesce(max(row_count), 0)::INT AS most_rows,
       CASE WHEN most_rows > 0 THEN 'ok' WHEN failed_attempts = attempts THEN 'failed' ELSE 'empty'
       END AS run_status,
       min(page_id) FILTER (row_count > 0) AS first_good_page
FROM (SELECT *, len({_ROWS}) AS row_count FROM order_pages)
GROUP BY 1
"""

_VALIDATED_ROWS = f"""(
    SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY process_datetime, symbol, fault ORDER BY page_id, row_no
    ) > 1 THEN 'repeat' END) AS reason
    FROM (
        SELECT *, CASE
            WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN length(order_rank) > 10 OR length(symbol) > 20 OR length(company_name) > 100
                OR length(news_title) > 500 OR length(new_url) > 1000 THEN 'too_long'
            WHEN buy_order_quantity NOT BETWEEN -2147483648 AND 2147483647
                OR sell_order_quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
            WHEN EXISTS (FROM order_flow f WHERE f.process_datetime = p.process_datetime
                                             AND f.symbol = p.symbol) THEN 'already_stored'
        END AS fault
        FROM ({PARSE_ORDER_TABLE}) p
    )
)"""

ORDER_ROW_QUARANTINE = f"""
SELECT page_id, row_no, process_datetime, symbol, reason FROM {_VALIDATED_ROWS} WHERE reason IS NOT NULL
"""

ORDER_LOAD_LEDGER = f"""
WITH judged AS MATERIALIZED (SELECT *, process_datetime::DATE AS day FROM {_VALIDATED_ROWS})
SELECT day, count(*) AS parsed_rows,
       count(*) FILTER (reason NOT IN ('already_stored', 'repeat')) AS rejected_rows,
       count(*) FILTER (reason IN ('already_stored', 'repeat')) AS skipped_rows,
       count(*) FILTER (reason IS NULL) AS appended_rows,
       (SELECT count(*) FROM order_flow f WHERE f.process_datetime::DATE = day
        AND f.process_datetime BETWEEN (SELECT min(process_datetime) FROM judged)
                                   AND (SELECT max(process_datetime) FROM judged)) AS keys_checked
FROM judged GROUP BY day
"""

_APPENDED_ROWS = f"""(
    SELECT * EXCLUDE (page_id, row_no, reason) REPLACE (
        buy_order_quantity::INT AS buy_order_quantity,
        sell_order_quantity::INT AS sell_order_quantity)
    FROM {_VALIDATED_ROWS} WHERE reason IS NULL
)"""

ORDER_PAGES_LOAD = (
    f"SELECT * FROM order_flow UNION ALL BY NAME SELECT * FROM {_APPENDED_ROWS}"
)

_THIS_WEEK = "process_datetime > '2021-01-25'"
_LAST_WEEK = "process_datetime >= '2021-01-18' AND process_datetime < '2021-01-25'"


def _weekly_report(table: str) -> str:
    totals = f"""
        SELECT symbol, sum({digits("order_rank")}) AS ranks,
               count({digits("order_rank")}) AS ranked,
               sum(buy_order_quantity)::BIGINT AS buys, sum(sell_order_quantity)::BIGINT AS sells,
               {hundredths("buys", "sells")} AS ratio
        FROM {table}
    """
    return f"""
    SELECT symbol, (c.ranks // c.ranked)::INT AS average_rank,
           {relative_change("c.ranks * p.ranked", "p.ranks * c.ranked")} AS wow_rank_change,
           c.buys AS total_weekly_buy, {relative_change("c.buys", "p.buys")} AS wow_buy_change,
           c.sells AS total_weekly_sell, {relative_change("c.sells", "p.sells")} AS wow_sell_change,
           c.buys + c.sells AS total_weekly_order,
           {relative_change("c.buys + c.sells", "p.buys + p.sells")} AS wow_total_order_change,
           c.ratio::DOUBLE / 100 AS buy_sell_ratio,
           {relative_change("c.ratio", "p.ratio")} AS wow_buy_sell_ratio_change
    FROM ({totals} WHERE {_THIS_WEEK} GROUP BY 1) c
    LEFT JOIN ({totals} WHERE {_LAST_WEEK} GROUP BY 1) p USING (symbol)
    WHERE symbol IS NOT NULL AND {not_in_word_list("symbol", "skip_funds")}
    """


WEEKLY_ORDER_FLOW = _weekly_report("order_flow")

PAGES_TO_WEEKLY_ORDER_FLOW = f"""
WITH appended AS MATERIALIZED {_APPENDED_ROWS},
extended AS (FROM order_flow UNION ALL BY NAME FROM appended)
SELECT *, (SELECT count(*) FROM appended a
           WHERE a.symbol = r.symbol AND ({_THIS_WEEK} OR {_LAST_WEEK})) AS new_rows
FROM ({_weekly_report("extended")}) r
"""

ORDER_FLOW_BACKFILL = f"""
WITH seen AS (
    SELECT *, process_datetime > as_of - 7 AND process_datetime <= as_of AS is_current,
           process_datetime >= as_of - 14 AND process_datetime < as_of - 7 AS is_previous
    FROM (SELECT *, process_datetime::DATE + unnest(range(16))::INT AS as_of FROM order_flow)
    WHERE symbol IS NOT NULL AND {not_in_word_list("symbol", "skip_funds")}
)
SELECT as_of, symbol, avg({digits("order_rank")}) FILTER (is_current) AS mean_rank,
       sum(buy_order_quantity) FILTER (is_current)::BIGINT AS total_weekly_buy,
       {relative_change("total_weekly_buy", "sum(buy_order_quantity) FILTER (is_previous)")}
           AS wow_buy_change,
       sum(sell_order_quantity) FILTER (is_current)::BIGINT AS total_weekly_sell,
       {relative_change("total_weekly_sell", "sum(sell_order_quantity) FILTER (is_previous)")}
           AS wow_sell_change
FROM seen GROUP BY 1, 2 HAVING bool_or(is_current)
"""

LATEST_ORDER_PER_SYMBOL = """
SELECT symbol, process_datetime, order_rank, company_name, buy_order_quantity, sell_order_quantity
FROM order_flow WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY process_datetime DESC, buy_order_quantity DESC NULLS LAST,
             sell_order_quantity DESC NULLS LAST, order_rank DESC NULLS LAST,
             company_name DESC NULLS LAST
) = 1
"""

ORDER_RANK_STREAKS = f"""
WITH dated AS (
    SELECT symbol, {digits("order_rank")} AS place, process_datetime::DATE AS day,
           dense_rank() OVER (ORDER BY process_datetime::DATE) AS day_no
    FROM order_flow
), on_top AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY symbol ORDER BY day) AS streak
    FROM dated WHERE symbol IS NOT NULL AND place BETWEEN 1 AND 10
)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS streak_days,
       min(place) AS best_rank, max(day) = (SELECT max(day) FROM dated) AS ongoing
FROM on_top GROUP BY symbol, streak
"""

BUY_PRESSURE_PRICE_MOVES = """
WITH closes AS (
    SELECT symbol, process_datetime::DATE AS day, rel_price_change,
           buy_order_quantity::BIGINT AS buys, sell_order_quantity::BIGINT AS sells
    FROM order_flow
    WHERE buys >= 0 AND sells >= 0 AND buys + sells > 0 AND NOT isnan(rel_price_change)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, day
        ORDER BY process_datetime DESC, buys DESC, sells DESC, rel_price_change DESC
    ) = 1
), followed AS (
    SELECT c.buys, c.sells, arg_min(n.rel_price_change, n.day) AS next_change,
           min(n.day) - c.day AS gap
    FROM closes c JOIN closes n ON n.symbol = c.symbol AND n.day > c.day
    GROUP BY c.symbol, c.day, c.buys, c.sells
)
SELECT (least(buys * 10 // (buys + sells), 9) * 10)::INT AS buy_share_from, count(*) AS symbol_days,
       avg(next_change) AS mean_next_change, avg((next_change > 0)::INT) AS rising_share,
       avg(gap) AS mean_gap_days, max(gap)::INT AS max_gap_days
FROM followed GROUP BY 1
"""

HEADLINE_ORDER_LIFT = """
WITH volumes AS (
    SELECT symbol, process_datetime::DATE AS day,
           avg(buy_order_quantity::BIGINT + sell_order_quantity) AS volume
    FROM order_flow GROUP BY 1, 2
), headlines AS (
    SELECT symbol, news_title, min(process_datetime) AS first_seen
    FROM order_flow WHERE symbol IS NOT NULL AND news_title <> '' GROUP BY 1, 2
)
SELECT symbol, news_title, first_seen, max(volume) FILTER (day = first_seen::DATE) AS orders,
       CASE WHEN orders IS NOT NULL
            THEN avg(volume) FILTER (first_seen::DATE - day BETWEEN 1 AND 7) END AS usual_orders,
       orders / nullif(usual_orders, 0) AS order_lift
FROM headlines LEFT JOIN volumes USING (symbol)
GROUP BY 1, 2, 3
"""
