"""Declared schemas of the input tables. Timestamps have no time zone."""

_LISTING_ITEM = """
    item_id string, full_name string, body string, author string, permalink string,
    likes boolean, ups int, downs int, score int, created_epoch double
"""

SCHEMAS = {
    # The raw comment feed, one row per delivery. arrival_seq is unique; received_at is UTC.
    "forum_comments": """
        arrival_seq bigint, received_at timestamp_ntz, full_name string, comment_id string,
        parent_id string, link_id string, link_title string, comment_body string,
        comment_author string, comment_likes boolean, comment_ups int, comment_downs int,
        comment_score int, created_epoch double, comment_permalink string
    """,
    # The daily fetch of each board's hot posts, with each post's comments as a flat list.
    "hot_listings": f"""
        run_at timestamp_ntz, board string, hot_rank int, {_LISTING_ITEM},
        comments array<struct<{_LISTING_ITEM}>>
    """,
    # One row per delivered comment and ticker. created_utc is local time, despite its name.
    "stored_mentions": """
        comment_id string, ticker string, created_utc timestamp_ntz, full_name string,
        comment_body string, comment_author string, comment_likes boolean, comment_ups int,
        comment_downs int, comment_score int, comment_permalink string, link_title string,
        submission_id string, submission_body string, submission_permalink string,
        submission_ups int, submission_downs int, submission_likes boolean, post_type string,
        stock_label int, stance_label int
    """,
    # Daily counts per ticker, some stored as strings. Rows for one day and ticker are additive.
    "mention_rollup": """
        stock_match_date string, ticker string, post_count string, author_count string,
        avg_sentiment_score string, put_count bigint, call_count bigint, pump_count bigint,
        dump_count bigint, process_date timestamp_ntz, lookback_hours bigint, symbol string,
        company_name string, start_popularity bigint, end_popularity bigint,
        popularity_change double, is_relative boolean
    """,
    # Snapshots of the broker's list of most ordered symbols, in local time.
    "order_flow": """
        process_datetime timestamp_ntz, order_rank string, symbol string, company_name string,
        abs_price_change double, rel_price_change double, buy_order_quantity int,
        buy_ratio double, sell_ratio double, sell_order_quantity int, news_title string,
        new_url string
    """,
    # Fetched pages of that list. page_id is unique; retries share a process_datetime.
    "order_pages": "page_id bigint, process_datetime timestamp_ntz, url string, html string",
    "ticker_listings": "symbol string, company_name string, source_file string",
    "positions": "securityid string, analyst string, position_type string",
    "short_interest": """
        bbg string, sedol string, description string, utilization_band string,
        demand_1d_pct double, demand_1w_pct double, demand_1m_pct double, demand_3m_pct double,
        demand_ytd_pct double
    """,
    "alert_log": """
        alert_datetime timestamp_ntz, analyst string, position_type string, ticker string,
        comment_num int
    """,
    "analyst_contacts": "analyst string, first_name string, email string",
    "word_lists": "list_name string, word string",
}

# Schema of the rollup written by this library's jobs. Unpopulated columns are read as null.
TYPED_ROLLUP_SCHEMA = """
    day date, ticker string, post_count bigint, author_count bigint, avg_sentiment_score double,
    put_count bigint, call_count bigint, pump_count bigint, dump_count bigint,
    process_date timestamp_ntz, start_popularity bigint, end_popularity bigint,
    popularity_change double
"""
