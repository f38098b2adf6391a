"""Tests for physical plan properties that determine how jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from buzztape.operators import comments as comment_operators
from buzztape.plans import alerts, comments, dashboard, hot_posts, orders, weekly
from buzztape.sources.tables import read_table
from tests.compare import assert_rows
from tests.helpers import delivery, get_physical_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize(
    ("job", "table", "pushed", "unread"),
    [
        (orders.weekly_order_flow, "order_flow", "process_datetime", "news_title"),
        (weekly.weekly_mentions, "mention_rollup", "stock_match_date", "author_count"),
        (
            weekly.mentions_by_growth,
            "mention_rollup",
            "stock_match_date",
            "avg_sentiment_score",
        ),
        (
            weekly.mentions_by_portfolio,
            "mention_rollup",
            "stock_match_date",
            "company_name",
        ),
    ],
)
def test_weekly_reports_scan_once_with_pushdown_and_column_pruning(
    spark, sample_dir, job, table, pushed, unread
):
    (scan,) = find_table_scans(get_physical_plan(job(spark, sample_dir)), table)
    assert f"GreaterThanOrEqual({pushed},2021-01-18" in scan
    assert unread not in scan


@pytest.mark.parametrize(
    "job",
    [
        comments.ticker_actions,
        comments.ambiguous_symbol_audit,
        hot_posts.hot_post_mentions,
        alerts.comments_to_alerts,
    ],
)
def test_text_is_tokenised_once_without_python_udfs(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("job", [alerts.alert_evidence, alerts.alert_messages])
def test_top_comments_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"row_number\(\), 10, Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        comments.extract_mentions,
        alerts.alert_follow_through,
        alerts.alert_threshold_sweep,
        dashboard.dashboard_yearly_measures,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(job(spark, sample_dir))
    )


def test_parent_lookup_is_computed_once_with_hot_keys(large_spark, sample_dir):
    plan = get_physical_plan(comments.comment_payloads(large_spark, sample_dir))
    assert len(find_table_scans(plan, "forum_comments")) == 2


@pytest.mark.parametrize(
    ("limit", "kept"), [(3, [3, 5, 70]), (2, [*range(8), *range(64, 72)])]
)
def test_parent_scan_is_filtered_when_ids_exceed_broadcast_limit(
    large_spark, tables, monkeypatch, limit, kept
):
    monkeypatch.setattr(comment_operators, "MAX_STRETCHES", limit)
    data_dir = tables(forum_comments=[delivery(seq) for seq in range(100)])
    replies = large_spark.createDataFrame(["3", "5", "5", "70", "post", None], "string")
    archive = read_table(large_spark, data_dir, "forum_comments")
    filtered_df = comment_operators.filter_to_parents(
        archive, replies.toDF("parent_id")
    )
    assert_rows(filtered_df.select("arrival_seq"), [(seq,) for seq in kept])
    nodes = get_physical_plan(filtered_df).split("\n\n")
    exchanges = [node for node in nodes if re.match(r"\S+ Exchange", node)]
    assert exchanges and not any("comment_body" in node for node in exchanges)
