"""Tests for jobs that persist tables: chaining, reruns with empty output and crash recovery."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from buzztape.plans import hot_posts, nightly, upkeep, weekly
from buzztape.sources import rewrites
from buzztape.sources.tables import TABLE_SETTING_PREFIX
from tests.compare import assert_rows
from tests.helpers import (
    NOON,
    delivery,
    to_epoch_seconds,
    make_listings,
    get_physical_plan,
    settings,
)

YESTERDAY = NOON - timedelta(days=1)


def list_files(directory: Path) -> set[Path]:
    part_files = set(directory.rglob("part-*"))
    assert part_files
    return part_files


def test_weekly_report_reads_rollup_built_from_comments(spark, sample_dir, tmp_path):
    upkeep.daily_rollup_from_comments(spark, sample_dir, output_dir=str(tmp_path))
    with settings(spark, {f"{TABLE_SETTING_PREFIX}mention_rollup": str(tmp_path)}):
        report = weekly.weekly_mentions(spark, sample_dir)
    expected = weekly.comments_to_weekly_report(spark, sample_dir).collect()
    assert expected
    assert_rows(report, expected)
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(report)


def test_rebuilding_day_without_mentions_clears_its_partition(spark, tables, tmp_path):
    def build_rollup(body, day):
        comments = [
            delivery(1, "AB", created_epoch=to_epoch_seconds(YESTERDAY)),
            delivery(2, body),
        ]
        data_dir = tables(forum_comments=comments, ticker_listings=make_listings("AB"))
        return upkeep.daily_rollup_from_comments(
            spark, data_dir, day, str(tmp_path)
        ).select("day")

    build_rollup("AB", None)
    yesterday_files = list_files(tmp_path / f"day={YESTERDAY.date()}")
    assert_rows(build_rollup("nothing", NOON.date()), [(YESTERDAY.date(),)])
    assert yesterday_files <= list_files(tmp_path)
    assert build_rollup("AB", NOON.date()).count() == 2
    assert_rows(build_rollup("nothing", None), [(YESTERDAY.date(),)])


def test_empty_export_rerun_clears_only_its_partition(spark, tables, tmp_path):
    def export(*runs):
        post = {"board": "b", "item_id": "k", "created_epoch": to_epoch_seconds(NOON)}
        data_dir = tables(
            hot_listings=[
                post | {"run_at": run_at, "hot_rank": rank} for run_at, rank in runs
            ]
        )
        return hot_posts.hot_posts_daily_export(
            spark, data_dir, output_dir=str(tmp_path)
        )

    assert export((YESTERDAY, 1), (NOON, 1)).count() == 2
    yesterday_files = list_files(tmp_path / "run_folder=2021-01-27-12-00-00")
    assert_rows(export((NOON, 11)).select("run_folder"), [("2021-01-27-12-00-00",)])
    assert yesterday_files <= list_files(tmp_path)


def test_corrected_row_is_removed_from_quarantine(spark, tables, tmp_path):
    row = {"stock_match_date": "2021-01-28", "ticker": "AB"}
    for load_id, post_count in (
        ("other", "nan"),
        ("../mine", "1,204"),
        ("../mine", "1204"),
    ):
        data_dir = tables(mention_rollup=[row | {"post_count": post_count}])
        upkeep.rollup_typed_load(spark, data_dir, load_id, str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("batch_id"), [("other",)]
    )
    rollup_options = weekly.RollupOptions(f"{tmp_path}/typed")
    report = weekly.weekly_mentions(spark, tables(), options=rollup_options)
    assert_rows(report.select("post_count"), [(1204,)])


def test_nightly_job_overwrites_single_day_from_either_source(spark, tables, tmp_path):
    def refresh(data_dir, day):
        options = {
            "changeover": NOON.date(),
            "output_dir": str(tmp_path),
            "table_prefix": "trial_",
        }
        nightly.nightly_report_refresh(spark, data_dir, day=day, **options)
        return spark.table("trial_weekly_mentions").select("post_count")

    history = [
        {
            "stock_match_date": f"2021-01-{day}",
            "ticker": "AB",
            "post_count": str(post_count),
        }
        for day, post_count in ((26, 20), (27, 300), (28, 4000))
    ]
    comments = [delivery(1, "AB")]
    full_data_dir = tables(
        mention_rollup=history,
        forum_comments=comments,
        ticker_listings=make_listings("AB"),
    )
    assert_rows(refresh(full_data_dir, None), [(321,)])
    assert_rows(refresh(tables(), NOON.date()), [(320,)])
    assert_rows(refresh(tables(), date(2021, 1, 27)), [(20,)])


def test_first_nightly_run_backfills_history_and_late_comments_update_it(
    spark, tables, tmp_path
):
    def refresh(comments, day):
        history = [
            {"stock_match_date": "2021-01-22", "ticker": "AB", "post_count": "20"}
        ]
        data_dir = tables(
            mention_rollup=history,
            forum_comments=comments,
            ticker_listings=make_listings("AB"),
        )
        options = {"output_dir": str(tmp_path), "table_prefix": "late_"}
        nightly.nightly_report_refresh(
            spark, data_dir, None, date(2021, 1, 25), day, **options
        )
        return spark.table("late_weekly_mentions").select("post_count")

    def created_on(day):
        return {"created_epoch": to_epoch_seconds(datetime(2021, 1, day))}

    orphan = delivery(
        1, parent_id="p", received_at=datetime(2021, 1, 26, 12), **created_on(26)
    )
    assert_rows(refresh([orphan], YESTERDAY.date()), [(20,)])
    parent = delivery(2, "AB", comment_id="p", **created_on(25))
    assert_rows(refresh([orphan, parent], NOON.date()), [(22,)])


def test_purge_recovers_without_data_loss_and_erases_deleted_content(
    spark, tables, tmp_path, monkeypatch
):
    comments = [
        delivery(1, "regretted words", comment_author="someone"),
        delivery(2, parent_id="1", created_epoch=None),
        delivery(3, created_epoch=to_epoch_seconds(datetime(2021, 1, 9))),
        delivery(4, "[removed]", comment_id="1", full_name=None),
    ]
    data_dir = tables(forum_comments=comments)

    def truncate_partition_and_fail(df, path, column):
        df.drop(column).limit(0).write.parquet(f"{path}/day={NOON.date()}", "overwrite")
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(rewrites, "replace_partitions", truncate_partition_and_fail)
        upkeep.deleted_comment_purge(spark, data_dir, str(tmp_path))
    purged_df = upkeep.deleted_comment_purge(spark, data_dir, str(tmp_path))
    assert_rows(
        purged_df.select(
            "comment_author", "comment_body", "submission_body", "purge_action"
        ),
        [
            (None, "[deleted]", None, "own"),
            (None, "hello", "[deleted]", "parent"),
            (None, "hello", None, "none"),
        ],
    )
    files = list_files(tmp_path)
    assert not any(b"regretted" in file.read_bytes() for file in files)
    upkeep.deleted_comment_purge(spark, data_dir, str(tmp_path))
    assert list_files(tmp_path) == files
