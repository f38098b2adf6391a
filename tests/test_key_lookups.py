"""Test that key lookups avoid shuffling stored tables and prune unrelated files."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, format_string, input_file_name, lit

from buzztape.operators.rows import with_prefix_sums
from buzztape.plans import orders, orders_sql
from buzztape.sources import bucketed, sinks
from buzztape.sources.notes import CommitLog
from buzztape.streaming.archive import ParentArchive
from buzztape.streaming.runner import StreamJob
from tests.compare import assert_matches_sql, assert_rows
from tests.feeds import corrupt_parquet_files, restore_files
from tests.helpers import get_physical_plan, settings

PARENT_SCHEMA = "parent_id string, parent_seq bigint"


def parents(spark, start: int, stop: int):
    ids_df = spark.range(start, stop)
    return ids_df.select(format_string("g%04d", "id"), "id").toDF(
        "parent_id", "parent_seq"
    )


def shuffled_scans(plan, shuffled: bool = False) -> dict[str, bool]:
    """Map each leaf of a physical plan to whether its rows pass through an exchange."""
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    if not children:
        return {plan.nodeName(): shuffled}
    shuffled = shuffled or "Exchange" in plan.nodeName()
    return dict(
        leaf for child in children for leaf in shuffled_scans(child, shuffled).items()
    )


@pytest.mark.parametrize("shuffle_partitions", [2, 200])
def test_parent_join_shuffles_only_replies(spark, tmp_path, shuffle_partitions):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    spark.conf.set(bucketed.BUCKETS_SETTING, 4)
    job = StreamJob(spark, str(tmp_path), "")
    job.notes("archive_seen").write(0, 2)
    with bucketed.open_bucketed(
        spark, job.path("archive"), PARENT_SCHEMA, "parent_id"
    ) as table:
        table.add(parents(spark, 0, 5000), 0)
        table.add(parents(spark, 0, 50).withColumn("parent_seq", lit(20)), 1)
        replies_df = spark.createDataFrame(
            enumerate(["g0007", "g0042", "g4999", "post", None]),
            "arrival_seq long, parent_id string",
        )
        joined_df = ParentArchive(job, replies_df, table).attach(replies_df, 0)
        scans = shuffled_scans(
            joined_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        assert [shuffled for name, shuffled in scans.items() if table.name in name] == [
            False
        ]
        assert "GreaterThanOrEqual(parent_id,g4999)" in get_physical_plan(joined_df)
        actual_df = joined_df.select("arrival_seq", "parent_seq")
        assert_rows(actual_df, enumerate([7, 20, 4999, None, None]))
    assert not spark.catalog.tableExists(table.name)


def test_compaction_keeps_each_row_once_and_earlier_snapshots_readable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "FAN_IN", 2)
    path = f"{tmp_path}/a table"
    with settings(spark, {bucketed.BUCKETS_SETTING: "2"}):
        with bucketed.open_bucketed(spark, path, PARENT_SCHEMA, "parent_id") as table:
            for load_id in (0, 1, 2, 3, 3):
                table.add(parents(spark, 100 * load_id, 100 * load_id + 100), load_id)
    with bucketed.open_bucketed(spark, path, PARENT_SCHEMA, "parent_id") as table:
        table.add(parents(spark, 400, 500), 4)
        assert table.buckets == 2
        assert len(set(table.read(5).select(input_file_name()).collect())) == 4
        assert_rows(table.read(3), parents(spark, 0, 300).collect())
        assert_rows(table.read(5, since=3), parents(spark, 300, 500).collect())
        assert_rows(
            table.look_up(parents(spark, 95, 700), 5), parents(spark, 95, 500).collect()
        )


def test_single_day_load_prunes_other_partitions_and_matches_sql(
    spark, sample_dir, tmp_path
):
    def load_day(day):
        return orders.order_load_ledger(
            spark, sample_dir, day, output_dir=str(tmp_path)
        ).collect()

    run_times = pq.read_table(f"{sample_dir}/order_pages.parquet")[
        "process_datetime"
    ].to_pylist()
    first_day = min(run_times).date()
    last_day = max(run_times).date()
    load_day(first_day)
    originals = corrupt_parquet_files(
        *(path for path in tmp_path.glob("*/day=*") if path.name != f"day={last_day}")
    )
    (initial_run,), (rerun,) = load_day(last_day), load_day(last_day)
    assert initial_run.appended_rows > 0 == rerun.appended_rows
    assert rerun.keys_checked == initial_run.keys_checked + initial_run.appended_rows
    restore_files(originals)
    loaded_df = orders.order_pages_load(spark, sample_dir, output_dir=str(tmp_path))
    assert_matches_sql(loaded_df, sample_dir, orders_sql.ORDER_PAGES_LOAD)


def test_key_check_is_limited_to_matching_partitions_and_key_ranges(spark, tmp_path):
    schema = "key string, day date"
    path = f"{tmp_path}/table"
    day = date(2021, 1, 2)
    existing_rows = [
        ("a", day),
        ("m", day),
        ("z", day),
        ("n", None),
        ("x", date(2021, 1, 3)),
    ]
    sinks.append_if_absent(
        spark.createDataFrame(existing_rows, schema), path, ["key"], "day"
    )
    incoming_df = spark.createDataFrame([("m", day), ("n", None), ("y", None)], schema)
    assert_rows(
        sinks.read_key_candidates(incoming_df, path, schema, ["key"], "day"),
        [("m", day), ("n", None)],
    )
    for batch_df in (incoming_df, incoming_df.limit(0)):
        sinks.append_if_absent(batch_df, path, ["key"], "day")
    assert_rows(sinks.read_output(spark, path, schema), [*existing_rows, ("y", None)])


def test_commit_log_length_tracks_each_write(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for step in range(10):
        assert (len(commit_log), commit_log.read(step, "none")) == (step, "none")
        commit_log.write(step, [step])
    assert commit_log.read(7) == [7]


def test_prefix_sums_span_range_buckets_and_support_null_keys(spark):
    rows = [(key, number) for key in ("hot", None) for number in range(-5, 20)]
    df = spark.createDataFrame(rows, "key string, number long")
    number_col = col("number")
    sums_df = with_prefix_sums(
        df, ["key"], floor(number_col / 4), [number_col], total=number_col
    )
    assert_rows(sums_df, [(key, n, sum(range(-5, n))) for key, n in rows])
