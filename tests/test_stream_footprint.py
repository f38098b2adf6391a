"""Shuffle and storage footprint tests for the comment streams, using synthetic comments."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit, xxhash64

from buzztape.operators.joins import prepare_salted_join, deduplicate_wide_rows
from buzztape.plans import streams
from buzztape.sources import bucketed
from buzztape.sources.workspace import stage
from buzztape.streaming import event_log, runner
from tests.compare import assert_rows
from tests.helpers import delivery, make_listings, get_physical_plan

FEED = [delivery(seq, "AB calls", parent_id=str(seq // 10)) for seq in range(2000)]


def get_part_files_size(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


def capture_staged_columns(module, monkeypatch) -> list[str]:
    """Patch the module's `stage` and return a list that accumulates staged column names."""
    columns = []

    def stage_spy(df, *args, **kwargs):
        columns.extend(df.columns)
        return stage(df, *args, **kwargs)

    monkeypatch.setattr(module, "stage", stage_spy)
    return columns


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_deduplication_handles_hash_collisions(request, session):
    rows = [("a", None), (None, "a"), (None, None), ("b", "c")]
    df = request.getfixturevalue(session).createDataFrame(
        rows + rows[1:3], "x string, y string"
    )
    assert df.select(xxhash64("x", "y")).distinct().count() == 3
    assert_rows(deduplicate_wide_rows(df), rows)


def test_ingest_stages_joined_batch_once(spark, tables, tmp_path, monkeypatch):
    staged_columns = capture_staged_columns(runner, monkeypatch)
    data_dir = tables(forum_comments=FEED, ticker_listings=make_listings("AB"))
    options = streams.StreamOptions(output_dir=str(tmp_path))
    assert streams.comment_stream_ingest(spark, data_dir, options).count() == len(FEED)
    assert (
        staged_columns.count("submission_body") == staged_columns.count("ticker") == 1
    )
    assert 0 < get_part_files_size(tmp_path / "events") < 100 * len(FEED)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_event_log_is_compressed_and_read_without_staging_values(
    spark, tmp_path, monkeypatch
):
    staged_columns = capture_staged_columns(event_log, monkeypatch)
    value = f'{{"comment_body": "{"up " * 100}"}}'
    events = spark.range(2000).select(
        col("id").alias("arrival_seq"),
        (col("id") % 7).cast("string").alias("event_key"),
        lit(value).alias("event_value"),
    )
    log = event_log.EventLog(spark, f"{tmp_path}/log")
    log.append(events, 0, 2)
    consumer = event_log.Consumer(log, f"{tmp_path}/reader")
    consumer.catch_up()
    received = consumer.received().select("arrival_seq", "key_position", "event_value")
    assert_rows(received, [(seq, seq // 7 + 1, value) for seq in range(2000)])
    assert 0 < get_part_files_size(tmp_path / "log") < 2000 * len(value) / 4
    assert staged_columns and "event_value" not in staged_columns


def test_reads_compressed_and_legacy_uncompressed_events(spark, tables, tmp_path):
    legacy_dir = tmp_path / "events" / "batch_id=99"
    legacy_dir.mkdir(parents=True)
    record = {"arrival_seq": -1, "event_value": '{"comment_body": "plain"}'}
    (legacy_dir / "older.json").write_text(json.dumps(record))
    options = streams.StreamOptions(output_dir=str(tmp_path))
    events = streams.keyed_json_events(spark, tables(forum_comments=FEED), options)
    expected = [
        (-1, "plain", None),
        *((seq, "AB calls", str(seq // 10)) for seq in range(2000)),
    ]
    assert_rows(events.select("arrival_seq", "comment_body", "submission_id"), expected)
    assert 0 < get_part_files_size(tmp_path / "events") < 100 * len(FEED)


def test_text_columns_are_logged_without_staging(spark, tables, tmp_path, monkeypatch):
    staged_columns = capture_staged_columns(runner, monkeypatch)
    options = streams.StreamOptions(output_dir=str(tmp_path))
    events = streams.keyed_json_events(spark, tables(forum_comments=FEED), options)
    assert_rows(
        events.select("comment_body", "submission_body"),
        [("AB calls",) * 2] * len(FEED),
    )
    assert staged_columns == ["parent_id", "day"]
    stored_columns = spark.read.parquet(f"{tmp_path}/replies").columns
    assert not {"received_at", "link_id", "created_epoch"} & set(stored_columns)


@pytest.mark.parametrize(("buckets_per_batch_and_core", "waves"), [(32, 3), (2, 2)])
def test_bucket_count_scales_with_backlog_up_to_batch_size(
    spark, tables, tmp_path, monkeypatch, buckets_per_batch_and_core, waves
):
    data_dir = tables(forum_comments=FEED)
    cores = spark.sparkContext.defaultParallelism
    bucket_bytes = (
        Path(data_dir, "forum_comments.parquet").stat().st_size // (3 * cores) + 1
    )
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(
        runner, "BATCH_BYTES_PER_CORE", buckets_per_batch_and_core * bucket_bytes
    )
    options = streams.StreamOptions(output_dir=str(tmp_path))
    events = streams.keyed_json_events(spark, data_dir, options)
    expected = [(seq, str(seq // 10)) for seq in range(len(FEED))]
    assert_rows(events.select("arrival_seq", "submission_id"), expected)
    assert [path.name for path in (tmp_path / "archive").iterdir()] == [
        f"buckets={waves * cores}"
    ]


def test_hot_keys_are_counted_without_scanning_wide_rows(large_spark):
    keys_df = large_spark.range(100).withColumn("key", lit("hot"))
    failing_df = keys_df.filter(isnull(assert_true(col("id") < 0)))
    salted_join = prepare_salted_join(failing_df, ["key"], "id", row_keys=keys_df)
    assert "slice" in get_physical_plan(salted_join(keys_df.select("key").distinct()))


def test_lookup_handles_more_key_prefixes_than_ranges(spark, tmp_path):
    keys = [("",), *((f"{chr(0x4E00 + i)}{i}",) for i in range(400))]
    with bucketed.open_bucketed(
        spark, f"{tmp_path}/table", "key string", "key"
    ) as table:
        table.add(spark.createDataFrame(keys, "key string"), 0)
        for lookup_keys in (keys[::2], keys[:3], []):
            lookup_df = spark.createDataFrame(
                [*lookup_keys, *lookup_keys, (None,)], "key string"
            )
            assert_rows(table.look_up(lookup_df, 1), lookup_keys)
