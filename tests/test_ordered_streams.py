"""Tests for order-dependent streams: 100-record flushes, daily close and the sharded event log."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from buzztape.plans import comments_sql, files, streams, streams_sql
from buzztape.plans.streams import StreamOptions
from buzztape.sources.notes import CommitLog
from buzztape.streaming import daily_close, event_log, flushes
from buzztape.streaming.replay import replay_in_order
from buzztape.streaming.runner import StreamJob
from tests.compare import assert_matches_sql, assert_rows
from tests.feeds import StreamHarness, corrupt_parquet_files, restore_files
from tests.helpers import (
    NOON,
    delivery,
    to_epoch_seconds,
    make_listings,
    run_cases_concurrently,
)

SQL_BY_STREAM = {
    streams.stream_collector_flushes: streams_sql.STREAM_COLLECTOR_FLUSHES,
    streams.stream_daily_close: streams_sql.STREAM_DAILY_CLOSE,
    streams.ordered_event_replay: streams_sql.ORDERED_EVENTS_WITHOUT_SHARDS,
}


@pytest.fixture(scope="module")
def played_back(large_spark, awkward_dir, tmp_path_factory):
    """Replay the edge-case table and return a function that looks up a stream's result and job.

    Step 1 of each stream fails once, after writing its tables but before updating the commit log.
    """
    output_dirs = {
        stream: str(tmp_path_factory.mktemp("ordered")) for stream in SQL_BY_STREAM
    }
    original_write = CommitLog.write
    failed_paths = set()

    def fail_once(log, step, entry):
        if (
            step == 1
            and log.path not in failed_paths
            and not log.path.endswith("errors")
        ):
            failed_paths.add(log.path)
            raise RuntimeError("power cut")
        original_write(log, step, entry)

    def run_stream(stream):
        options = StreamOptions(output_dir=output_dirs[stream], restarts=3)
        job = StreamJob(large_spark, output_dirs[stream], "")
        return stream(large_spark, awkward_dir, options), job

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "write", fail_once)
        futures = run_cases_concurrently(run_stream, SQL_BY_STREAM)
    return lambda stream: futures[stream].result()


@pytest.mark.parametrize("stream", SQL_BY_STREAM)
def test_stream_restarts_automatically_and_matches_sql(
    played_back, awkward_dir, stream
):
    result, job = played_back(stream)
    assert assert_matches_sql(
        result.drop("shard", "shard_offset"), awkward_dir, SQL_BY_STREAM[stream]
    )
    error = job.notes("errors").read(1)
    assert error["batch_id"] == 1 and "power cut" in error["error"]
    assert len(job.notes("archive_seen")) == 3


def test_resumed_replay_delivers_rows_exactly_once_in_order(spark, tmp_path):
    df = spark.range(90).repartition(4)
    job = StreamJob(spark, str(tmp_path), f"{tmp_path}/restart")
    next(replay_in_order(job, df, col("id"), "id"))
    batches = []
    for stream in replay_in_order(job, df, col("id"), "id"):
        job.run(
            stream,
            lambda batch, _: batches.append(sorted(row.id for row in batch.collect())),
        )
    assert len(batches) == 4 and sum(batches, []) == list(range(90))


def test_stream_fails_after_exhausting_restarts(spark, tables, tmp_path):
    harness = StreamHarness(spark, tables(), tmp_path, "forum_comments")
    harness.options = replace(harness.options, restarts=1)
    harness.land([delivery(1)])
    corrupt_parquet_files(harness.landing)
    with pytest.raises(StreamingQueryException):
        harness.run(streams.stream_collector_flushes)
    assert len(harness.job.notes("errors")) == 1


def test_flushes_ignore_file_boundaries_and_recover_from_failure_between_appends(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    original_append = flushes.append_batch
    failures = [RuntimeError("disk full")]

    def fail_before_actions(df, path, batch_id):
        if path.endswith("actions") and failures:
            assert flushes.read_mentions(harness.job).isEmpty()
            raise failures.pop()
        original_append(df, path, batch_id)

    monkeypatch.setattr(flushes, "append_batch", fail_before_actions)
    rows = (
        pq.read_table(f"{awkward_dir}/forum_comments.parquet")
        .sort_by("arrival_seq")
        .to_pylist()
    )
    harness = StreamHarness(spark, awkward_dir, tmp_path, "forum_comments")
    harness.land(rows[:37])
    (buffered,) = harness.run(streams.stream_collector_flushes).collect()
    assert (buffered.flush_no, buffered.mention_rows, buffered.ticker) == (1, 0, None)
    for start, stop in pairwise([37, 37, 171, len(rows)]):
        harness.land(rows[start:stop])
    with caplog.at_level(logging.ERROR):
        summary = harness.run(streams.stream_collector_flushes)
    assert "disk full" in caplog.text
    assert_matches_sql(summary, awkward_dir, streams_sql.STREAM_COLLECTOR_FLUSHES)
    actions = flushes.read_actions(harness.job)
    assert_matches_sql(actions, awkward_dir, comments_sql.FLUSH_ACTION_COUNTS)


def test_month_late_comment_corrects_its_day_without_reading_other_days(
    spark, tables, tmp_path
):
    def make_comment(seq, comment_id, created_day, received_day):
        created = to_epoch_seconds(NOON + timedelta(created_day))
        received_at = NOON + timedelta(received_day)
        timestamps = {"created_epoch": created, "received_at": received_at}
        return delivery(seq, "AB", comment_id=comment_id, **timestamps)

    def day(offset: int) -> date:
        return NOON.date() + timedelta(offset)

    harness = StreamHarness(
        spark, tables(ticker_listings=make_listings("AB")), tmp_path, "forum_comments"
    )
    harness.land(
        [
            make_comment(1, "a", 0, 0),
            make_comment(2, "a", 0, 0),
            make_comment(3, "b", 1, 1),
            make_comment(4, "c", 30, 30),
        ]
    )
    harness.run(streams.stream_daily_close)
    expected = [
        (day(0), day(0), "AB", 1, 1, 1, False),
        (day(1), day(1), "AB", 1, 0, 1, False),
    ]
    assert_rows(daily_close.read_closed_dates(harness.job), expected)

    output_dir = tmp_path / "out"
    originals = corrupt_parquet_files(
        output_dir / "ledger", output_dir / "counted" / f"day={day(1)}"
    )
    out_of_order = make_comment(7, "e", 0, 1)
    invalid = delivery(8, None, received_at=NOON + timedelta(31))
    harness.land(
        [
            make_comment(5, "a", 0, 30),
            make_comment(6, "d", 0, 30),
            out_of_order,
            invalid,
        ]
    )
    ledger = harness.run(streams.stream_daily_close)
    assert all(not any(file.read_bytes()) for file in originals)
    restore_files(originals)
    expected += [
        (day(30), day(0), "AB", 2, 1, 3, True),
        (day(30), day(30), "AB", 1, 0, 1, False),
    ]
    assert_rows(daily_close.read_closed_dates(harness.job), expected)
    assert_rows(ledger, expected)


def test_shard_offsets_are_contiguous_and_each_key_maps_to_one_shard(played_back):
    received, _ = played_back(streams.ordered_event_replay)
    offsets, shard_by_key = Counter(), {}
    for row in received.orderBy("arrival_seq").collect():
        offsets[row.shard] += 1
        assert row.shard_offset == offsets[row.shard]
        assert row.shard == shard_by_key.setdefault(row.event_key, row.shard)
    assert set(offsets) == set(range(event_log.SHARDS))


def test_hot_key_is_written_by_multiple_tasks_and_read_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_log, "SLAB_BITS", 7)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    id_col = col("id")
    key = when(id_col % 3 == 0, "pinned").when(
        id_col % 50 > 0, (id_col % 1500).cast("string")
    )
    log = event_log.EventLog(session, f"{tmp_path}/log")
    for batch_id in range(2):
        ids = session.range(3000 * batch_id, 3000 * (batch_id + 1))
        events = ids.select(
            id_col.alias("arrival_seq"),
            key.alias("event_key"),
            lit("{}").alias("event_value"),
        )
        log.append(events, batch_id, 4)
    with pytest.raises(ValueError, match="has 4 shards"):
        log.append(events, 2, 5)

    pinned_events = log.replay("pinned")
    assert [row.arrival_seq for row in pinned_events.collect()] == list(
        range(0, 6000, 3)
    )
    assert len({path.split("/")[-3] for path in pinned_events.inputFiles()}) == 1
    assert len(pinned_events.inputFiles()) > 2
    assert log.replay(None).count() == 80

    event_log.Consumer(log, f"{tmp_path}/reader").catch_up(step_records=2000)
    seqs_by_key = defaultdict(list)
    keys_per_shard = Counter()
    received = files.consume_event_log(session, log.path, f"{tmp_path}/reader")
    for row in received.orderBy("arrival_seq").collect():
        prior_seqs = seqs_by_key[row.event_key]
        assert (row.key_position, row.previous_seq) == (
            len(prior_seqs) + 1,
            max(prior_seqs, default=None),
        )
        keys_per_shard[row.shard] += not prior_seqs
        prior_seqs.append(row.arrival_seq)
    assert sum(map(len, seqs_by_key.values())) == 6000
    assert all(
        len(seqs_by_key) / 5 < count < len(seqs_by_key) / 3
        for count in keys_per_shard.values()
    )
