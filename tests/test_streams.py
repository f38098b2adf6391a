"""Test that streams match batch results regardless of batching, input order or restarts."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buzztape.operators.comments import PAYLOAD_COLUMNS, decode_events
from buzztape.plans import alerts_sql, comments_sql, streams, streams_sql
from buzztape.plans.streams import StreamOptions
from buzztape.sources.tables import read_table
from buzztape.streaming import comment_state, ingest
from buzztape.streaming.runner import STATE_SETTINGS, StreamJob
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.feeds import StreamHarness, corrupt_parquet_files, restore_files
from tests.helpers import NOON, delivery, make_listings, mention, run_cases_concurrently

TOMORROW = NOON + timedelta(days=1)

STREAMS_BY_SOURCE = {
    "forum_comments": [
        streams.comment_stream_ingest,
        streams.stream_ticker_actions,
        streams.keyed_json_events,
        streams.stream_comments_to_outbox,
        streams.stream_parent_join,
        streams.stream_comment_dedup,
        streams.comment_state_upsert,
    ],
    "stored_mentions": [
        streams.stream_distinct_comments,
        streams.stream_mention_alerts,
        streams.stream_mention_velocity,
        streams.stream_ticker_bursts,
        streams.stream_alert_evidence,
    ],
    "order_pages": [streams.stream_order_board],
}
STREAMS_WITH_SQL = [
    stream
    for source_streams in STREAMS_BY_SOURCE.values()
    for stream in source_streams
    if hasattr(streams_sql, stream.__name__.upper())
]


@pytest.fixture(scope="module")
def interrupted(large_spark, awkward_dir, tmp_path_factory):
    """Return a function that looks up a stream's (result, job) after a crash and restart.

    Each stream reads an edge-case table in three out-of-order micro-batches. The second batch
    fails once, after writing its outputs but before Spark commits it to the checkpoint.
    """
    harnesses = {
        stream: StreamHarness(
            large_spark, awkward_dir, tmp_path_factory.mktemp("stream"), table
        )
        for table, source_streams in STREAMS_BY_SOURCE.items()
        for stream in source_streams
    }
    original_run, crashed_jobs = StreamJob.run, set()

    def run_with_crash(job, rows, handle_batch, mode="append"):
        def handle_then_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1 and job not in crashed_jobs:
                crashed_jobs.add(job)
                raise RuntimeError("power cut")

        original_run(job, rows, handle_then_crash, mode)

    def crash_and_resume(stream):
        harness = harnesses[stream]
        rows = pq.read_table(f"{awkward_dir}/{harness.table}.parquet").to_pylist()
        for offset in range(3):
            harness.land(rows[offset::3])
        with pytest.raises(StreamingQueryException, match="power cut"):
            harness.run(stream)
        return harness.run(stream), harness.job

    with patch.object(StreamJob, "run", run_with_crash):
        futures = run_cases_concurrently(crash_and_resume, harnesses)
    return lambda stream: futures[stream].result()


@pytest.mark.parametrize("stream", STREAMS_WITH_SQL)
def test_interrupted_stream_matches_sql(interrupted, awkward_dir, stream):
    result, _ = interrupted(stream)
    sql = getattr(streams_sql, stream.__name__.upper())
    assert assert_matches_sql(result, awkward_dir, sql) > 0


def test_ingest_writes_secondary_outputs_exactly_once(interrupted, awkward_dir):
    _, job = interrupted(streams.comment_stream_ingest)
    totals = ingest.read_action_totals(job)
    assert_matches_sql(totals, awkward_dir, streams_sql.STREAM_TICKER_ACTIONS)
    keys_sql = (
        f"SELECT arrival_seq, event_key FROM ({streams_sql.KEYED_EVENTS_WITHOUT_VALUE})"
    )
    assert_matches_sql(
        ingest.read_events(job).drop("event_value"), awkward_dir, keys_sql
    )


def test_events_serialize_full_record_including_nulls(interrupted, awkward_dir):
    events, _ = interrupted(streams.keyed_json_events)
    without_value = events.drop("event_value")
    assert_matches_sql(
        without_value, awkward_dir, streams_sql.KEYED_EVENTS_WITHOUT_VALUE
    )
    payloads = {
        row.arrival_seq: json.loads(row.event_value) for row in events.collect()
    }
    for seq, *fields in run_sql(awkward_dir, comments_sql.COMMENT_PAYLOADS)[1]:
        record = dict(zip(PAYLOAD_COLUMNS, fields))
        timestamp_str = (
            record["created_utc"] and f"{record['created_utc']:%Y-%m-%d %H:%M:%S}"
        )
        assert payloads[seq] == record | {"created_utc": timestamp_str}


def test_dedup_emits_one_source_row_per_comment_version(interrupted, awkward_dir):
    versions, _ = interrupted(streams.stream_comment_dedup)
    texts = versions.select("full_name", "comment_body")
    assert_matches_sql(texts, awkward_dir, streams_sql.COMMENT_VERSIONS)
    _, source_rows = run_sql(
        awkward_dir, f"SELECT {', '.join(versions.columns)} FROM forum_comments"
    )
    assert set(versions.collect()) <= set(source_rows)


def test_each_expected_alert_is_emitted_once(interrupted, awkward_dir):
    alerts, _ = interrupted(streams.stream_mention_alerts)
    final_counts = {
        row[:3]: row[3] for row in run_sql(awkward_dir, alerts_sql.OWED_ALERTS)[1]
    }
    assert_rows(alerts.drop("comment_num"), final_counts)
    assert all(
        5 <= row.comment_num <= final_counts[row[:3]] for row in alerts.collect()
    )
    assert any(row.comment_num < final_counts[row[:3]] for row in alerts.collect())


def test_late_mention_merges_two_bursts(spark, tables, tmp_path):
    def at_minute(minutes):
        return NOON + timedelta(minutes=minutes)

    harness = StreamHarness(spark, tables(), tmp_path, "stored_mentions")
    harness.land(
        [
            mention("AB", n, created_utc=at_minute(n))
            for n in (*range(5), *range(64, 69))
        ]
    )
    assert_rows(
        harness.run(streams.stream_ticker_bursts),
        [
            ("AB", at_minute(0), at_minute(4), 5),
            ("AB", at_minute(64), at_minute(68), 5),
        ],
    )
    harness.land([mention("AB", "late", created_utc=at_minute(34))])
    assert_rows(
        harness.run(streams.stream_ticker_bursts),
        [("AB", at_minute(0), at_minute(68), 11)],
    )


def test_updated_comment_reenters_evidence_with_max_values(spark, tables, tmp_path):
    later = NOON + timedelta(hours=1)
    harness = StreamHarness(spark, tables(), tmp_path, "stored_mentions")
    top_mentions = [mention("AB", n, submission_ups=5) for n in range(10)]
    harness.land(
        [*top_mentions, mention("AB", "x", submission_ups=1, created_utc=later)]
    )
    assert "x" not in [
        row.comment_id for row in harness.run(streams.stream_alert_evidence).collect()
    ]
    harness.land([mention("AB", "x", submission_ups=9)])
    ranked = (
        harness.run(streams.stream_alert_evidence).orderBy("evidence_rank").collect()
    )
    assert [row.comment_id for row in ranked] == list("x012345678")
    assert (ranked[0].submission_ups, ranked[0].created_utc) == (9, later)


def test_parents_are_resolved_from_archive_and_landing_dir(spark, tables, tmp_path):
    data_dir = tables(
        forum_comments=[delivery(1, "AB puts")],
        ticker_listings=make_listings("AB", "CD"),
    )
    harness = StreamHarness(spark, data_dir, tmp_path, "forum_comments")
    harness.land(
        [delivery(2, parent_id="1"), delivery(3, parent_id="4"), delivery(4, "CD puts")]
    )
    totals = harness.run(streams.stream_ticker_actions)
    assert_rows(totals.select("ticker", "put_count"), [("AB", 1), ("CD", 2)])


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, tmp_path):
    harness = StreamHarness(spark, tables(), tmp_path, "forum_comments")
    harness.options = replace(harness.options, interval="200 milliseconds")
    table = comment_state.state_table(harness.job)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(harness.run, streams.comment_state_upsert)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for seq, body in enumerate(["first", "edited"]):
                harness.land([delivery(seq, body, comment_id="1")])
                while table.next_version() <= seq and query.isActive:
                    time.sleep(0.1)
        finally:
            query.stop()
    assert_rows(future.result().select("comment_body", "edited"), [("edited", True)])


def test_batch_without_tickers_only_writes_events(spark, tables, tmp_path):
    data_dir = tables(
        forum_comments=[delivery(1, "quiet day")], ticker_listings=make_listings("AB")
    )
    options = StreamOptions(output_dir=str(tmp_path))
    assert streams.comment_stream_ingest(spark, data_dir, options).count() == 0
    assert ingest.read_events(StreamJob(spark, str(tmp_path), "")).count() == 1
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_late_arriving_parents_update_all_three_outputs(spark, tables, tmp_path):
    batches = [
        [delivery(5, "CD calls", parent_id="p"), delivery(6, "EF", parent_id="never")],
        [
            delivery(7, "AB puts", comment_id="p"),
            delivery(8, parent_id="p", received_at=TOMORROW),
        ],
        [
            delivery(1, "cd and AB pump", comment_id="p", comment_ups=3),
            delivery(9, parent_id="5"),
        ],
    ]
    listings = make_listings("AB", "CD", "EF")
    harness = StreamHarness(
        spark, tables(ticker_listings=listings), tmp_path, "forum_comments"
    )
    for batch_count, rows in enumerate(batches, 1):
        harness.land(rows)
        mentions = harness.run(streams.comment_stream_ingest)
        reference_dir = tables(
            forum_comments=sum(batches[:batch_count], []), ticker_listings=listings
        )
        assert_matches_sql(mentions, reference_dir, streams_sql.COMMENT_STREAM_INGEST)
        totals = ingest.read_action_totals(harness.job)
        assert_matches_sql(totals, reference_dir, streams_sql.STREAM_TICKER_ACTIONS)
        events = decode_events(ingest.read_events(harness.job)).drop(
            "event_key", "event_value"
        )
        assert_matches_sql(events, reference_dir, comments_sql.COMMENT_PAYLOADS)


def test_out_of_order_corrections_are_idempotent_on_replay(
    large_spark, awkward_dir, tables, tmp_path
):
    source_tables = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in ("forum_comments", "ticker_listings", "word_lists")
    }
    rows = source_tables.pop("forum_comments")
    harness = StreamHarness(
        large_spark, tables(**source_tables), tmp_path, "forum_comments"
    )
    for batch in (rows[1::2], rows[::2]):
        harness.land(batch)
        harness.run(streams.stream_ticker_actions)
    for commit_file in (tmp_path / "out" / "restart" / "commits").glob("*1*"):
        commit_file.unlink()
    totals = harness.run(streams.stream_ticker_actions)
    assert (
        assert_matches_sql(totals, awkward_dir, streams_sql.STREAM_TICKER_ACTIONS) > 0
    )


def test_parent_lookup_does_not_scan_archive(spark, tables, tmp_path):
    harness = StreamHarness(
        spark, tables(ticker_listings=make_listings("AB")), tmp_path, "forum_comments"
    )
    harness.land([delivery(1, "AB puts", parent_id="post")])
    harness.run(streams.stream_ticker_actions)
    corrupt_parquet_files(harness.landing, tmp_path / "out" / "replies")
    harness.land([delivery(2, parent_id="1")])
    assert_rows(harness.run(streams.stream_ticker_actions).select("put_count"), [(2,)])


@pytest.mark.parametrize(
    "stream",
    [
        streams.stream_ticker_bursts,
        streams.stream_mention_velocity,
        streams.stream_alert_evidence,
    ],
)
def test_batch_prunes_day_partitions_and_handles_midnight_boundary(
    spark, tables, tmp_path, stream
):
    midnight = NOON + timedelta(hours=12)
    rows = [
        mention("AB", n, created_utc=midnight + timedelta(minutes=7 * n))
        for n in range(-4, 4)
    ]
    harness = StreamHarness(spark, tables(), tmp_path, "stored_mentions")
    harness.land(rows[:4])
    harness.run(stream)
    originals = corrupt_parquet_files(*(tmp_path / "out").glob(f"*/day={NOON.date()}"))
    harness.land([mention("AB", "far", created_utc=NOON + timedelta(days=9))])
    harness.run(stream)
    restore_files(originals)
    harness.land(rows[4:])
    reference_dir = tables(stored_mentions=pq.read_table(harness.landing).to_pylist())
    sql = getattr(streams_sql, stream.__name__.upper())
    assert assert_matches_sql(harness.run(stream), reference_dir, sql) > 0


def test_each_expected_message_is_written_once_with_evidence(interrupted, awkward_dir):
    alerts, job = interrupted(streams.stream_comments_to_outbox)
    _, expected_alerts = run_sql(awkward_dir, alerts_sql.COMMENTS_TO_ALERTS)
    final_counts = {row[:3]: row[3] for row in expected_alerts}
    emitted = alerts.collect()
    assert_rows([row[:3] for row in emitted], final_counts)
    assert all(5 <= row.comment_num <= final_counts[row[:3]] for row in emitted)
    routed = [row for row in emitted if row.routed]
    assert all(
        row.message_html.count("<tr>") == len(row.evidence_seqs) + 1 for row in routed
    )
    assert all(row.message_html is None for row in emitted if not row.routed)
    paths = map(job.path, ("outbox", "unrouted", "alert_log"))
    outbox, unrouted, alert_log = map(job.spark.read.parquet, paths)
    assert_rows(outbox.select(*alerts.columns), routed)
    assert unrouted.count() == len(emitted) - len(routed)
    assert (
        alert_log.count()
        == len(routed) + read_table(job.spark, awkward_dir, "alert_log").count()
    )


def test_later_comments_do_not_modify_written_message(spark, tables, tmp_path):
    data_dir = tables(
        ticker_listings=make_listings("AB"),
        positions=[{"securityid": "AB", "analyst": "ANN", "position_type": "LONG"}],
        # Synthetic contact details.
        analyst_contacts=[
            {"analyst": "ANN", "first_name": "Ann", "email": "ann@fund.example"}
        ],
    )
    harness = StreamHarness(spark, data_dir, tmp_path, "forum_comments")
    harness.land(
        [
            delivery(0, "a <b>", comment_ups=9),
            *(delivery(n, "AB") for n in (1, 2, 3, 4)),
        ]
    )
    harness.land([delivery(5, "AB & more", parent_id="0")])
    harness.land([delivery(6, "AB", parent_id="0")])
    (alert,) = harness.run(streams.stream_comments_to_outbox).collect()
    assert (alert.comment_num, alert.evidence_seqs) == (5, [5, 1, 2, 3, 4])
    assert all(
        part in alert.message_html
        for part in ("Hello Ann", "01/28/2021", "AB &amp; more")
    )


def test_excerpts_are_reread_only_when_analyst_adds_ticker(spark, tables, tmp_path):
    def write_position_tables(*analysts):
        positions = [{"securityid": "AB", "analyst": analyst} for analyst in analysts]
        return tables(ticker_listings=make_listings("AB"), positions=positions)

    harness = StreamHarness(
        spark, write_position_tables("ANN"), tmp_path, "forum_comments"
    )
    harness.land([delivery(seq, "AB") for seq in range(3)])
    harness.run(streams.stream_comments_to_outbox)
    originals = corrupt_parquet_files(tmp_path / "out" / "excerpts")
    harness.land([delivery(seq, "AB") for seq in range(3, 6)])
    harness.run(streams.stream_comments_to_outbox)
    restore_files(originals)
    harness.data_dir = write_position_tables("ANN", "BOB")
    harness.land([delivery(6, "AB")])
    alerts = harness.run(streams.stream_comments_to_outbox).select(
        "analyst", "evidence_seqs"
    )
    assert_rows(alerts, [("ANN", list(range(6))), ("BOB", list(range(7)))])


def test_state_is_bounded_and_month_late_rows_are_counted_once(spark, tables, tmp_path):
    def make_mentions(day, ids):
        return [mention("AB", (day, n), created_utc=NOON + timedelta(day)) for n in ids]

    harness = StreamHarness(spark, tables(), tmp_path, "stored_mentions")
    for day in range(0, 40, 8):
        harness.land(make_mentions(day, range(20)) * 2)
    # These batches advance the watermark to exactly day 29.
    harness.land(
        make_mentions(0, range(15, 23))
        + make_mentions(29, [0])
        + make_mentions(32, range(15, 22))
    )
    counts = harness.run(streams.stream_distinct_comments).orderBy("day").collect()
    assert [row.comment_count for row in counts] == [23, 20, 20, 20, 1, 22]
    state_reader = spark.read.format("statestore")
    state_sizes = [
        state_reader.load(f"{tmp_path}/out/restart", batchId=n).count()
        for n in (1, 4, 5)
    ]
    assert state_sizes == [40, 40, 22]


def test_comment_upsert_tracks_history_without_state_store(spark, tables, tmp_path):
    def make_version(seq, body, days=0):
        return delivery(seq, body, comment_id="1", received_at=NOON + timedelta(days))

    harness = StreamHarness(spark, tables(), tmp_path, "forum_comments")
    harness.land(
        [make_version(5, "edited"), make_version(6, "edited"), delivery(7, "other")]
    )
    harness.land([make_version(9, "original", days=30)])
    harness.land([make_version(2, "original"), make_version(8, "stale")])
    states = harness.run(streams.comment_state_upsert)
    assert_rows(
        states.select("comment_body", "first_seq", "last_seq", "deliveries", "edited"),
        [("original", 2, 9, 5, False), ("other", 7, 7, 1, False)],
    )
    assert not (tmp_path / "out" / "restart" / "state").exists()
