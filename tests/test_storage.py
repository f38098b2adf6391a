"""Tests for file and table storage: lossless round trips, idempotent writes and crash recovery."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from buzztape.plans import upkeep
from buzztape.sources import sinks, text_files, workspace
from buzztape.sources.keyed_table import KeyedTable
from buzztape.sources.landing import load_comment_lines
from tests.compare import assert_rows
from tests.helpers import NOON, mention

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " a ",
        "\t",
        "\n",
        "a\r\nb",
        "a\rb",
        "a\x00b",
        "\ufeffa",
        "é🚀\u2028",
    ),
    *('"', '""', '"a"', '",', "\\", '\\"', "a\\", "a,b", "#a", "\\N", "null", "NA"),
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_runs_round_trip_and_overwrite_only_their_partition(
    spark, tmp_path, file_format
):
    def round_trip(rows):
        df = spark.createDataFrame(rows, "run_folder string, first string, last string")
        text_files.write_runs(df, str(tmp_path), file_format)
        return text_files.read_runs(spark, str(tmp_path), df.schema, file_format)

    unchanged_rows = [("2021-01-01-05-00-00", text, text) for text in EDGE_CASE_TEXTS]
    round_trip([*unchanged_rows, ("2021-01-02-05-00-00", "old", "old")])
    rerun_rows = [("2021-01-02-05-00-00", "new", "new")]
    assert_rows(round_trip(rerun_rows), unchanged_rows + rerun_rows)


def test_read_symbol_files(spark, tmp_path):
    (tmp_path / "east.csv").write_text(
        'Symbol,Name\r\nNA,"A, ""B""\r\nC,D"\r\nNA,x\r\n,none\r\n'
    )
    (tmp_path / "west.csv").write_text(
        'Symbol,Name\nNA,y\nNULL,z\n ab,padded\n"",empty\n'
    )
    symbols = text_files.read_symbol_files(spark, str(tmp_path))
    assert_rows(symbols, [("NA", 3, 2), ("NULL", 1, 1), (" ab", 1, 1)])


def test_malformed_lines_are_quarantined_and_mistyped_fields_nulled(spark, tmp_path):
    # Synthetic JSON lines, deliberately corrupted for this test.
    valid = '{"full_name":"c_1","comment_body":"","comment_ups":3,"comment_author":"u"}'
    mistyped = '{"comment_ups":"many","comment_author":5,"full_name":"c_2","comment_body":"a\\nb"}'
    malformed = [
        valid[:-1],
        valid + valid,
        valid + "}",
        valid + ',"x":1',
        valid.replace('"', "'"),
        "oops",
    ]
    dropped = ['{"full_name":"c_3"}', '{"full_name":"c_4","comment_body":7}', "[1]"]
    lines = spark.createDataFrame([valid, mistyped, *malformed, *dropped], "string")
    for _ in range(2):
        loaded_df = load_comment_lines(lines, str(tmp_path))
    assert_rows(
        loaded_df.select("full_name", "comment_body", "comment_ups", "comment_author"),
        [("c_1", "", 3, "u"), ("c_2", "a\nb", None, None)],
    )
    assert_rows(
        spark.read.text(str(tmp_path)).select("value"), [(line,) for line in malformed]
    )


def test_keyed_table_upserts_replays_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after=2
    )

    def upsert(version, *rows):
        table.upsert(spark.createDataFrame(rows, table.schema), version)

    assert_rows(table.read(), [])
    upsert(0, ("a", 1), (None, 2))
    upsert(1, ("a", None))
    upsert(1, ("a", 99))
    upsert(2, (None, 3), ("b", 4))
    assert os.listdir(tmp_path / "snapshots") == ["version=1"]
    assert_rows(table.read(), [("a", None), (None, 3), ("b", 4)])
    assert_rows(table.read(before=1), [("a", 1), (None, 2)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.upsert(spark.range(4).withColumn("value", col("id")), 0)
    failing_expr = when(col("id") == 3, raise_error("disk full")).otherwise(-col("id"))
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(spark.range(4).withColumn("value", failing_expr), 1)
    assert_rows(table.read(), [(n, n) for n in range(4)])
    assert table.next_version() == 1


def test_seed_table_recovers_from_partial_write(spark, tmp_path):
    df = spark.createDataFrame([1, 1, 2, None], "int")
    partial_writer = df.limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    partial_writer.parquet(f"{tmp_path}/copy")
    for _ in range(2):
        sinks.seed_table(df, f"{tmp_path}/copy")
    assert_rows(spark.read.parquet(f"{tmp_path}/copy"), df.collect())


def test_rollup_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    def merge():
        merged_df = upkeep.rollup_upsert(spark, awkward_dir, str(tmp_path))
        return merged_df.drop("merge_action").collect()

    assert_rows(merge(), merge())


def test_typed_load_is_idempotent_for_both_outputs(spark, tables, tmp_path):
    row = {"stock_match_date": "2021-01-04", "ticker": "AB", "post_count": "7"}
    data_dir = tables(mention_rollup=[row, row, row | {"post_count": "1,204"}])
    for _ in range(2):
        upkeep.rollup_typed_load(spark, data_dir, output_dir=str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/typed").select("post_count"), [(7,), (7,)]
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine.select("raw.post_count", "load_status"), [("1,204", "bad_count")]
    )


def test_compacting_one_day_leaves_other_partitions_unchanged(spark, tables, tmp_path):
    timestamps = (NOON, NOON, NOON + timedelta(days=1), None)
    data_dir = tables(
        stored_mentions=[mention("AB", 1, created_utc=ts) for ts in timestamps]
    )
    upkeep.mention_table_compaction(spark, data_dir, output_dir=str(tmp_path))
    files_before = set(tmp_path.rglob("*.parquet"))
    report = upkeep.mention_table_compaction(
        spark, data_dir, NOON.date(), str(tmp_path)
    )
    assert_rows(report, [(NOON.date(), "AB", 2, 1, 1)])
    changed_files = files_before ^ set(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"day=2021-01-28"}


def test_staged_tables_persist_in_checkpoint_dir_until_discarded(spark):
    staged = workspace.stage(spark.range(5), total=F.sum("id"))
    (staging_dir,) = {
        Path(uri.removeprefix("file://")).parent for uri in staged.rows.inputFiles()
    }
    assert staged.totals == {"total": 10}
    assert staging_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    staged.discard()
    assert not staging_dir.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_spark)
