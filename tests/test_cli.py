"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from buzztape import cli
from buzztape.sources.tables import TABLE_SETTING_PREFIX
from tests.compare import assert_rows
from tests.helpers import NOON, delivery, make_listings


@pytest.mark.parametrize("job", ["", *cli.discover_jobs()])
def test_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(f"{job} --help".split())
    assert exc_info.value.code == 0 and "usage:" in capsys.readouterr().out


def test_report_accepts_as_of_time_and_saves_output(spark, tables, tmp_path):
    data_dir = tables(
        order_flow=[{"process_datetime": NOON.replace(year=2019), "symbol": "AB"}]
    )
    cli.main(
        [
            "weekly_order_flow",
            data_dir,
            "--as-of",
            "2019-01-29",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("symbol"), [("AB",)])


def test_stream_accepts_output_and_checkpoint_dirs(tables, tmp_path, capsys):
    data_dir = tables(
        forum_comments=[delivery(n, "only once", comment_id="1") for n in (1, 2)]
    )
    dir_args = [
        "--output-dir",
        f"{tmp_path}/tables",
        "--restart-dir",
        f"{tmp_path}/restart",
    ]
    cli.main(["stream_comment_dedup", data_dir, *dir_args])
    assert capsys.readouterr().out.count("only once") == 1
    assert (tmp_path / "restart" / "commits" / "0").exists()


def test_alert_check_reads_ingest_output(spark, tables, tmp_path):
    data_dir = tables(
        forum_comments=[delivery(n, "AB calls") for n in range(5)],
        ticker_listings=make_listings("AB"),
        positions=[{"securityid": "AB", "analyst": "ANN"}],
    )
    cli.main(
        ["comment_stream_ingest", data_dir, "--output-dir", f"{tmp_path}/collector"]
    )
    table_override = f"stored_mentions={tmp_path}/collector/mentions"
    try:
        cli.main(
            [
                "mention_alerts",
                data_dir,
                "--table",
                table_override,
                "--save",
                f"{tmp_path}/raised",
            ]
        )
    finally:
        spark.conf.unset(f"{TABLE_SETTING_PREFIX}stored_mentions")
    alerts_df = spark.read.parquet(f"{tmp_path}/raised")
    assert_rows(
        alerts_df.select("analyst", "ticker", "comment_num"), [("ANN", "AB", 5)]
    )


def test_bind_parameters_prevent_sql_injection(tables, capsys):
    positions = [{"securityid": "AB", "analyst": "x' OR '1'='1"}, {"securityid": "CD"}]
    data_dir = tables(positions=positions)
    statement = "SELECT securityid FROM positions WHERE analyst = :who"
    cli.main(["sql", data_dir, "--statement", statement, "--bind", "who=x' OR '1'='1"])
    stdout = capsys.readouterr().out
    assert "AB" in stdout and "CD" not in stdout


def test_loads_csv_and_json_files_from_directories(spark, tmp_path, capsys):
    # The second JSON line is synthetic and intentionally malformed.
    files = {
        "csv": "Symbol,Name\nNA,x\n",
        "json": '{"full_name":"c_1","comment_body":"hi"}\n{"f\n',
    }
    for file_format, text in files.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / f"landed.{file_format}").write_text(text)
    cli.main(["load_symbol_files", f"{tmp_path}/csv"])
    cli.main(
        [
            "load_comment_files",
            f"{tmp_path}/json",
            "--quarantine-dir",
            f"{tmp_path}/broken",
        ]
    )
    stdout = capsys.readouterr().out
    assert "NA|" in stdout and "c_1|" in stdout
    assert_rows(spark.read.text(f"{tmp_path}/broken").select("value"), [('{"f',)])
