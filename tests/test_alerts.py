"""Tests for alert outputs and messages. All analysts and email addresses are synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from buzztape.operators.alerts import to_alert_timezone
from buzztape.plans import alerts, alerts_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.helpers import NOON, mention

ANN = {"analyst": "ANN", "first_name": "Ann & Co", "email": "ann@fund.example"}


def test_alert_time_follows_daylight_saving():
    assert to_alert_timezone(datetime(2021, 1, 29, 7, 55)) == datetime(
        2021, 1, 28, 23, 55
    )
    assert to_alert_timezone(datetime(2021, 7, 29, 7, 55)) == datetime(
        2021, 7, 29, 0, 55
    )


def test_alert_is_sent_once_and_unrouted_if_contact_is_missing(spark, tables, tmp_path):
    positions = [
        ("AB", "ANN", "LONG"),
        ("AB", "ANN", "SHORT"),
        ("AB", "NOBODY", "LONG"),
    ]
    positions += [("TV", "ANN", "LONG"), ("CD", "ANN", "LONG")]
    data_dir = tables(
        stored_mentions=[
            *(mention(ticker, n) for ticker in ("AB", "TV") for n in range(12)),
            *(mention("CD", n % 4) for n in range(12)),
        ],
        positions=[
            dict(zip(("securityid", "analyst", "position_type"), row))
            for row in positions
        ],
        analyst_contacts=[ANN],
    )

    def run_alert_check():
        alerts_df = alerts.mention_alerts(spark, data_dir, output_dir=str(tmp_path))
        return alerts_df.select("analyst", "ticker", "comment_num", "routed")

    assert_rows(
        run_alert_check(), [("ANN", "AB", 12, True), ("NOBODY", "AB", 12, False)]
    )
    assert_rows(run_alert_check(), [("NOBODY", "AB", 12, False)])
    (message,) = spark.read.parquet(f"{tmp_path}/outbox").collect()
    assert (message.email, len(message.evidence_names)) == (ANN["email"], 10)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unrouted").select("analyst"), [("NOBODY",)]
    )
    expected_log_row = (datetime(2021, 1, 28, 23, 55), "ANN", "LONG", "AB", 12)
    assert_rows(spark.read.parquet(f"{tmp_path}/alert_log"), [expected_log_row])


def test_messages_use_comments_as_of_alert_time(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        messages = alerts.alert_messages(spark, data_dir).drop("message_html")
        assert_matches_sql(messages, data_dir, alerts_sql.ALERT_MESSAGES_WITHOUT_HTML)


def test_message_cells_are_truncated_then_escaped_and_nulls_are_empty(spark, tables):
    alert = {"analyst": "ANN", "ticker": "AB", "comment_num": 7}
    data_dir = tables(
        stored_mentions=[
            mention("AB", 1, comment_body="%s" + "<" * 200, comment_ups=3)
        ],
        alert_log=[
            alert | {"alert_datetime": ts} for ts in (NOON, NOON - timedelta(seconds=1))
        ],
        analyst_contacts=[ANN],
    )
    before_noon, at_noon = (
        alerts.alert_messages(spark, data_dir).orderBy("alert_datetime").collect()
    )
    assert (
        before_noon.evidence_names == [] and before_noon.message_html.count("<tr>") == 1
    )
    assert (
        "Ann &amp; Co" in at_noon.message_html
        and "01/28/2021 12:00:00" in at_noon.message_html
    )
    cells = re.findall("<td>(.*?)</td>", at_noon.message_html)
    assert cells == [
        "",
        "AB",
        "2021-01-28 12:00:00",
        "",
        "%s" + "&lt;" * 98,
        "3",
        "",
        "",
    ]
