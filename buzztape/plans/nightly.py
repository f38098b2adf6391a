"""The nightly pipeline from raw comments to published reports."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buzztape.functions.times import start_of_day
from buzztape.operators.comments import (
    get_affected_days,
    get_creation_days,
    created_since,
    written_on,
)
from buzztape.operators.mentions import daily_rollup
from buzztape.operators.rollup import daily_counts, filter_from_day
from buzztape.plans import dashboard, weekly
from buzztape.plans.common import extract_archive_mentions
from buzztape.sources.folders import exists, write_bytes
from buzztape.sources.sinks import publish_table, replace_partitions
from buzztape.sources.tables import read_rollup, read_table
from buzztape.sources.workspace import job_folder

# Cutover date: the first day aggregated from raw comments rather than read from the external feed.
DEFAULT_CHANGEOVER = date(2021, 1, 4)

# Marker file written once the rollup's full history has been backfilled.
SEEDED_MARKER = "_SEEDED"

WEEKLY_REPORTS = (
    weekly.weekly_mentions,
    weekly.mentions_by_growth,
    weekly.mentions_by_portfolio,
)
LEADING_COLUMNS = ("report", "segment", "position_type", "analyst", "day")


def nightly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    changeover: date = DEFAULT_CHANGEOVER,
    day: date | None = None,
    rollup_dir: str | None = None,
    output_dir: str | None = None,
    table_prefix: str = "nightly_",
) -> DataFrame:
    """Refresh the stored rollup, then publish the weekly reports and the dashboard from it.

    The rollup is stored in `rollup_dir`, by default `output_dir`/rollup. The first run is a full
    refresh. On later runs, passing `day` overwrites only that partition and earlier ones with
    late-arriving deliveries. With `day`, `as_of` defaults to the end of that day. Each report is
    published as a catalog table named `table_prefix` plus its job name. Returns the union of all
    four, with the job name in `report`.
    """
    job_dir = job_folder(spark, "nightly_report_refresh", output_dir)
    rollup_dir = rollup_dir or f"{job_dir}/rollup"
    if day and exists(spark, f"{rollup_dir}/{SEEDED_MARKER}"):
        _refresh_day(spark, data_dir, changeover, day, rollup_dir)
    else:
        _refresh_all(spark, data_dir, changeover, rollup_dir)
    if day and not as_of:
        as_of = start_of_day(day + timedelta(days=1))

    published = {}
    for job in WEEKLY_REPORTS:
        report = job(spark, data_dir, as_of, options=weekly.RollupOptions(rollup_dir))
        version_path = f"{job_dir}/{job.__name__}/edition-{uuid.uuid4().hex}"
        published[job.__name__] = publish_table(
            report, table_prefix + job.__name__, version_path
        )
    name = dashboard.flow_vs_mentions.__name__
    published[name] = dashboard.flow_vs_mentions(
        spark,
        data_dir,
        table_name=table_prefix + name,
        output_dir=f"{job_dir}/{name}",
        rollup_dir=rollup_dir,
    )
    labelled_reports = (
        df.withColumn("report", lit(name)) for name, df in published.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_reports
    )
    return combined.select(*LEADING_COLUMNS, *combined.drop(*LEADING_COLUMNS).columns)


def _refresh_all(
    spark: SparkSession, data_dir: str, changeover: date, path: str
) -> None:
    history = daily_counts(read_rollup(spark, data_dir))
    mentions = extract_archive_mentions(
        spark, data_dir, created_since(start_of_day(changeover))
    )
    rollup = history.filter(col("day") < changeover).unionByName(daily_rollup(mentions))
    comment_days = get_creation_days(read_table(spark, data_dir, "forum_comments"))
    replace_partitions(
        rollup, path, "day", asked=comment_days.union(history.select("day"))
    )
    write_bytes(spark, f"{path}/{SEEDED_MARKER}", b"")


def _refresh_day(
    spark: SparkSession, data_dir: str, changeover: date, day: date, path: str
) -> None:
    days = [day]
    if day < changeover:
        rollup = daily_counts(
            filter_from_day(read_rollup(spark, data_dir), day)
        ).filter(col("day") == day)
    else:
        affected_days = get_affected_days(
            read_table(spark, data_dir, "forum_comments"), start_of_day(day)
        )
        backfill_days = affected_days.filter(
            (col("day") >= changeover) & (col("day") < day)
        )
        days += [row.day for row in backfill_days.collect()]
        rollup = daily_rollup(
            extract_archive_mentions(
                spark, data_dir, reduce(or_, map(written_on, days))
            )
        )
    replace_partitions(rollup, path, "day", asked=days)
