"""Select supporting comments for alerts and render them as HTML messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from buzztape.functions.markup import escape_html
from buzztape.functions.times import day_of, format_message_timestamp
from buzztape.operators.alerts import with_later_alerts
from buzztape.operators.rows import top_per_group

EVIDENCE_SIZE = 10

# Maximum length of a comment excerpt, in code points.
EXCERPT_WIDTH = 100

# Column names mapped to their headings in the message table.
ALERT_HEADINGS = {"position_type": "Position", "ticker": "Ticker"}
COMMENT_HEADINGS = {
    "created_utc": "Written",
    "comment_author": "Author",
    "comment_body": "Comment",
    "comment_ups": "Votes",
    "submission_ups": "Parent votes",
    "submission_permalink": "Parent link",
}

MESSAGE_TEMPLATE = (
    "<p>Hello %s,</p>"
    "<p>As of %s, %s has come up in %s comments on the forum today. "
    "These are the most prominent:</p>"
    '<table border="1">%s%s</table>'
)


def prominence_order() -> list[Column]:
    """Return the evidence sort order: parent upvotes, then creation time, both descending."""
    return [desc_nulls_last("submission_ups"), desc("created_utc")]


def daily_evidence(mentions: DataFrame, top_n: int = EVIDENCE_SIZE) -> DataFrame:
    """Return the `top_n` most prominent mentions per day and ticker, with their `evidence_rank`."""
    tie_breakers = ("comment_id", "comment_ups", "comment_author", "comment_body")
    sort_order = [*prominence_order(), *tie_breakers, "submission_permalink"]
    dated_mentions = excerpts(mentions).withColumn("day", day_of("created_utc"))
    return top_per_group(
        dated_mentions, ["day", "ticker"], sort_order, top_n, "evidence_rank"
    )


def evidence_at_alerts(
    mentions: DataFrame, alerts: DataFrame, top_n: int = EVIDENCE_SIZE
) -> DataFrame:
    """Return the `top_n` most prominent same-day mentions per ticker as of each alert_datetime.

    Alerts split the day into intervals. Only each interval's top rows fan out to later alerts.
    """
    tie_breakers = ("full_name", *COMMENT_HEADINGS)
    sort_order = [*prominence_order(), *(asc_nulls_last(name) for name in tie_breakers)]
    interval_mentions = (
        with_later_alerts(excerpts(mentions), "created_utc", alerts)
        .withColumn("stretch", get("later_alerts", 0))
        .filter(isnotnull("stretch"))
    )
    candidates = top_per_group(
        interval_mentions, ["ticker", "stretch"], sort_order, top_n, "evidence_rank"
    )
    alert_candidates = candidates.withColumn("alert_datetime", explode("later_alerts"))
    return top_per_group(
        alert_candidates,
        ["ticker", "alert_datetime"],
        sort_order,
        top_n,
        "evidence_rank",
    )


def render_messages(
    alerts: DataFrame, evidence: DataFrame, keys: list[str], named_by: str = "full_name"
) -> DataFrame:
    """Add `as_of_text`, `evidence_names` and `message_html` to alerts with a first_name column.

    `evidence` holds the top-ranked rows per `keys`; its `named_by` column fills `evidence_names`.
    """
    comments = evidence.groupBy(*keys).agg(
        sort_array(
            collect_list(struct("evidence_rank", named_by, *COMMENT_HEADINGS))
        ).alias("comments")
    )
    comments_or_empty = coalesce("comments", array())
    headings = [*ALERT_HEADINGS.values(), *COMMENT_HEADINGS.values()]

    def render_comment_row(comment: Column) -> Column:
        cells = [
            *map(col, ALERT_HEADINGS),
            *(comment[name] for name in COMMENT_HEADINGS),
        ]
        return _render_table_row("td", cells)

    as_of_text = format_message_timestamp(col("alert_datetime"))
    message = format_string(
        MESSAGE_TEMPLATE,
        escape_html(col("first_name")),
        as_of_text,
        escape_html(col("ticker")),
        escape_html(col("comment_num")),
        _render_table_row("th", [lit(heading) for heading in headings]),
        array_join(transform(comments_or_empty, render_comment_row), ""),
    )
    return alerts.join(comments, keys, "left").select(
        *alerts.columns,
        as_of_text.alias("as_of_text"),
        comments_or_empty[named_by].alias("evidence_names"),
        message.alias("message_html"),
    )


def excerpts(mentions: DataFrame) -> DataFrame:
    """Drop mentions with a null ticker or timestamp and truncate bodies to EXCERPT_WIDTH."""
    valid_mentions = mentions.filter(isnotnull("ticker") & isnotnull("created_utc"))
    return valid_mentions.withColumn(
        "comment_body", substring("comment_body", 1, EXCERPT_WIDTH)
    )


def _render_table_row(cell_tag: str, values: list[Column]) -> Column:
    cells = f"<{cell_tag}>%s</{cell_tag}>" * len(values)
    return format_string(f"<tr>{cells}</tr>", *(escape_html(value) for value in values))
