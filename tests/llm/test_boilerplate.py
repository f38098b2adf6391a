"""Test per-host boilerplate line removal and HTML text extraction."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from buzztape.llm.boilerplate import drop_boilerplate, extract_page_text
from tests.compare import assert_rows
from tests.llm.corpus import table

PAGE_SCHEMA = "page_id long, host string, text string"


def brute_force(rows: list[tuple], max_ratio: float) -> list[tuple]:
    pages = [(row, [] if row[2] is None else row[2].split("\n")) for row in rows]
    page_counts = Counter(row[1] for row in rows)
    pages_with_line = Counter(
        (row[1], x) for row, lines in pages for x in {y.strip(" ") for y in lines}
    )

    def should_keep(host: str | None, line: str) -> bool:
        count = pages_with_line[host, line.strip(" ")]
        return (
            host is None
            or not line.strip()
            or count < 2
            or count / page_counts[host] <= max_ratio
        )

    cleaned = [
        (row, lines, [x for x in lines if should_keep(row[1], x)])
        for row, lines in pages
    ]
    return [
        (
            row[0],
            row[2] and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
            "extra",
        )
        for row, lines, kept_lines in cleaned
    ]


def test_drops_only_lines_exceeding_per_host_ratio(spark):
    texts = ["menu\nhalf\none", "menu\nhalf", " menu \nthrice\nthrice\nthrice", "four"]
    rows = [(i, "a.example", text) for i, text in enumerate(texts)] + [
        (4, "b.example", "menu")
    ]
    cleaned = drop_boilerplate(table(spark, rows, PAGE_SCHEMA), 0.5, 2).select(
        "page_id", "text"
    )
    assert_rows(
        cleaned,
        enumerate(["half\none", "half", "thrice\nthrice\nthrice", "four", "menu"]),
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_edge_case_pages_match_reference(request, session):
    rng = random.Random(0)
    lines = ["", " ", *(f"line {int(rng.expovariate(0.2))}" for _ in range(60))]
    hosts = ["hot"] * 6 + ["b", "c", "", None]
    rows = [
        (
            rng.choice([i, 7, None]),
            rng.choice(hosts),
            "\n".join(rng.choices(lines, k=6)),
        )
        for i in range(200)
    ]
    rows += rows[:5] + [
        (1, "b", None),
        (2, "b", ""),
        (None, None, None),
        (3, "lone", "x\nx"),
    ]
    rows += [(4, "hot", "\n".join(rng.choices(lines, k=100_000)))] + [
        (5, "twins", "all")
    ] * 2
    cleaned = drop_boilerplate(
        table(request.getfixturevalue(session), rows, PAGE_SCHEMA), 0.3, 2
    )
    cleaned = cleaned.select("page_id", "text", "n_lines", "n_dropped", "line")
    assert_rows(cleaned, brute_force(rows, 0.3))


def test_extracts_host_and_visible_text(spark):
    html = (
        '<!DOCTYPE html><html><head><title>t</title><script>x="</p>"</script></head><body>'
        "<ul><li><a href='/'>Home</a></ul><!-- <p>no --><P class=x>One\n<b>line</b> &amp; more<br>2"
    )
    rows = [
        ("HTTPS://user@WWW.Example.org:8080/a b?c=//d", html),
        ("example.org/path", ""),
        ("http://[::1]:80", "plain"),
        ("/relative", None),
        (None, None),
    ]
    expected = [
        ("www.example.org", "Home\nOne line & more\n2"),
        ("example.org", ""),
        ("[::1]", "plain"),
        (None, None),
        (None, None),
    ]
    pages = table(spark, rows, "url string, html string")
    assert_rows(extract_page_text(pages).select("host", "text"), expected)


def test_handles_table_cells_pre_blocks_and_carriage_returns(spark):
    cases = {
        "<table><tr><th>a<TD x=1>one</td><td>two</td></tr><tr><td>three": "a one two\nthree",
        "x\ny<PRE id=c>first\r\n<b>second</b>\nthird</pre>z\nw": "x y\nfirst\nsecond\nthird\nz w",
        "<pre>a\nb": "a\nb",
        "<p>one\r\ntwo\rthree</p>\r\n<pretty>a\nb": "one two three\na b",
    }
    pages = table(spark, [(None, html) for html in cases], "url string, html string")
    assert [row.text for row in extract_page_text(pages).collect()] == list(
        cases.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(table(spark, [], PAGE_SCHEMA)).collect() == []
