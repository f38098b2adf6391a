"""Test quote extraction and notice removal against string slices of synthetic documents."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from buzztape.llm import license_passages, licenses
from buzztape.llm.license_templates import NOTICE, NOTICES, TEMPLATES, Template
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, make_document_rows, table

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Two synthetic notices where the end of the first overlaps the start of the second.
CHAIN = [f"w{i}" for i in range(36)]
OVERLAPPING = [
    Template("chain", NOTICE, " ".join(words)) for words in (CHAIN[:20], CHAIN[16:])
]

TEXTS = [
    f"🚀 Café\r\n/* {NOTICES['mit'].upper()} */ é (CC-BY-NC) 😀{NOTICES['isc']} MIT  License",
    NOTICES["zlib"].strip(" \n:"),
    NOTICES["apache"].replace("file", "tool") * 2,
    f"before; {', '.join(CHAIN)}! after",
    "cc by " * 300,
]
ROWS = (
    make_document_rows(TEXTS)
    + [(None, TEXTS[0], None, None)] * 12
    + make_edge_case_rows()
)


@pytest.fixture(scope="module")
def scanned(large_spark):
    docs = table(large_spark, ROWS).withColumns(
        {"cuts": lit(1), "Text_Hash": lit("own")}
    )
    return licenses.scan(docs, [*TEMPLATES, *OVERLAPPING]).spans, docs


@pytest.fixture(scope="module")
def by_hand(scanned) -> list[tuple]:
    """Return each span with its document text and its start and stop character offsets."""
    spans, docs = scanned
    texts_by_hash = dict(docs.select(xxhash64("text"), "text").collect())
    result = []
    for span in spans.collect():
        words = list(WORD.finditer(texts_by_hash[span.text_hash]))[
            span.start : span.stop
        ]
        result.append(
            (span, texts_by_hash[span.text_hash], words[0].start(), words[-1].end())
        )
    return result


def test_quotes_match_source_text_slices(scanned, by_hand):
    expected = [
        (*span, start, stop, text[start:stop]) for span, text, start, stop in by_hand
    ]
    assert {"CC-BY-NC", "MIT  License", TEXTS[1]} <= {row[-1] for row in expected}
    assert_rows(license_passages.add_quotes(*scanned), expected)


def test_removes_only_notice_characters(scanned, by_hand):
    def strip_notices(text: str | None) -> str | None:
        notice_ranges = [
            range(*bounds)
            for span, doc_text, *bounds in by_hand
            if doc_text == text and span.kind == NOTICE
        ]
        removed_offsets = set().union(*notice_ranges)
        return text and "".join(
            char for i, char in enumerate(text) if i not in removed_offsets
        )

    assert [strip_notices(TEXTS[1]), strip_notices(TEXTS[3])] == ["", "before; ! after"]
    expected = [
        (doc_id, strip_notices(text), *rest)
        for doc_id, text, *rest in scanned[1].collect()
    ]
    result = license_passages.remove_notices(*scanned)
    assert result.columns == scanned[1].columns
    assert_rows(result, expected)


def test_empty_input_returns_no_rows(scanned):
    empty_dfs = [df.limit(0) for df in scanned]
    assert license_passages.add_quotes(*empty_dfs).isEmpty()
    assert license_passages.remove_notices(*empty_dfs).isEmpty()
