"""Tests for incremental token counts against fully re-encoding the edited text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzztape.llm.token_counts import (
    DEFAULT_RANKS,
    apply_edits,
    count_tokens,
    token_counter,
)
from buzztape.llm.token_tree import TokenTree
from tests.compare import assert_rows
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    table,
)

EDIT_SCHEMA = "doc_id long, seq int, start long, length long, replacement string"

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "1",
    ".",
    "。",
    "漢",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
CHANGES = st.lists(st.tuples(st.integers(0, 60), st.integers(0, 20), TEXTS), max_size=8)


@pytest.fixture(scope="module")
def count():
    return token_counter(Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes())


@settings(deadline=None, derandomize=True, max_examples=500)
@given(TEXTS, CHANGES, st.integers(1, 9))
def test_token_tree_matches_full_recount_after_edits(count, text, edits, leaf_chars):
    tree = TokenTree.build(text, count, leaf_chars)
    assert tree.total == count(text)
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
        tree.replace(start, start + length, replacement, count, leaf_chars)
        assert (tree.text, tree.chars[1], tree.total) == (text, len(text), count(text))


def test_edit_cost_stays_bounded_as_text_grows(count):
    rng = random.Random(0)
    tree = TokenTree.build(generate_text(rng, 50_000), count)
    costs = [
        tree.replace(9000, 9005, generate_text(rng, 20), count) for _ in range(300)
    ]
    assert max(costs) < 2500
    assert tree.total == count(tree.text)


def test_counts_tokens_in_very_long_whitespace_run(count):
    assert TokenTree.build("one" + " " * 1_200_000 + "two", count).total == 1_200_001


def test_applies_edge_case_edits_to_persisted_trees(spark, count, tmp_path):
    rows = make_edge_case_rows() + make_document_rows(["one two three"])
    count_tokens(table(spark, rows)).write.parquet(str(tmp_path / "counted"))
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    assert_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(r[0], count(r[1] or "")) for r in rows],
    )

    edits = [
        (0, 2, 0, 1, "<|endoftext|>"),
        (0, 1, 0, 3, "1"),
        (0, None, 7, 99, None),
        (0, 3, None, 1, "ignored"),
        (900, 1, 5, None, "new"),
        (903, 1, -5, 500, ""),
        (905, 1, 100_000, 50_000, " "),
        *[(907, 1, 0, 0, "x")] * 2,
        (None, 1, 0, 1, "ignored"),
        (12345, 1, 0, 1, "ignored"),
    ]
    texts = {row[0]: row[1] for row in rows}
    edited_texts = {
        0: "<|endoftext|> two",
        900: "new",
        903: "",
        905: f"{texts[905][:100_000]} {texts[905][150_000:]}",
        907: f"xx{texts[907]}",
    }
    expected = [(row[0], edited_texts.get(row[0], row[1])) for row in rows]
    result = apply_edits(counts_df, table(spark, edits, EDIT_SCHEMA)).collect()
    assert_rows(
        [(row.doc_id, row.text, row.n_tokens, row.size) for row in result],
        [(doc_id, text, count(text or ""), "extra") for doc_id, text in expected],
    )
    assert all(row.encoded_chars < 1000 for row in result)
    assert all(
        row.n_edits == row.encoded_chars == 0
        for row in result
        if row.doc_id not in edited_texts
    )


def test_empty_tables(spark):
    assert (
        apply_edits(
            count_tokens(table(spark, [])), table(spark, [], EDIT_SCHEMA)
        ).collect()
        == []
    )
