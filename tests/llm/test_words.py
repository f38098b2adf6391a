"""Tests for word hashing against plain string splitting."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from buzztape.llm.words import Words, count_total_words
from tests.llm.corpus import words_of

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x00",
    "a",
    "A",
    "b",
    "é",
    "É",
    "seventh",
    "eightlet",
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(TEXTS, max_size=20))
def test_hashes_match_if_and_only_if_words_match(texts):
    array = pa.array(["cut off", *texts], pa.string())[1:]
    result = Words(array)
    expected = [word for text in texts for word in words_of(text)]
    assert result.counts.tolist() == [len(words_of(text)) for text in texts]
    assert count_total_words(array) == len(expected)
    assert (
        len(set(zip(expected, result.hashes)))
        == len(set(expected))
        == len(set(result.hashes))
    )
