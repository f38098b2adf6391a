"""A segment tree of token counts that is updated incrementally as its text is edited.

Byte-pair encoding never merges across pre-token boundaries. Each leaf is a run of whole
pre-tokens, split where the two adjacent characters alone guarantee a boundary. An edit can
therefore affect only the leaves that overlap it or lie within one character of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import regex

# Pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Precedes a guaranteed boundary: a non-space before whitespace, or an alphanumeric before punctuation.
_BEFORE_BOUNDARY = regex.compile(r"\S(?=[ \t\r\n])|[\p{L}\p{N}](?=\p{P})")

LEAF_CHARS = 256

# The tree is rebuilt with more leaves when an edit would put more than this many runs in one leaf.
MAX_RUNS_PER_LEAF = 4

TokenCounter = Callable[[str], int]


@dataclass
class TokenTree:
    """A text with character and token counts for each node of a complete binary tree.

    Node 1 is the root, the children of node n are 2n and 2n + 1, and leaves may be empty.
    """

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def build(
        cls, text: str, counter: TokenCounter, leaf_chars: int = LEAF_CHARS
    ) -> TokenTree:
        """Build a tree by encoding the entire text."""
        runs = _split_into_runs(text, leaf_chars)
        return cls(
            text,
            _build_sum_tree(list(map(len, runs))),
            _build_sum_tree(list(map(counter, runs))),
        )

    @property
    def total(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def replace(
        self,
        start: int,
        stop: int,
        replacement: str,
        counter: TokenCounter,
        leaf_chars: int = LEAF_CHARS,
    ) -> int:
        """Replace `text[start:stop]` and return the number of characters re-encoded."""
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop, start), len(self.text))
        first_leaf, first_offset = self._leaf_at(start - 1)
        last_leaf, last_offset = self._leaf_at(min(stop, len(self.text) - 1))
        region = (
            self.text[first_offset:start]
            + replacement
            + self.text[stop : last_offset + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[stop:]

        runs = _split_into_runs(region, leaf_chars)
        num_leaves = last_leaf - first_leaf + 1
        runs_per_leaf = -(-len(runs) // num_leaves)
        for sums, size_fn in ((self.chars, len), (self.tokens, counter)):
            values = list(map(size_fn, runs))
            if runs_per_leaf > MAX_RUNS_PER_LEAF:
                leaves = [
                    *sums[len(sums) // 2 : first_leaf],
                    *values,
                    *sums[last_leaf + 1 :],
                ]
                sums[:] = _build_sum_tree([value for value in leaves if value])
            else:
                grouped = (
                    values[i * runs_per_leaf : (i + 1) * runs_per_leaf]
                    for i in range(num_leaves)
                )
                _update_leaves(sums, first_leaf, list(map(sum, grouped)))
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` and its start offset. -1 maps to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start


def _split_into_runs(text: str, leaf_chars: int) -> list[str]:
    runs, start = [], 0
    while start < len(text):
        boundary = _BEFORE_BOUNDARY.search(text, start + leaf_chars - 1)
        stop = boundary.end() if boundary else len(text)
        runs.append(text[start:stop])
        start = stop
    return runs


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * (2 * width)
    _update_leaves(sums, width, leaves)
    return sums


def _update_leaves(sums: list[int], first: int, leaves: list[int]) -> None:
    """Set consecutive leaf values and recompute their ancestors' sums."""
    last = first + len(leaves) - 1
    sums[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
