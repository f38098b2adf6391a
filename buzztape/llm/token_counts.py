"""Exact token counts, updated incrementally without re-encoding entire documents after edits.

`count_tokens` encodes a corpus once and adds a small segment tree to each text. The result can be
stored like any table. `apply_edits` then re-encodes only the region around each edit.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import cache, lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, lit, sort_array, struct

from buzztape.llm.runtime import (
    unique_column_name,
    read_tokenizer_file,
    with_arrow_columns,
)
from buzztape.llm.token_tree import LEAF_CHARS, PRE_TOKEN, TokenCounter, TokenTree
from buzztape.operators.joins import lookup_join

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# tiktoken's regex engine overflows its stack on a million whitespace characters, so texts of at
# least this length are split into pre-tokens in Python.
MAX_BACKTRACKING = 200_000

_SUMS_TYPE = pa.list_(pa.int32())
_COUNTED_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "tree_chars": _SUMS_TYPE, "tree_tokens": _SUMS_TYPE}
)
_EDITED_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        *_COUNTED_SCHEMA,
        ("n_edits", pa.int64()),
        ("encoded_chars", pa.int64()),
    ]
)


def count_tokens(
    docs: DataFrame, ranks_path: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` for each `text`, and its segment tree in `tree_chars` and `tree_tokens`.

    `ranks_path` is a tiktoken rank file. Null and empty texts have 0 tokens, and special tokens are
    treated as ordinary text. All rows, including duplicates, and other columns are preserved;
    existing output columns are replaced. No shuffle is needed. Empty input returns no rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(ranks_path, DEFAULT_RANKS)
    )

    def build_trees(texts: pa.Array) -> list:
        counter = token_counter(ranks.value)
        trees = (
            TokenTree.build(text or "", counter, leaf_chars)
            for text in texts.to_pylist()
        )
        return list(zip(*((tree.total, tree.chars, tree.tokens) for tree in trees)))

    return with_arrow_columns(docs, build_trees, ["text"], _COUNTED_SCHEMA)


def apply_edits(
    counted_docs: DataFrame,
    edits: DataFrame,
    ranks_path: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits to texts, update their counts and trees, and add `n_edits` and `encoded_chars`.

    An edit (`doc_id`, `seq`, `start`, `length`, `replacement`) replaces `length` code points at the
    0-based offset `start`, after edits with a lower `seq` have been applied. Ties are broken by
    `start`, `length` and `replacement`, and a null `seq` sorts first. Ranges are clamped to the text.

    Edits with a null `doc_id` or `start`, or no matching document, are ignored. A null `length` is
    treated as 0, and a null `replacement` or edited null text as empty. Duplicate edits are each
    applied, and rows sharing an id all receive its edits. Other columns of `counted_docs` are kept.
    A document's edits must be applied sequentially, so they are collected and joined to its text.
    """
    ranks = counted_docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(ranks_path, DEFAULT_RANKS)
    )

    def edit_batch(*columns: pa.Array) -> list:
        counter, rows = token_counter(ranks.value), []
        for text, chars, tokens, doc_edits in zip(
            *(column.to_pylist() for column in columns)
        ):
            tree = TokenTree(text or "", chars, tokens)
            encoded_chars = 0
            for edit in doc_edits or ():
                start = edit["start"]
                stop = edit["start"] + edit["length"]
                encoded_chars += tree.replace(
                    start, stop, edit["replacement"], counter, leaf_chars
                )
            text = tree.text if doc_edits else text
            rows.append(
                (
                    text,
                    tree.total,
                    tree.chars,
                    tree.tokens,
                    len(doc_edits or ()),
                    encoded_chars,
                )
            )
        return list(zip(*rows))

    edit_struct = struct(
        "seq",
        "start",
        coalesce("length", lit(0)).alias("length"),
        coalesce("replacement", lit("")).alias("replacement"),
    )
    edits_column = unique_column_name("changes")
    edits_by_doc = (
        edits.dropna(subset=["doc_id", "start"])
        .groupBy("doc_id")
        .agg(sort_array(collect_list(edit_struct)).alias(edits_column))
    )
    docs_with_edits = lookup_join(counted_docs, edits_by_doc, ["doc_id"])
    inputs = ["text", "tree_chars", "tree_tokens", edits_column]
    return with_arrow_columns(docs_with_edits, edit_batch, inputs, _EDITED_SCHEMA).drop(
        edits_column
    )


@lru_cache(maxsize=1)
def token_counter(rank_file: bytes) -> TokenCounter:
    """Build a token-counting function from the contents of a tiktoken rank file."""
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    def count(text: str) -> int:
        if len(text) < MAX_BACKTRACKING:
            return len(get_encoder(PRE_TOKEN)(text))
        return sum(
            len(get_encoder("(?s).+")(match[0]))
            for match in regex.finditer(PRE_TOKEN, text)
        )

    return count
