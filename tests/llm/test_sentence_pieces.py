"""Tests for max-plus scan encoding against the SentencePiece library, and for decoding."""

from __future__ import annotations

import os
import random
import struct
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from buzztape.llm.max_plus import viterbi_decode, multiply
from buzztape.llm.piece_lattice import START, Lattice
from buzztape.llm.sentence_pieces import DEFAULT_MODEL, decode, encode
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, make_document_rows, table

FRAGMENTS = [
    " ",
    "    ",
    "-",
    "=",
    "a",
    "the",
    "tion",
    "\n",
    "\r",
    "é",
    "漢",
    "😀",
    "7",
    "<s>",
    "▁",
]


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def bpe(bpe_model):
    return Lattice(bpe_model), SentencePieceProcessor(model_proto=bpe_model)


@pytest.fixture(scope="module")
def unigram():
    """Build a lattice and a processor from a unigram model hand-encoded in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = {
        "▁": -3,
        "a": -2,
        "b": -2.5,
        "ab": -3,
        "ba": -2.75,
        "aba": -4.25,
        "▁a": -4,
        "bbb": -5,
    }
    model = encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*entry) for entry in scores.items()
    )
    return Lattice(model), SentencePieceProcessor(model_proto=model)


def scan_and_encode(lattice: Lattice, text: str, chunk_size: int) -> list[int]:
    chunks, overlap = [], lattice.vocabulary.longest
    for start in range(0, len(text), chunk_size):
        left = max(0, start - overlap)
        stop = min(len(text), start + chunk_size)
        chunks.append((text[left : stop + overlap], start - left, stop - left))
    states = viterbi_decode([lattice.transfer(*chunk) for chunk in chunks], START, None)
    spans = [
        lattice.between(*chunk, *pair) for chunk, pair in zip(chunks, pairwise(states))
    ]
    return lattice.encode(spans).flatten().to_pylist()


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(FRAGMENTS), st.integers(1, 12))),
    st.integers(17, 30),
)
def test_bpe_encoding_matches_sentencepiece_for_any_chunk_size(bpe, parts, chunk_size):
    lattice, processor = bpe
    text = "".join(fragment * repeats for fragment, repeats in parts)
    assert scan_and_encode(
        lattice, processor.normalize(text), chunk_size
    ) == processor.encode(text)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.text("aaabbb ", max_size=60), st.integers(4, 9))
def test_unigram_path_is_optimal_for_any_chunk_size(unigram, text, chunk_size):
    lattice, processor = unigram
    ids = scan_and_encode(lattice, processor.normalize(text), chunk_size)
    expected_ids = processor.encode(text)
    assert processor.decode(ids) == processor.decode(expected_ids)
    assert sum(map(processor.get_score, ids)) == sum(
        map(processor.get_score, expected_ids)
    )


def test_max_plus_product_is_associative():
    rng = random.Random(0)
    cells = [(i, j) for i in range(4) for j in range(4)]
    a, b, c = (
        {cell: -rng.randrange(9) for cell in rng.sample(cells, 9)} for _ in range(3)
    )
    assert reduce(multiply, [a, b, c]) == multiply(a, multiply(b, c))


@pytest.mark.parametrize("options", [{}, {"chunk_chars": 50, "chunks_per_group": 7}])
def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, bpe, options):
    unspaced_text = "".join(random.Random(0).choices("acgt", k=2000))
    docs = table(
        spark,
        make_edge_case_rows()
        + make_document_rows([unspaced_text, " " * 333, " lead and trail "]),
    )
    encoded = encode(docs.withColumn("token_ids", docs.lang), **options).cache()
    texts = docs.select("doc_id", "text").collect()
    expected = [
        (doc_id, None if text is None else bpe[1].encode(text))
        for doc_id, text in texts
    ]
    assert_rows(encoded.select("doc_id", "token_ids"), expected)
    assert_rows(
        decode(encoded).select(*(f"`{name}`" for name in docs.columns)), docs.collect()
    )
    encoded.unpersist()


def test_invalid_token_ids_decode_to_placeholders(spark, bpe):
    lead_byte_id = bpe[1].piece_to_id("<0xC3>")
    rows = [([lead_byte_id],), ([-1],), ([None],), ([1, 2],)]
    decoded = decode(spark.createDataFrame(rows, "token_ids array<int>")).collect()
    assert [row.text.strip() for row in decoded] == ["�", "⁇", "⁇", ""]


def test_accepts_empty_table_and_rejects_undersized_chunks(spark):
    assert decode(encode(table(spark, []).select("text"))).collect() == []
    with pytest.raises(ValueError, match="longest piece"):
        encode(table(spark, []), chunk_chars=8)
