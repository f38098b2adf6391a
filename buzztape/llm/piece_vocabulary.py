"""SentencePiece vocabulary: piece ids, byte representations and transition weights.

In a unigram model, a transition's weight is the score of its piece. A BPE model has no such
scores, but a piece sequence is a valid encoding if and only if re-merging the characters of each
adjacent pair reproduces that pair. BPE weights are therefore 0 or -inf, leaving one valid path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from buzztape.llm.runtime import list_array

WORD_BOUNDARY_MARKER = "▁"


class Vocabulary:
    """The vocabulary of a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: bytes) -> None:
        self.model = model
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._is_bpe = _is_bpe(processor)
        self.ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        piece_bytes = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece] = piece_id
                piece_bytes.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
        self.longest = max(map(len, self.ids))
        self.prefixes = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._unknown_score = min(self._scores.values()) - 10
        self._added_prefix = (
            " " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.model,)

    def normalise(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalisation to each text. Nulls become empty strings."""
        return [
            self._processor.normalize(text) if text else ""
            for text in texts.to_pylist()
        ]

    def pieces_at(self, text: str, start: int) -> Iterator[str]:
        """Yield the pieces that begin at `start`. A single character always counts as a piece."""
        piece = text[start]
        yield piece
        for end in range(start + 2, len(text) + 1):
            if piece not in self.prefixes:
                return
            piece = text[start:end]
            if piece in self.ids:
                yield piece

    def step_weight(self, previous: str, piece: str) -> float:
        """Return the transition weight from `previous` (empty at the start of a text) to `piece`."""
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        symbols = list(previous + piece)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return (
            0.0
            if symbols == ([previous, piece] if previous else [piece])
            else -math.inf
        )

    def ids_of(self, piece: str) -> list[int]:
        """Return a piece's ids, using byte fallback for unknown characters if the model has it."""
        if piece in self.ids or not self._byte_ids:
            return [self.ids.get(piece, self._processor.unk_id())]
        return [self._byte_ids[byte] for byte in piece.encode()]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """Decode each id list to text. Null and out-of-range ids decode as the unknown piece."""
        unk_id = self._processor.unk_id()
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, unk_id
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            list_array(self._spellings.take(flat_ids), lengths), b""
        )
        return [
            (
                text.decode(errors="replace").removeprefix(self._added_prefix)
                if is_valid
                else None
            )
            for text, is_valid in zip(joined.to_pylist(), ids.is_valid().to_pylist())
        ]


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The type is not exposed, but only unigram supports n-best encoding."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return True
    return False
