"""SentencePiece segmentation as a best-path search over a piece lattice in the (max, +) semiring.

The state at a chunk boundary is the piece covering the preceding character. It is encoded by how
far that piece extends before and after the boundary. The start of a text is state 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from buzztape.llm.max_plus import TransferMatrix, multiply
from buzztape.llm.piece_vocabulary import Vocabulary
from buzztape.llm.runtime import concat_utf8_bytes, list_array

START = 0

CACHED_PAIRS = 1 << 18

# Maximum segment length for batched Viterbi decoding. Longer segments are too rare to amortize
# the per-step overhead.
LANE_CHARS = 40

_STATE_STRIDE = 1 << 15
_UNREACHABLE = (-math.inf, "")
_CODE_BITS = 21
_END_OF_RUN = (1 << _CODE_BITS) - 1


class Lattice:
    """Computes best paths and transfer matrices for a SentencePiece model.

    Only the model file is pickled. A worker retains a broadcast lattice and its caches for as long
    as its tasks use it.
    """

    def __init__(self, model: bytes) -> None:
        self.vocabulary = vocabulary = Vocabulary(model)
        self._lanes = _BatchedViterbi(vocabulary)
        self._weight = lru_cache(CACHED_PAIRS // 8)(vocabulary.step_weight)
        self.transfer = lru_cache(16)(self._transfer)
        # Mark byte pairs that can be adjacent within a character or piece. Every path has a
        # boundary at an unmarked pair, so the segments between such boundaries are independent.
        self._glued = np.zeros((256, 256), bool)
        self._glued[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self._glued[pair] = True

    def __reduce__(self) -> tuple:
        return Lattice, (self.vocabulary.model,)

    def encode(self, normalised_texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids on each text's best path, decoding each distinct segment once."""
        data, lengths = concat_utf8_bytes(pa.array(normalised_texts, pa.string()))
        text_offsets = np.concatenate([[0], np.cumsum(lengths)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._glued.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        paths = self._best_paths(segments.dictionary).take(segments.indices)
        token_offsets = paths.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        return list_array(paths.values, np.diff(token_offsets))

    @staticmethod
    def between(
        text: str, start: int, stop: int, entry_state: int, exit_state: int
    ) -> str:
        """Return the text of pieces starting in `text[start:stop]`, given the boundary states."""
        return text[
            start + entry_state % _STATE_STRIDE : stop + exit_state % _STATE_STRIDE
        ]

    def _transfer(self, text: str, start: int, stop: int) -> TransferMatrix:
        """Return the transfer matrix of the chunk `text[start:stop]`.

        `text` must include one piece of context on each side where the document continues. The span
        between the chunk's first and last guaranteed boundaries adds the same weight to every path,
        so it is skipped.
        """
        entry_pieces = {START: ""} if start == 0 else {}
        for pos in range(start):
            for piece in self.vocabulary.pieces_at(text, pos):
                if pos + len(piece) >= start:
                    entry_pieces[_encode_state(piece, pos + len(piece) - start)] = piece

        def is_boundary(pos: int) -> bool:
            return not self._glued[text[pos - 1].encode()[-1], text[pos].encode()[0]]

        def get_exit_weights(
            best: dict[int, tuple[float, str]], entry_state: int
        ) -> TransferMatrix:
            final_steps = (
                (end - stop, *step) for end, step in best.items() if end >= stop
            )
            return {
                (entry_state, _encode_state(piece, lookahead)): weight
                for lookahead, weight, piece in final_steps
            }

        interior_positions = range(start + 1, stop)
        first_boundary = next(filter(is_boundary, interior_positions), None)
        forward_passes = (
            (
                entry_state,
                self._sweep(
                    text,
                    start + entry_state % _STATE_STRIDE,
                    first_boundary or stop,
                    piece,
                ),
            )
            for entry_state, piece in entry_pieces.items()
        )
        if first_boundary is None:
            return dict(
                cell
                for entry_state, best in forward_passes
                for cell in get_exit_weights(best, entry_state).items()
            )
        prefix_matrix = {
            (entry_state, START): best[first_boundary][0]
            for entry_state, best in forward_passes
            if first_boundary in best
        }
        last_boundary = next(filter(is_boundary, reversed(interior_positions)))
        return multiply(
            prefix_matrix,
            get_exit_weights(self._sweep(text, last_boundary, stop, ""), START),
        )

    def _sweep(
        self, text: str, start: int, stop: int, entry_piece: str
    ) -> dict[int, tuple[float, str]]:
        """Run the Viterbi forward pass over pieces that start before `stop`.

        Returns the weight and last piece of the best path to each position. One path per position
        is enough: unigram weights do not depend on the previous piece, and BPE has only one path.
        """
        best = {start: (0.0, entry_piece)}
        for pos in range(start, stop):
            if pos in best:
                path_weight, prev_piece = best[pos]
                for piece in self.vocabulary.pieces_at(text, pos):
                    weight = path_weight + self._weight(prev_piece, piece)
                    end = pos + len(piece)
                    if weight > best.get(end, _UNREACHABLE)[0]:
                        best[end] = weight, piece
        return best

    def _best_paths(self, segments: pa.StringArray) -> pa.ListArray:
        paths = self._lanes.best_paths(segments)
        fallback_indices = np.flatnonzero(pc.list_value_length(paths).to_numpy() == 0)
        fallback_paths = pa.array(
            map(self._backtrace, segments.take(fallback_indices).to_pylist()),
            paths.type,
        )
        order = np.arange(len(segments))
        order[fallback_indices] = len(segments) + np.arange(len(fallback_indices))
        return pa.concat_arrays([paths, fallback_paths]).take(order)

    def _backtrace(self, segment: str) -> list[int]:
        best = self._sweep(segment, 0, len(segment), "")
        pos = len(segment)
        pieces = []
        while pos:
            pieces.append(best[pos][1])
            pos -= len(pieces[-1])
        return [
            token_id
            for piece in reversed(pieces)
            for token_id in self.vocabulary.ids_of(piece)
        ]


class _BatchedViterbi:
    """Vectorized Viterbi forward pass and backtrace for many short segments, using a piece trie."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        prefixes = sorted({"", *vocabulary.prefixes, *vocabulary.ids})
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        edge_keys = [
            node_by_prefix[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._trie = pd.Index([-1, *edge_keys])
        # The last element is a sentinel for node -1, which a failed trie lookup returns.
        self._ids = np.array(
            [*(vocabulary.ids.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
        self._lengths = np.array([len(prefix) for prefix in prefixes])

        @lru_cache(CACHED_PAIRS)
        def get_pair_weight(pair_key: int) -> float:
            return vocabulary.step_weight(
                prefixes[pair_key >> 32], prefixes[pair_key & 0xFFFFFFFF]
            )

        self._pair_weight = get_pair_weight

    def best_paths(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each segment.

        Segments longer than `LANE_CHARS` or containing an unknown character get an empty list.
        """
        lengths = pc.utf8_length(segments).to_numpy()
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        joined = " ".join([*segments.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        code_points[ends] = _END_OF_RUN
        unknown_cumsum = np.concatenate(
            [[0], np.cumsum(self._ids[self._trie.get_indexer(code_points)] < 0)]
        )
        batch_indices = np.flatnonzero(
            (lengths <= LANE_CHARS) & (unknown_cumsum[ends] == unknown_cumsum[starts])
        )

        weights = np.full(len(code_points), -np.inf)
        backpointers = np.zeros(len(code_points), np.int64)
        positions = starts[batch_indices]
        weights[positions] = 0
        while len(positions):
            self._extend(
                positions[weights[positions] > -np.inf],
                code_points,
                weights,
                backpointers,
            )
            positions = positions[code_points[positions + 1] != _END_OF_RUN] + 1

        on_path = np.zeros(len(code_points), bool)
        positions = ends[batch_indices]
        while len(positions := positions[backpointers[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._lengths[backpointers[positions]]
        return list_array(
            self._ids[backpointers[on_path]],
            np.diff(np.cumsum(on_path)[ends], prepend=0),
        )

    def _extend(
        self,
        positions: np.ndarray,
        code_points: np.ndarray,
        weights: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Extend the best paths ending at `positions` with every piece that starts there."""
        nodes = np.zeros(len(positions), np.int64)
        length = 0
        while len(positions):
            nodes = self._trie.get_indexer(
                nodes << _CODE_BITS | code_points[positions + length]
            )
            length += 1
            is_piece = self._ids[nodes] >= 0
            starts = positions[is_piece]
            pieces = nodes[is_piece]
            pair_indices, pair_keys = pd.factorize(backpointers[starts] << 32 | pieces)
            step_weights = np.fromiter(
                map(self._pair_weight, pair_keys.tolist()), float, len(pair_keys)
            )
            candidate_weights = weights[starts] + step_weights[pair_indices]
            improved = np.flatnonzero(candidate_weights > weights[starts + length])
            ends = starts[improved] + length
            weights[ends], backpointers[ends] = (
                candidate_weights[improved],
                pieces[improved],
            )
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]


def _encode_state(piece: str, lookahead: int) -> int:
    return (len(piece) - lookahead) * _STATE_STRIDE + lookahead
