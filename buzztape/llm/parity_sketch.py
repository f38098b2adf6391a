"""Parity sketches of the shingle sets of a batch of texts.

Conceptually, a sketch is a vector of 2**64 bits in which each shingle flips the bit indexed by its
hash. A shingle shared by two sets flips the same bit in both, so the Hamming distance between two
sketches is at most the size of the sets' symmetric difference. XOR folding preserves this bound.

The sketch is used in two forms. Folded to `FOLDED_BITS`, it prunes candidate pairs without reading
their shingles. Split into more parts than a similar pair can differ in, it yields join keys: by the
pigeonhole principle, such a pair has at least one identical part. Sets in the same size band are
split the same way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from buzztape.llm.runtime import positions_within_groups
from buzztape.llm.words import Words, combine_hashes

FOLDED_BITS = 1024

# Extra parts per band, so that the shingles of very small sets rarely collide in just a few parts.
SPARE_PARTS = 32


class BlockingKeys(NamedTuple):
    """A text's join keys in a globally consistent order, and its centrality score.

    `centrality` is the mean log frequency of the text's rarest parts. In a group of
    near-duplicates, it is highest for the text that the others were derived from.
    """

    signatures: np.ndarray
    centrality: float


class Sketches:
    """Parity sketches for a batch of texts, with a Jaccard similarity threshold of `percent`.

    `sets` holds each text's sorted distinct shingle hashes, and `sizes` holds the size of each set.
    """

    def __init__(self, texts: pa.Array, width: int, percent: int) -> None:
        words = Words(texts)
        is_shingle_end = (
            words.places >= np.minimum(words.counts, width)[words.owners] - 1
        )
        end_offsets = np.cumsum(
            np.bincount(words.owners[is_shingle_end], minlength=len(texts))
        )
        shingles = np.split(
            words.ending_at_each(width)[is_shingle_end], end_offsets[:-1]
        )
        self.sets = [_sorted_distinct(hashes) for hashes in shingles]
        self.sizes = np.array([len(hashes) for hashes in self.sets])
        self._percent = percent

    def parts(self) -> tuple[np.ndarray, list[tuple[int, slice, int]]]:
        """Return all part signatures, and (text index, part slice, tolerance) per text and band.

        Band b covers set sizes with bit length b. A pair is matched in the band of its smaller set,
        so each set is also split for any lower bands that could contain a match. Within a band,
        similar sets differ in at most `tolerance` parts. A signature hashes the band, the part
        index and the part's parity bits.
        """
        band_slices = []
        hash_arrays = [np.zeros(0, np.uint64)]
        part_indices = [np.zeros(0, np.uint64)]
        offset = 0
        for text_idx, (hashes, size) in enumerate(zip(self.sets, self.sizes.tolist())):
            min_match_size = -(-size * self._percent // 100)
            for band in range(
                max(1, min_match_size.bit_length()), size.bit_length() + 1
            ):
                part_count = 2 * self._tolerance(1 << band) + SPARE_PARTS
                tolerance = self._tolerance(min(size, 1 << band))
                band_slices.append(
                    (text_idx, slice(offset, offset + part_count), tolerance)
                )
                hash_arrays.append(hashes)
                part_indices.append(((hashes >> 32) * part_count >> 32) + offset)
                offset += part_count
        parities = np.zeros(offset, np.uint64)
        np.bitwise_xor.at(
            parities,
            np.concatenate(part_indices).view(np.int64),
            np.concatenate(hash_arrays),
        )
        part_counts = np.array(
            [part_slice.stop - part_slice.start for _, part_slice, _ in band_slices],
            np.int64,
        )
        part_ids = (
            np.repeat(part_counts, part_counts) << 32
        ) + positions_within_groups(part_counts)
        return combine_hashes(part_ids.view(np.uint64), parities), band_slices

    def listings(self, frequencies: np.ndarray) -> dict[int, BlockingKeys]:
        """Return the blocking keys needed to find all matches of each text, by text index.

        `frequencies` holds the corpus counts of the sorted distinct signatures, with 0 for those
        that occur once. Keys are chosen by prefix filtering: if all sets order their parts the same
        way, the first part a similar pair shares is among the first `tolerance` + 1 of both.
        Ordering by ascending frequency keeps empty parts and common passages out of the join, and
        parts unique to one text need not be indexed.
        """
        signatures, band_slices = self.parts()
        part_frequencies = frequencies[np.unique(signatures, return_inverse=True)[1]]
        prefixes_by_text: dict[int, list[np.ndarray]] = {}
        for text_idx, part_slice, tolerance in band_slices:
            if np.count_nonzero(part_frequencies[part_slice] == 0) <= tolerance:
                ranked_parts = part_slice.start + np.lexsort(
                    (signatures[part_slice], part_frequencies[part_slice])
                )
                prefixes_by_text.setdefault(text_idx, []).append(
                    ranked_parts[: tolerance + 1]
                )

        def build_blocking_keys(part_indices: np.ndarray) -> BlockingKeys:
            shared_signatures = signatures[
                part_indices[part_frequencies[part_indices] > 0]
            ]
            return BlockingKeys(
                shared_signatures.view(np.int64),
                np.log1p(part_frequencies[part_indices]).mean(),
            )

        return {
            text_idx: build_blocking_keys(np.concatenate(prefixes))
            for text_idx, prefixes in prefixes_by_text.items()
        }

    def folded(self, text_idx: int) -> np.ndarray:
        """Return a text's sketch XOR-folded to `FOLDED_BITS`, as 64-bit words."""
        flip_counts = np.bincount(
            (self.sets[text_idx] % FOLDED_BITS).view(np.int64), minlength=FOLDED_BITS
        )
        return np.packbits(flip_counts % 2 == 1).view(np.int64)

    def _tolerance(self, size: int) -> int:
        """Return the maximum symmetric difference of similar sets sharing up to `size` shingles."""
        return size * (100 - self._percent) // self._percent


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    return values[is_first_occurrence]
