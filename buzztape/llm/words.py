"""Tokenize batches of text into 64-bit hashes of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buzztape.llm.runtime import concat_utf8_bytes, positions_within_groups

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Words that fit in two uint64s use vectorized hashing; rare longer ones are hashed individually.
_SHORT_BYTES = 16
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    mixed = left * _GOLDEN + right
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def count_total_words(texts: pa.Array) -> int:
    """Return the total word count across all texts."""
    return len(_word_spans(*concat_utf8_bytes(texts))[0])


class Words:
    """Flattened word hashes for a batch of texts. A-Z is lowercased, and null texts have no words.

    `counts` holds the word count of each text. For each word, `owners` holds the index of its text
    and `places` holds its position within that text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, lengths = concat_utf8_bytes(pc.ascii_lower(texts))
        starts, sizes = _word_spans(data, lengths)
        self.hashes = _hash_spans(data, starts, sizes)
        self.counts = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.places = positions_within_groups(self.counts)

    def ending_at_each(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, truncated at the start of its text."""
        ngram_hashes = self.hashes
        is_first = self.places == 0
        for _ in range(order - 1):
            ngram_hashes = np.where(
                is_first,
                self.hashes,
                combine_hashes(np.roll(ngram_hashes, 1), self.hashes),
            )
        return ngram_hashes

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and text indices of all n-grams with exactly `order` words."""
        is_complete = self.places >= order - 1
        return self.ending_at_each(order)[is_complete], self.owners[is_complete]


def _word_spans(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start offset and byte length within the concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[np.cumsum(lengths)] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    padded = data.tobytes() + bytes(_SHORT_BYTES)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = sizes.view(np.uint64)
    for offset in range(0, _SHORT_BYTES, 8):
        chunk = uint64_windows[starts + offset] & _LEADING_BYTE_MASKS.take(
            sizes - offset, mode="clip"
        )
        hashes = combine_hashes(hashes, chunk)
    long_word_idx = np.flatnonzero(sizes > _SHORT_BYTES)
    spans = zip(
        starts[long_word_idx].tolist(), (starts + sizes)[long_word_idx].tolist()
    )
    digests = (xxhash.xxh3_64_intdigest(padded[start:stop]) for start, stop in spans)
    hashes[long_word_idx] = np.fromiter(digests, np.uint64, len(long_word_idx))
    return hashes
