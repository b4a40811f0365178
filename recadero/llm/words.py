"""Vectorized word splitting and rolling n-gram hashes for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from recadero.llm.batches import to_binary_array, sizes_to_offsets, flatten_to_bytes

# Odd multipliers with well-mixed bits, as in the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class WordBatch:
    """Dictionary-encoded words (runs of bytes in ``word_mask``), indexed across a batch of texts.

    Word ``n`` is ``data[begins[n]:ends[n]]`` and equals ``vocabulary[codes[n]]``. Text ``t``
    contains the words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> None:
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[:-1] & word_mask[1:]
        is_continuation[text_offsets] = False
        self.data, self.text_bounds = data, text_offsets
        self.begins = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.begins, text_offsets)
        encoded = to_binary_array(
            data[word_mask], sizes_to_offsets(self.ends - self.begins)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordBatch:
        """Split ``texts`` into words on ASCII whitespace."""
        data, offsets = flatten_to_bytes(texts)
        return cls(
            data, offsets, (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.array(
            [xxh3_64_intdigest(word, seed) for word in distinct_words], np.uint64
        )
        return vocab_hashes.take(self.codes)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range ``first`` to ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix_hashes(hashes[:-step] * _GOLDEN + hashes[step:])
        current_size += step
    return hashes


def window_starts(text_indices: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of each window of ``window_size`` words within a single text."""
    end_text_indices = text_indices[window_size - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a deterministic, bijective bit mixer to 64-bit values."""
    hashes = hashes ^ (hashes >> 30)
    hashes *= _SCRAMBLE
    hashes ^= hashes >> 31
    return hashes


def find(
    hashes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``hashes`` in ``sorted_hashes`` and return the indices of the matches in each array.

    A prefilter on the low bits rejects most hashes first, which is far cheaper than binary search.
    """
    mask = (1 << (len(sorted_hashes).bit_length() + 4)) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[sorted_hashes & mask] = True
    candidates = np.flatnonzero(prefilter.take((hashes & mask).view(np.int64)))
    positions = np.searchsorted(sorted_hashes, hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]
