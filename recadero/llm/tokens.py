"""Encode texts to token ids using a vocabulary file from the ``tokenizers`` library.

Subword tokenizers encode each word independently, and most words in a corpus are repeats. Tasks
therefore cache token ids per word and call the tokenizer only on cache misses.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recadero.llm.batches import (
    batch_slices,
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    to_list_array,
    ranges,
)
from recadero.llm.words import in_ascii_range

ID_LIST_TYPE = pa.list_(pa.int32())
MEMO_BYTES = 64 << 20

_SLOT_BITS = 23
_BYTE_HASHES = np.random.default_rng(0).integers(1 << _SLOT_BITS, size=1 << 16)


def tokenizer_file(
    name: str | os.PathLike, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory`` (default: ``TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


class TextEncoder:
    """A tokenizer that is serialized with each task, so only the driver needs access to its file.

    Each text is encoded to the ids the library produces without adding special tokens, followed by
    ``end_id``. A null text is treated as empty.
    """

    def __init__(self, path: str | os.PathLike, end_id: int) -> None:
        if end_id < 0:
            raise ValueError("the end id may not be negative")
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    def vocabulary_size(self) -> int:
        return max(_load_tokenizer(self._definition).highest_id, self.end_id) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian int32, and each text's offsets."""
        encoded = _load_tokenizer(self._definition).encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return ids.astype("<i4", copy=False), offsets + np.arange(len(offsets))


class WordCache:
    """A hash table that caches the token ids ``encode_fn`` returns for each word.

    When the cache exceeds ``MEMO_BYTES``, the newer half is evicted, since frequent words tend to
    appear early.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode_fn
        self._words = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.int32)
        self._row_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)

    def ids(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids. ``split_mask`` marks word splits between adjacent bytes."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return to_list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids. Words lost to a collision or eviction are re-encoded."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words.count = self._ids.count = max(self._ids.count // 2, 1)
        data, offsets = flatten_to_bytes(words)
        slots = _hash_words(data, offsets)
        rows = self._row_of_slot.take(slots).clip(max=self._ids.count - 1)
        is_miss = pc.not_equal(self._words.as_binaries().take(rows), words)
        if len(misses := np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))):
            uncached_words = words.take(misses)
            ids = self._encode(uncached_words)
            self._row_of_slot[slots[misses]] = rows[misses] = (
                self._ids.count + np.arange(len(misses))
            )
            self._words.extend(*flatten_to_bytes(uncached_words))
            self._ids.extend(ids.values.to_numpy(), ids.offsets.to_numpy())
        return self._ids.as_lists().take(rows)


class _RaggedBuffer:
    """A growable buffer of variable-length rows with zero-copy Arrow views. Row 0 is empty."""

    def __init__(self, kind: type) -> None:
        self.count = 1
        self._values = np.zeros(0, kind)
        self._bounds = np.zeros(2, np.int32)

    @property
    def nbytes(self) -> int:
        return int(self._bounds[self.count]) * self._values.itemsize + 4 * self.count

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end = int(self._bounds[self.count])
        self._values = _write_to_buffer(self._values, end, values)
        self._bounds = _write_to_buffer(self._bounds, self.count, end + offsets)
        self.count += len(offsets) - 1

    def as_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)

    def as_lists(self) -> pa.ListArray:
        return to_list_array(self._values, self._bounds[: self.count + 1])


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at index ``start`` and return the buffer, reallocated if it was too small."""
    if (end := start + len(values)) > len(buffer):
        prefix = buffer[:start]
        buffer = np.zeros(2 * end, buffer.dtype)
        buffer[:start] = prefix
    buffer[start:end] = values
    return buffer


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each non-empty word by summing a random table entry per (position, byte) pair."""
    table_indices = (ranges(0, np.diff(offsets)) & 0xFF) << 8 | data
    return (
        np.add.reduceat(_BYTE_HASHES.take(table_indices), offsets[:-1])
        & (1 << _SLOT_BITS) - 1
    )


class _LoadedTokenizer:
    """A tokenizer wrapper that caches token ids per word for byte-level tokenizers.

    Texts are split only where the tokenizer itself would split them. Other tokenizer types receive
    each text whole.
    """

    _BYTES_PER_CALL, _WORDS_PER_STRING = 64 << 10, 64

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(texts)
        if not self._is_byte_level:
            return self._encode_each(to_binary_array(data, offsets))
        split_mask = _byte_level_split_points(data)
        unsplittable_rows = self._holding_added_tokens(texts)
        split_mask[
            ranges(offsets[unsplittable_rows], np.diff(offsets)[unsplittable_rows] - 1)
        ] = False
        return self._memo.ids(data, offsets, split_mask)

    def _holding_added_tokens(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of texts containing an added token such as ``<|endoftext|>``.

        Splitting these texts could break the token apart.
        """
        if not self._added:
            return np.zeros(0, np.int64)
        escaped = (
            "".join(rf"\x{{{ord(char):x}}}" for char in token) for token in self._added
        )
        has_added_token = pc.match_substring_regex(texts, "|".join(escaped)).fill_null(
            False
        )
        return np.flatnonzero(has_added_token.to_numpy(zero_copy_only=False))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, then split the ids per word by token byte length.

        The library is twice as fast on multi-word strings as on single words.
        """
        data, offsets = flatten_to_bytes(words)
        is_group_start = np.arange(len(offsets)) % self._WORDS_PER_STRING == 0
        is_group_start[1:] |= np.append(~_byte_level_split_points(data), True)[
            offsets[1:] - 1
        ]
        word_groups = to_binary_array(data, offsets[is_group_start])
        ids = self._encode_each(word_groups).values.to_numpy()
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data) or len(
            self._holding_added_tokens(word_groups.cast("string"))
        ):
            return self._encode_each(words)
        return to_list_array(ids, token_offsets.searchsorted(offsets))

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        encoded = []
        for row_slice in batch_slices(strings, self._BYTES_PER_CALL):
            batch = strings[row_slice].cast(pa.string()).to_pylist()
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded.append(pa.array([result.ids for result in results], ID_LIST_TYPE))
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _LoadedTokenizer:
    """Load one tokenizer per Python worker, single-threaded as Spark runs a task on each core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _LoadedTokenizer(definition)


def _byte_level_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex always splits, regardless of context.

    These lie between an ASCII letter and an ASCII non-letter, and before a space that follows
    a visible ASCII character or a two-byte character from U+00C0 onward.
    """
    is_letter = in_ascii_range(data | 0x20, "a", "z")
    is_visible = in_ascii_range(data, "!", "~")
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_letter_run = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return ends_letter_run | (is_visible[:-1] & (data[1:] == ord(" ")))
