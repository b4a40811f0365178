"""License detection using MinHash LSH to find candidates and exact containment to verify them.

Texts and templates are compared as sets of word shingles, ignoring ASCII case and punctuation, so
line breaks and comment markers have no effect. Templates of similar length share an index. For each
index, a text is split into sliding windows with 50% overlap, so any notice fits entirely in one.
A window that collides with a template in an LSH band is then verified against the template's words.

Templates are size-checked and shipped to executors in the task closure, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, when

from recadero.llm.batches import (
    apply_batched_udf,
    bounded_slices,
    flatten_to_bytes,
    ranges,
    run_offsets,
)
from recadero.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from recadero.llm.words import (
    WordBatch,
    find,
    in_ascii_range,
    mix_hashes,
    window_hashes,
    window_starts,
)

MAX_TEMPLATE_BYTES = 16 << 20
MAX_TEMPLATES = 10_000

# A notice may be longer than its template by this factor, to allow for inserted names, years, etc.
_WINDOW_LENGTH_FACTOR = 1.25
_HASHES_PER_BATCH = 1 << 21

_MATCH_FIELDS = dict(
    license="string", category="string", start="int32", end="int32", containment="f8"
)
_MATCHES_TYPE = pa.list_(pa.struct(_MATCH_FIELDS))

Shingle = tuple[bytes, ...]


@dataclass(frozen=True)
class ScanSettings:
    """Shingling, matching and LSH parameters for a license scan.

    A window matches a template if it holds at least a ``containment`` fraction of its shingles.
    The number of bands is chosen to keep the false negative rate at or below ``miss_probability``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    rows_per_band: int = 2
    miss_probability: float = 1e-6

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the number of bands needed at a matching window's minimum Jaccard similarity."""
        min_overlap = self.containment * template_shingles
        min_jaccard = min_overlap / (window_shingles + template_shingles - min_overlap)
        log_band_miss_prob = math.log1p(-(min_jaccard**self.rows_per_band))
        return math.ceil(math.log(self.miss_probability) / log_band_miss_prob)


def find_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> Column:
    """Return the license notices found in ``text``, ordered by position.

    Each match has ``license``, ``category``, ``start``, ``end`` and ``containment``. Positions are
    code point offsets, and the end is exclusive. Among overlapping matches, the one with the
    highest containment is kept; ties go to the longer template, then to the earlier one. Null or
    empty texts have no matches, and long texts are scanned without truncation.
    """
    total_bytes = sum(len(template.text.encode()) for template in templates)
    if total_bytes > MAX_TEMPLATE_BYTES or len(templates) > MAX_TEMPLATES:
        raise ValueError(
            "too many templates to send to every task; scan with some at a time"
        )
    return apply_batched_udf(
        LicenseIndex(templates, settings).scan, text, _MATCHES_TYPE
    )


def strictest_category(matches: Column) -> Column:
    """Return the most restrictive of ``CATEGORIES`` in ``matches``, or null if there is none."""
    categories = matches["category"]
    return coalesce(
        *(when(array_contains(categories, name), name) for name in CATEGORIES[::-1])
    )


class _Match(NamedTuple):
    containment: float
    template: int
    first_word: int
    last_word: int


class LicenseIndex:
    """Shingle sets of the templates, with one LSH index per window stride."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], settings: ScanSettings
    ) -> None:
        self._templates = list(templates)
        self._settings = settings
        texts = pa.array([template.text for template in templates], pa.string())
        batch = _ShingleBatch(texts, settings.shingle_words)
        self._shingles, by_stride = [], defaultdict(dict)
        for template_id, template in enumerate(templates):
            starts = batch.starts_in(template_id)
            if not len(starts):
                raise ValueError(
                    f"a template of {template.license} is shorter than one shingle"
                )
            self._shingles.append(frozenset(batch.spelled(starts)))
            stride = (
                1 << (math.ceil(_WINDOW_LENGTH_FACTOR * len(starts)) - 1).bit_length()
            )
            by_stride[stride][template_id] = np.unique(batch.hashes[starts])
        self._bands = [
            _MinHashBands(stride, hash_sets, settings)
            for stride, hash_sets in by_stride.items()
        ]
        self._known = np.unique(batch.hashes[batch.starts])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text.

        Shingles that appear in no template are filtered out of the windows. They cannot contribute
        to containment, so dropping them only raises the similarity of a true match, and it leaves
        nearly all windows of ordinary prose empty.
        """
        batch = _ShingleBatch(texts, self._settings.shingle_words)
        matches_by_text = defaultdict(list)
        starts = batch.starts[find(batch.hashes[batch.starts], self._known)[0]]
        for lsh_index in self._bands:
            for window, template_id in lsh_index.retrieve(batch, starts):
                if match := self._verify(batch, window, template_id):
                    matches_by_text[batch.owners[match.first_word]].append(match)
        results = [[] for _ in range(len(texts))]
        for text_id, matches in matches_by_text.items():
            results[text_id] = self._describe(
                batch, text_id, self._without_overlaps(matches)
            )
        return pa.array(results, _MATCHES_TYPE)

    def _verify(
        self, batch: _ShingleBatch, window: np.ndarray, template_id: int
    ) -> _Match | None:
        template_shingles = self._shingles[template_id]
        window_shingles = batch.spelled(window)
        shared = [
            (start, shingle)
            for start, shingle in zip(window, window_shingles)
            if shingle in template_shingles
        ]
        containment = len({shingle for _, shingle in shared}) / len(template_shingles)
        if containment < self._settings.containment:
            return None
        # If the notice repeats within the window, use the span of its first complete occurrence.
        last = max({shingle: start for start, shingle in reversed(shared)}.values())
        first = min(
            {shingle: start for start, shingle in shared if start <= last}.values()
        )
        return _Match(
            containment, template_id, first, last + self._settings.shingle_words - 1
        )

    def _without_overlaps(self, matches: Iterable[_Match]) -> list[_Match]:
        def priority_key(match: _Match) -> tuple:
            template_size = len(self._shingles[match.template])
            span = match.last_word - match.first_word
            return (
                -match.containment,
                -template_size,
                match.template,
                span,
                match.first_word,
            )

        selected, covered = [], set()
        for match in sorted(matches, key=priority_key):
            if covered.isdisjoint(
                word_range := range(match.first_word, match.last_word + 1)
            ):
                selected.append(match)
                covered.update(word_range)
        return sorted(selected, key=lambda match: match.first_word)

    def _describe(
        self, batch: _ShingleBatch, text: int, matches: list[_Match]
    ) -> list[tuple]:
        words = batch.words
        start, end = words.text_bounds[text : text + 2]
        char_offsets = start + np.flatnonzero(words.data[start:end] & 0xC0 != 0x80)
        records = []
        for containment, template_id, first_word, last_word in matches:
            span = char_offsets.searchsorted(
                [words.begins[first_word], words.ends[last_word]]
            )
            template = self._templates[template_id]
            records.append((template.license, template.category, *span, containment))
        return records


class _ShingleBatch:
    """Word shingles for a batch of texts, each identified by the index of its first word."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
        is_word_byte = (
            in_ascii_range(data, "a", "z")
            | in_ascii_range(data, "0", "9")
            | (data >= 0x80)
        )
        # These UTF-8 lead bytes start separators: no-break space, copyright sign, quotes, dashes.
        for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
            symbol_starts = np.flatnonzero(data == lead_byte)
            is_word_byte[
                ranges(symbol_starts, np.full(len(symbol_starts), num_bytes))
            ] = False
        self.words = WordBatch(data, offsets, is_word_byte)
        self._width = width
        self.owners = self.words.owners()
        self.starts = window_starts(self.owners, width)
        self.hashes = window_hashes(self.words.hashes(), width)

    def starts_in(self, text: int) -> np.ndarray:
        return np.arange(
            self.words.bounds[text], self.words.bounds[text + 1] - self._width + 1
        )

    def spelled(self, starts: np.ndarray) -> list[Shingle]:
        codes = self.words.codes[starts[:, None] + np.arange(self._width)]
        return list(map(tuple, self._vocabulary[codes].tolist()))

    @cached_property
    def _vocabulary(self) -> np.ndarray:
        return self.words.vocabulary.to_numpy(zero_copy_only=False)


class _MinHashBands:
    """MinHash LSH index of the templates that fit in a window of ``2 * stride`` shingles."""

    def __init__(
        self, stride: int, hash_sets: dict[int, np.ndarray], settings: ScanSettings
    ) -> None:
        self._stride = stride
        min_set_size = min(map(len, hash_sets.values()))
        self._fewest_shingles = settings.containment * min_set_size - 1e-9
        shape = settings.rows_per_band, settings.bands(min_set_size, 2 * stride)
        self._salts = np.random.default_rng(0).integers(
            1 << 64, size=shape, dtype=np.uint64
        )
        self._known = np.unique(np.concatenate(list(hash_sets.values())))
        keys = np.concatenate(
            [self._band_keys(hashes, [0])[0] for hashes in hash_sets.values()]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._templates = np.repeat(list(hash_sets), shape[1])[order]

    def retrieve(
        self, batch: _ShingleBatch, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the (window shingle starts, template ID) candidate pairs that collide in a band."""
        shingle_starts, sizes = self._windows(batch, starts)
        ends = np.cumsum(sizes)
        for chunk in bounded_slices(sizes * self._salts.size, _HASHES_PER_BATCH):
            offsets = ends[chunk] - sizes[chunk]
            hashes = batch.hashes[shingle_starts[offsets[0] : ends[chunk][-1]]]
            keys = self._band_keys(hashes, offsets - offsets[0])
            collisions, bucket_starts = find(keys.ravel(), self._keys)
            counts = (
                self._keys.searchsorted(keys.take(collisions), "right") - bucket_starts
            )
            window_ids = np.repeat(chunk.start + collisions // keys.shape[1], counts)
            pairs = np.unique(
                window_ids * MAX_TEMPLATES
                + self._templates[ranges(bucket_starts, counts)]
            )
            for window_id, template_id in zip(*np.divmod(pairs, MAX_TEMPLATES)):
                yield shingle_starts[
                    ends[window_id] - sizes[window_id] : ends[window_id]
                ], template_id

    def _windows(
        self, batch: _ShingleBatch, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle starts and sizes of windows large enough to match a template."""
        starts = np.tile(starts[find(batch.hashes[starts], self._known)[0]], 2)
        text_ids = batch.owners[starts]
        window_ids = (starts - batch.words.bounds[text_ids]) // self._stride
        window_ids[len(window_ids) // 2 :] += 1
        order = np.lexsort((starts, window_ids, text_ids))
        sizes = np.diff(run_offsets(text_ids[order], window_ids[order]))
        meets_min_size = sizes >= self._fewest_shingles
        return starts[order][np.repeat(meets_min_size, sizes)], sizes[meets_min_size]

    def _band_keys(self, hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
        """Compute one key per band for each set of ``hashes``. The sets start at ``offsets``."""
        keys = np.uint64(0)
        for salts in self._salts:
            keys = mix_hashes(keys) + np.minimum.reduceat(
                mix_hashes(hashes[:, None] ^ salts), offsets
            )
        return keys
