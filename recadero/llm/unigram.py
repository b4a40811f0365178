"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds every piece at every byte offset of a text, and the Viterbi algorithm
picks the segmentation with the highest sum of log scores. Out-of-vocabulary characters use byte
fallback. The SentencePiece library is used only to read the vocabulary file; nothing is trained.

Texts are not normalised, so decoding is lossless. Spaces match the whitespace marker ``▁`` in
pieces, and a literal marker in the text is encoded as bytes so that it also survives a round trip.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from recadero.llm.batches import (
    batch_slices,
    apply_batched_udf,
    to_binary_array,
    sizes_to_offsets,
    flatten_to_bytes,
    to_list_array,
    ranges,
    run_offsets,
)
from recadero.llm.tokens import ID_LIST_TYPE, WordCache
from recadero.llm.trie import DoubleArrayTrie

MARKER, UNKNOWN = "▁", " ⁇ "

# A byte-fallback character scores this much less than the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_LATTICE_BYTES = 128 << 10
_ROUND_TRIP_TYPE = pa.struct({"ids": ID_LIST_TYPE, "round_trip": pa.bool_()})


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id.

    ``surfaces`` holds each piece's bytes, and ``scores`` its log score (``None`` for pieces that
    are never matched against text). ``byte_ids`` are the ids of the 256 byte-fallback pieces.
    """

    surfaces: tuple[bytes, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str | os.PathLike) -> PieceModel:
        """Load a ``.model`` file with byte fallback. The result is serialized with each task.

        BPE model files store merge ranks instead of log-probabilities. Their pieces are scored
        by Zipf's law, with a probability inversely proportional to their rank.
        """
        processor = SentencePieceProcessor(model_file=os.fspath(path))
        byte_ids = tuple(
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        )
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")
        ids = range(processor.get_piece_size())
        special_surfaces = {
            i: b"" for i in ids if processor.is_control(i) or processor.is_unused(i)
        }
        special_surfaces |= {processor.unk_id(): UNKNOWN.encode()}
        special_surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        scores = {i: processor.get_score(i) for i in ids if i not in special_surfaces}
        if all(score.is_integer() for score in scores.values()):
            weights = 1 / np.arange(1, len(scores) + 1)
            ranked_ids = sorted(scores, key=scores.get, reverse=True)
            scores = dict(zip(ranked_ids, np.log(weights / weights.sum()).tolist()))
        piece_bytes = (
            processor.id_to_piece(i).replace(MARKER, " ").encode() for i in ids
        )
        surfaces = tuple(
            special_surfaces.get(i, surface) for i, surface in enumerate(piece_bytes)
        )
        return cls(surfaces, tuple(map(scores.get, ids)), byte_ids)


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode ``text`` to the piece ids of its highest-scoring segmentation.

    A space is prepended to mark the first word. Null input returns null, and an empty text returns
    an empty list. Ties go to the segmentation whose last pieces are longest. Time and memory are
    linear in the length of the text.
    """
    return apply_batched_udf(
        lambda texts: _get_segmenter(model).encode(texts), text, ID_LIST_TYPE
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ``ids`` to text, converting markers to spaces and dropping the leading one.

    Null input returns null. Control pieces are omitted, an unknown, null or out-of-range id becomes
    ``⁇`` surrounded by spaces, and invalid UTF-8 becomes the replacement character.
    """
    return apply_batched_udf(_PieceDecoder(model).decode, ids, pa.string())


def encode_and_verify_pieces(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of the piece ``ids`` and ``round_trip``, whether they decode to ``text``.

    Unlike using ``encode_pieces`` and ``decode_pieces`` together, this needs only one Python worker
    per task.
    """
    decoder = _PieceDecoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = _get_segmenter(model).encode(texts)
        decoded = decoder.decode(ids)
        is_lossless = pc.coalesce(
            pc.equal(decoded, texts), pc.and_(decoded.is_null(), texts.is_null())
        )
        return pa.StructArray.from_arrays([ids, is_lossless], type=_ROUND_TRIP_TYPE)

    return apply_batched_udf(encode_and_verify, text, _ROUND_TRIP_TYPE)


class _PieceDecoder:
    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array([*model.surfaces, UNKNOWN.encode()])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        pieces = self._surfaces.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, piece_offsets = flatten_to_bytes(pieces)
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        byte_strings = to_binary_array(data, text_offsets).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())


class _Segmenter:
    def __init__(self, model: PieceModel) -> None:
        piece_to_id = {
            model.surfaces[i]: i
            for i, score in enumerate(model.scores)
            if score is not None
        }
        self._trie = DoubleArrayTrie(piece_to_id)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._scores = np.array([score or 0.0 for score in model.scores])
        is_leading_byte = np.arange(256) & 0xC0 != 0x80
        self._scores[self._byte_ids] = (
            self._scores.min() - FALLBACK_PENALTY
        ) * is_leading_byte
        self._pieces_span_words = any(
            b" " in piece.lstrip(b" ") for piece in piece_to_id
        )
        self._memo = WordCache(self._segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts, segmenting and caching word by word unless a piece can span two words."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        data, offsets = flatten_to_bytes(prefixed)
        if self._pieces_span_words:
            ids = self._segment(to_binary_array(data, offsets))
        else:
            is_space = data == ord(" ")
            ids = self._memo.ids(data, offsets, is_space[1:] & ~is_space[:-1])
        return pa.ListArray.from_arrays(
            ids.offsets, ids.values, ID_LIST_TYPE, mask=texts.is_null()
        )

    def _segment(self, strings: pa.Array) -> pa.ListArray:
        slices = batch_slices(strings, _LATTICE_BYTES)
        return pa.concat_arrays(
            [
                self._best_paths(*flatten_to_bytes(strings[row_slice]))
                for row_slice in slices
            ]
        )

    def _best_paths(self, data: np.ndarray, string_offsets: np.ndarray) -> pa.ListArray:
        """Run the Viterbi algorithm, vectorized over all strings.

        Positions that no piece spans split the lattice into independent sublattices. Each step
        relaxes the edges that start at the same relative offset in every sublattice. No two of
        these edges share an end position, so the updates cannot conflict.
        """
        starts, ends, ids = self._lattice(data, string_offsets)
        num_nodes = len(data) + 1
        coverage_delta = np.bincount(starts + 1, minlength=num_nodes) - np.bincount(
            ends, minlength=num_nodes
        )
        split_points = np.flatnonzero(coverage_delta.cumsum() == 0)
        rel_offsets = ranges(0, np.diff(split_points))
        rel_offsets = rel_offsets.astype(
            np.min_scalar_type(rel_offsets.max(initial=0))
        )[starts]
        order = np.argsort(rel_offsets, kind="stable")
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        rel_offsets = rel_offsets[order]

        best_scores = np.full(num_nodes, -np.inf)
        backpointers = np.zeros(num_nodes, np.int64)
        for lo, hi in pairwise(run_offsets(rel_offsets).tolist()):
            prefix_scores = best_scores[starts[lo:hi]] if rel_offsets[lo] else 0.0
            path_scores = prefix_scores + self._scores[ids[lo:hi]]
            improved = np.flatnonzero(path_scores > best_scores[ends[lo:hi]])
            best_scores[ends[lo + improved]] = path_scores[improved]
            backpointers[ends[lo + improved]] = lo + improved

        id_by_position = np.full(len(data), -1, np.int32)
        positions = split_points[1:]
        while len(positions):
            edges = backpointers[positions]
            id_by_position[starts[edges]] = ids[edges]
            positions = starts[edges[rel_offsets[edges] > 0]]
        piece_starts = np.flatnonzero(id_by_position >= 0)
        return to_list_array(
            id_by_position[piece_starts], piece_starts.searchsorted(string_offsets)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each edge: matching pieces and fallback bytes."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.zeros(len(data), np.int64)
        is_known_char = np.zeros(len(data), bool)
        char_widths[char_starts] = np.diff(char_starts, append=len(data))
        edges = []
        for length, starts, ids in self._trie.matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        ):
            edges.append((starts, starts + length, ids))
            is_known_char[starts[char_widths[starts] == length]] = True
        unknown_starts = char_starts[~is_known_char[char_starts]]
        fallback_positions = ranges(unknown_starts, char_widths[unknown_starts])
        edges.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self._byte_ids[data[fallback_positions]],
            )
        )
        return tuple(map(np.concatenate, zip(*edges)))


@lru_cache(maxsize=1)
def _get_segmenter(model: PieceModel) -> _Segmenter:
    """Return a cached segmenter, so each Python worker builds its trie and word cache once."""
    return _Segmenter(model)
