"""An adaptive, context-mixing range coder for blocks of token ids.

Four predictors share the code space of each id:

- order 2: the id that most recently followed the previous two ids;
- order 1: the id that most recently followed the previous id;
- order 0: all ids seen so far in the block, weighted by frequency;
- a uniform distribution over the vocabulary, for ids not yet seen in the block.

The *winner* of a step is the first predictor to predict the id correctly. Mixing weights are
learned from win counts, conditioned on a *mixer context*: the previous winner and whether orders 1
and 2 agree. Orders 1 and 2 update after every id; the frequencies and weights are refitted each
time the block doubles in length.

Every block starts from an empty model and stores its length and a CRC-32 of its ids, so it can be
decoded and verified independently. Coding is sequential within a block, so NumPy vectorizes across
blocks, one *lane* each. The decoder has to update its model incrementally; the encoder has all ids
up front and computes the same predictions for a whole block at once.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from recadero.llm.batches import sizes_to_offsets

MAX_BLOCK_IDS, MAX_VOCABULARY = 1 << 14, 1 << 24

# Block layout: this header (id count, CRC-32 of the ids), then 32-bit digits, all little-endian.
_HEADER = struct.Struct("<II")
_DIGIT_BITS = 32

# Probabilities use 26 bits. The coder's range stays in (2**30, 2**62].
_PROBABILITY_BITS, _FLOOR_BITS = 26, 30
_FLOOR = 1 << _FLOOR_BITS
_FULL_RANGE = 1 << (_FLOOR_BITS + _DIGIT_BITS)

_ORDER_2, _ORDER_1, _ORDER_0, _UNIFORM = range(4)
_PREDICTORS, _SITUATIONS = 4, 8
# Context hashing for orders 2 and 1. A block has far more distinct bigrams than distinct ids.
_PAIR_BITS = 13
_ID_SLOTS = 1 << 10
_MULTIPLIER = 40_503
_FIRST_EPOCH_STEPS = 32
_IDS_IN_CACHE = 1 << 16

# A decode table *entry* packs an id, its first slot in a predictor's interval, and its number of
# additional slots.
_ID_MASK = MAX_VOCABULARY - 1
_SLOTS_SHIFT = 24
_SLOTS_MASK = (1 << 15) - 1
_FIRST_SHIFT = 39


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids do not match its checksum."""


def encode_blocks(ids: np.ndarray, block_size: int, vocabulary: int) -> list[bytes]:
    """Encode ``ids``, all below ``vocabulary``, in blocks of ``block_size``.

    The last block may be shorter.
    """
    if (
        not 0 < block_size <= MAX_BLOCK_IDS
        or not ids.max(initial=0) < vocabulary <= MAX_VOCABULARY
    ):
        raise ValueError("the block size, the vocabulary or an id is out of range")
    blocks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    if not blocks:
        return []
    lanes = np.zeros((len(blocks), len(blocks[0])), _id_dtype(vocabulary))
    lanes.ravel()[: len(ids)] = ids
    starts, sizes = np.empty((2, *lanes.T.shape), np.int32)
    for first_lane in range(0, len(lanes), batch_size := _IDS_IN_CACHE // block_size):
        batch = slice(first_lane, first_lane + batch_size)
        starts.T[batch], sizes.T[batch] = _coding_intervals(lanes[batch], vocabulary)
    encoder = _Encoder(*lanes.shape)
    for step in range(len(blocks[-1])):
        encoder.narrow(starts[step], sizes[step])
    last_digit_count = encoder.digits_needed(-1)
    for step in range(len(blocks[-1]), len(starts)):
        encoder.narrow(starts[step], sizes[step])
    digits = encoder.finish()
    digits[-1] = digits[-1][:last_digit_count]
    return [
        _pack_header(block) + payload.tobytes()
        for block, payload in zip(blocks, digits)
    ]


def decode_blocks(blocks: Sequence[bytes], vocabulary: int) -> np.ndarray:
    """Decode any sequence of ``blocks`` and concatenate their ids.

    Raises ``CorruptBlockError`` if a block is corrupt.
    """
    if not blocks:
        return np.zeros(0, np.uint32)
    lengths = [_read_block_length(block) for block in blocks]
    decoder = _Decoder(
        [np.frombuffer(block, "<u4", offset=_HEADER.size) for block in blocks]
    )
    lanes = np.zeros((len(blocks), max(lengths)), _id_dtype(vocabulary))
    predictor = _ContextPredictor(len(lanes), lanes.dtype)
    mixer = _Mixer(len(lanes), vocabulary)
    winner = np.zeros(len(lanes), np.uint8)
    for epoch in _epoch_slices(max(lengths)):
        starts, slot_sizes = mixer.shares(epoch.start)
        entries, offsets = _build_decode_table(lanes[:, : epoch.start], vocabulary)
        predicted = entries[: 2 * len(lanes)].reshape(2, -1)
        epoch_ids = np.empty(lanes[:, epoch].T.shape, lanes.dtype)
        outcomes = np.empty(epoch_ids.shape, np.uint8)
        for ids, outcome in zip(epoch_ids, outcomes):
            order2, order1 = predicted[_ORDER_2], predicted[_ORDER_1] = (
                predictor.predict()
            )
            context_offset = _mixer_context_offset(winner, order2 == order1)
            target = decoder.target()
            cell = mixer.first_cells + context_offset
            is_upper = (target >= starts[2:].take(cell)).view(np.uint8)
            cell += (winner := is_upper + is_upper)
            is_next = (target >= starts[1:].take(cell)).view(np.uint8)
            cell += is_next
            winner += is_next
            start = starts.take(cell)
            slot_size = slot_sizes.take(cell)
            # Clip because corrupt or exhausted lanes can produce out-of-bounds indices.
            entry = entries.take(
                offsets.take(cell) + (target - start) // slot_size, mode="clip"
            )
            extra_slots = (entry >> _SLOTS_SHIFT).astype(np.int32) & _SLOTS_MASK
            start += slot_size * (entry >> _FIRST_SHIFT).astype(np.int32)
            decoder.narrow(start, slot_size + slot_size * extra_slots)
            ids[:] = entry & _ID_MASK
            predictor.learn(ids)
            np.add(context_offset, winner, out=outcome)
        lanes[:, epoch] = _blocked_transpose(epoch_ids)
        if epoch.stop < max(lengths):
            mixer.learn(mixer.first_cells + outcomes)
    decoded = [lane[:length] for lane, length in zip(lanes, lengths)]
    for block_index, (block, ids) in enumerate(zip(blocks, decoded)):
        if not block.startswith(_pack_header(ids)):
            raise CorruptBlockError(f"block {block_index} does not match its checksum")
    return np.concatenate(decoded)


def _epoch_slices(num_steps: int) -> Iterator[slice]:
    """Yield a slice per epoch of a block. Frequencies and weights are refitted before each one."""
    start = 0
    while start < num_steps:
        yield slice(start, start := min(max(2 * start, _FIRST_EPOCH_STEPS), num_steps))


def _hash_bigram(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        first * _MULTIPLIER ^ second
    ) * _MULTIPLIER >> 8 * second.itemsize - _PAIR_BITS


def _mixer_context_offset(
    prev_winner: np.ndarray, orders_agree: np.ndarray
) -> np.ndarray:
    """Return the offset of the mixer context's first cell within its lane."""
    return (2 * prev_winner + orders_agree.view(np.uint8)) * _PREDICTORS


class _Mixer:
    """Adaptive mixing weights, with one *cell* per (lane, mixer context, predictor)."""

    def __init__(self, num_lanes: int, vocabulary: int) -> None:
        self.first_cells = np.arange(num_lanes) * _SITUATIONS * _PREDICTORS
        self._wins = np.ones(num_lanes * _SITUATIONS * _PREDICTORS, np.int64)
        self._vocabulary = vocabulary

    def learn(self, winning_cells: np.ndarray) -> None:
        self._wins += np.bincount(winning_cells.ravel(), minlength=len(self._wins))

    def shares(self, num_seen: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's interval start and slot size after ``num_seen`` ids."""
        slots = np.array([1, 1, num_seen, self._vocabulary])[:, None]
        wins = self._wins.reshape(-1, _PREDICTORS).T.copy()
        remaining = (1 << _PROBABILITY_BITS) - slots.sum()
        slot_sizes = 1 + wins * remaining // (wins.sum(axis=0) * np.maximum(slots, 1))
        starts = (slot_sizes * slots).cumsum(axis=0) - slot_sizes * slots
        return starts.astype(np.int32).ravel("F"), slot_sizes.astype(np.int32).ravel(
            "F"
        )


def _coding_intervals(
    ids: np.ndarray, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the start and size of the interval that encodes each id in these lanes."""
    prev_ids = _lag(ids)
    order2 = _predict_from_context(_hash_bigram(_lag(prev_ids), prev_ids), ids)
    order1 = _predict_from_context(prev_ids & _ID_SLOTS - 1, ids)
    num_smaller, num_equal = _ranks_in_prior_epochs(ids)
    is_new = (num_equal == 0).view(np.uint8)
    missed_order2 = (order2 != ids).view(np.uint8)
    missed_both = missed_order2 & (order1 != ids).view(np.uint8)
    winner = missed_order2 + missed_both + (missed_both & is_new)
    outcomes = _mixer_context_offset(_lag(winner), order2 == order1) + winner

    mixer, (starts, sizes) = _Mixer(len(ids), vocabulary), np.empty(
        (2, *ids.shape), np.int32
    )
    for epoch in _epoch_slices(ids.shape[1]):
        cells = mixer.first_cells[:, None] + outcomes[:, epoch]
        starts[:, epoch], sizes[:, epoch] = (
            table.take(cells) for table in mixer.shares(epoch.start)
        )
        mixer.learn(cells)
    starts += sizes * (np.where(is_new, ids, num_smaller) * missed_both).astype(
        np.int32
    )
    return starts, sizes * np.maximum(num_equal * missed_both, 1)


def _lag(values: np.ndarray) -> np.ndarray:
    lagged = np.zeros_like(values)
    lagged[:, 1:] = values[:, :-1]
    return lagged


def _group_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices that stably sort each lane, and a mask of consecutive duplicates."""
    order = values.argsort(axis=1, kind="stable")
    order += np.arange(0, values.size, values.shape[1])[:, None]
    sorted_values = values.take(order)
    is_duplicate = sorted_values == _lag(sorted_values)
    is_duplicate[:, 0] = False
    return order, is_duplicate


def _predict_from_context(contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Predict each id as the one last seen in the same context in its lane, defaulting to 0."""
    order, is_duplicate = _group_by_value(contexts.astype(np.uint16))
    predictions = np.empty_like(ids)
    predictions.put(order, _lag(ids.take(order)) * is_duplicate)
    return predictions


def _ranks_in_prior_epochs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id, count the smaller and the equal ids in earlier epochs of its lane."""
    order, is_duplicate = _group_by_value(ids)
    codes = np.empty(ids.shape, np.int64)
    codes.put(order, np.cumsum(~is_duplicate))
    counts = np.zeros(codes.max() + 1, np.int64)
    num_smaller, num_equal = np.empty((2, *ids.shape), np.uint16)
    for epoch in _epoch_slices(ids.shape[1]):
        epoch_codes = codes[:, epoch].copy()
        lane_offsets = np.arange(len(ids))[:, None] * epoch.start
        num_smaller[:, epoch] = (
            sizes_to_offsets(counts).take(epoch_codes) - lane_offsets
        )
        num_equal[:, epoch] = counts.take(epoch_codes)
        counts += np.bincount(epoch_codes.ravel(), minlength=len(counts))
    return num_smaller, num_equal


class _ContextPredictor:
    """Incremental ``_predict_from_context`` for orders 2 and 1, used when decoding."""

    def __init__(self, num_lanes: int, id_dtype: np.dtype) -> None:
        self._after_pair = np.zeros(num_lanes << _PAIR_BITS, id_dtype)
        self._after_id = np.zeros(num_lanes * _ID_SLOTS, id_dtype)
        self._id = self._lanes = np.arange(num_lanes)
        self._pair = self._first_pair = self._lanes << _PAIR_BITS
        self._last = np.zeros(num_lanes, id_dtype)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        return self._after_pair.take(self._pair), self._after_id.take(self._id)

    def learn(self, ids: np.ndarray) -> None:
        self._after_pair[self._pair] = self._after_id[self._id] = ids
        self._pair, self._last = self._first_pair + _hash_bigram(self._last, ids), ids
        # Store an id's slots contiguously across lanes so that frequent ids stay in the CPU cache.
        self._id = (ids & _ID_SLOTS - 1).astype(np.int32) * len(ids) + self._lanes


def _build_decode_table(
    seen_ids: np.ndarray, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the slot-to-entry lookup table and each cell's offset into it."""
    num_lanes, num_steps = seen_ids.shape
    sorted_ids = np.sort(seen_ids, axis=1)
    is_first = np.ones(seen_ids.shape, bool)
    is_first[:, 1:] = sorted_ids[:, 1:] != sorted_ids[:, :-1]
    run_starts = np.flatnonzero(is_first)
    counts = np.diff(run_starts, append=seen_ids.size)
    all_ids = np.arange(vocabulary)
    order0_entries = (
        run_starts % max(num_steps, 1) << _FIRST_SHIFT
        | counts - 1 << _SLOTS_SHIFT
        | sorted_ids.take(run_starts)
    )
    unit_entries = np.concatenate(
        [np.zeros(2 * num_lanes, np.int64), all_ids << _FIRST_SHIFT | all_ids]
    )
    slot_counts = np.concatenate([np.ones(len(unit_entries), np.int64), counts])
    lane = np.arange(num_lanes)[:, None]
    offsets = np.empty((num_lanes, _SITUATIONS, _PREDICTORS), np.int32)
    offsets[..., _ORDER_2], offsets[..., _ORDER_1] = lane, num_lanes + lane
    offsets[..., _UNIFORM], offsets[..., _ORDER_0] = (
        2 * num_lanes,
        len(unit_entries) + lane * num_steps,
    )
    return (
        np.concatenate([unit_entries, order0_entries]).repeat(slot_counts),
        offsets.ravel(),
    )


class _Encoder:
    """Multi-lane range encoder. Carry propagation is deferred until ``finish``."""

    def __init__(self, num_lanes: int, num_steps: int) -> None:
        self._low = np.zeros(num_lanes, np.int64)
        self._range = np.full(num_lanes, _FULL_RANGE)
        self._digits = np.zeros((num_steps + 2, num_lanes), np.int64)
        self._next = np.arange(num_lanes)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        scale = self._range >> _PROBABILITY_BITS
        self._low += scale * start
        self._range = scale * size
        renorm_lanes = np.flatnonzero(self._range <= _FLOOR)
        self._range[renorm_lanes] <<= _DIGIT_BITS
        self._emit(renorm_lanes)

    def digits_needed(self, lane: int) -> int:
        """Return the number of output digits needed to decode what ``lane`` has encoded so far."""
        return self._next[lane] // len(self._next) + 2

    def finish(self) -> list[np.ndarray]:
        lanes = np.arange(len(self._next))
        counts = [self.digits_needed(lane) for lane in lanes]
        self._emit(lanes)
        self._emit(lanes)
        for row in range(max(counts) - 1, 0, -1):
            self._digits[row - 1] += self._digits[row] >> _DIGIT_BITS
        digits = _blocked_transpose(self._digits[: max(counts)].astype("<u4"))
        return [lane[:count] for lane, count in zip(digits, counts)]

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low.take(lanes)
        write_pos = self._next.take(lanes)
        self._digits.put(write_pos, low >> _FLOOR_BITS)
        self._low[lanes] = (low & (_FLOOR - 1)) << _DIGIT_BITS
        self._next[lanes] = write_pos + len(self._next)


class _Decoder:
    """Multi-lane range decoder. Tracks each lane's offset from the lower bound of its range."""

    def __init__(self, lanes: list[np.ndarray]) -> None:
        digits = np.concatenate([*lanes, np.zeros(1, np.uint32)])
        offsets = sizes_to_offsets([len(lane) for lane in lanes])[:-1]
        # The range is two bits narrower than two digits, so each refill spans two digits.
        extra_bits = _DIGIT_BITS - _FLOOR_BITS
        self._refills = digits[:-1] << _FLOOR_BITS | digits[1:] >> extra_bits
        self._next = offsets + 1
        self._code = (
            digits[offsets].astype(np.int64) << _FLOOR_BITS
            | digits[offsets + 1] >> extra_bits
        )
        self._scale = np.full(len(lanes), _FULL_RANGE >> _PROBABILITY_BITS)

    def target(self) -> np.ndarray:
        return (self._code // self._scale).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._scale * start
        width = self._scale * size
        renorm_lanes = np.flatnonzero(width <= _FLOOR)
        read_pos = self._next.take(renorm_lanes)
        refill = self._refills.take(read_pos, mode="clip")
        self._code[renorm_lanes] = self._code.take(renorm_lanes) << _DIGIT_BITS | refill
        self._next[renorm_lanes] = read_pos + 1
        width[renorm_lanes] <<= _DIGIT_BITS
        self._scale = width >> _PROBABILITY_BITS


def _id_dtype(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def _pack_header(ids: np.ndarray) -> bytes:
    return _HEADER.pack(len(ids), zlib.crc32(ids.astype("<u4")))


def _read_block_length(block: bytes) -> int:
    if len(block) < _HEADER.size + 8 or len(block) % 4:
        raise CorruptBlockError("a block is cut short")
    if not 0 < (length := _HEADER.unpack_from(block)[0]) <= MAX_BLOCK_IDS:
        raise CorruptBlockError("a block states an impossible length")
    return length


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result
