"""A double-array trie over byte strings (Aoe, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_NONE = -1


class DoubleArrayTrie:
    """A trie mapping byte strings to integers, stored in ``base`` and ``check`` arrays.

    The transition from ``node`` on ``byte`` leads to ``child = base[node] + byte``, and is valid
    only if ``check[child] == node``.
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        bases, parents, terminal_values = {}, {}, {}
        occupied, search_from = bytearray([1] * 256), 256
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            bases[node] = _allocate_base(
                occupied, list(children), search_from if len(children) > 1 else 0
            )
            search_from = max(search_from, bases[node])
            for byte, child_keys in children.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, child_keys))
        size = len(occupied) + 256
        self.base = _as_array(bases, size, 0)
        self.check = _as_array(parents, size, _NONE)
        self.value = _as_array(terminal_values, size, _NONE)

    def matches(
        self, data: np.ndarray, end_limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, by increasing length.

        The traversal is vectorized over all start positions. A match starting at position ``i``
        must end at or before ``end_limits[i]``.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self.base.take(nodes) + data.take(starts + length)
            has_child = self.check.take(children) == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            length = length + 1
            values = self.value.take(nodes)
            yield length, starts[values != _NONE], values[values != _NONE]
            can_extend = starts + length < end_limits.take(starts)
            starts = starts[can_extend]
            nodes = nodes[can_extend]


def _allocate_base(occupied: bytearray, labels: list[int], search_from: int) -> int:
    """Return the first base with a free slot for each of the sorted ``labels``, reserving them."""
    slot = search_from
    while True:
        if occupied.find(1, -256) >= 0:
            occupied.extend(bytes(4096))
        slot = occupied.index(0, slot)
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base
        slot += 1


def _as_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
