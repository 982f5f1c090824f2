"""A double-array trie of byte strings (Aoe, 1989)."""

from collections.abc import Mapping
from itertools import groupby

_ALPHABET_SIZE = 256
# For nodes with multiple children, the free-slot search starts this far before the last used slot.
_LOOK_BACK = 512


class DoubleArrayTrie:
    """Trie that maps byte strings to integer values.

    The transition from ``node`` on ``byte`` goes to ``base[node] + byte``, and is valid if
    ``check`` at that index equals ``node``. The root is node 0. ``value[node]`` holds the value of
    the key that ends at the node, or -1 if there is none.
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        self.base = [0] * _ALPHABET_SIZE
        self.check = [-1] * _ALPHABET_SIZE
        self.value = [-1] * _ALPHABET_SIZE
        self._used = bytearray(b"\x01" * _ALPHABET_SIZE)
        self._first_free = _ALPHABET_SIZE
        stack = [(0, 0, sorted(values))] if values else []
        while stack:
            node, depth, keys = stack.pop()
            if len(keys[0]) == depth:
                self.value[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base = self._place(node, list(children))
                stack += [
                    (base + byte, depth + 1, group) for byte, group in children.items()
                ]

    def _place(self, node: int, labels: list[int]) -> int:
        """Find a base that maps all children of ``node`` to free slots, and allocate the slots."""
        self._reserve(self._used.rfind(1) + 2 * _ALPHABET_SIZE)
        slot = self._first_free = self._used.find(0, self._first_free)
        if len(labels) > 1:
            slot = self._used.find(0, max(slot, self._used.rfind(1) - _LOOK_BACK))
        while any(self._used[slot + label - labels[0]] for label in labels):
            slot = self._used.find(0, slot + 1)
        base = self.base[node] = slot - labels[0]
        for label in labels:
            self._used[base + label], self.check[base + label] = 1, node
        return base

    def _reserve(self, n_slots: int) -> None:
        n_new_slots = n_slots - len(self._used)
        if n_new_slots > 0:
            self._used += bytes(n_new_slots)
            self.base += [0] * n_new_slots
            self.check += [-1] * n_new_slots
            self.value += [-1] * n_new_slots
