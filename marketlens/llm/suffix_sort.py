"""Sorting many long strings of which groups share long beginnings.

Multikey quicksort compares a few bytes at a time and leaves what they settle
behind. Strings still together at a shallow depth go into a blind trie, which
keeps only the places where strings branch: a new string runs down it without
comparing what lies between, is compared with the one string it arrives at, and
branches off where the two differ.
"""

from __future__ import annotations

import numpy as np

KEY_BYTES, SHALLOW_BYTES = 8, 32


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class _Branch:
    """Strings that agree on ``depth`` bytes, by their next byte; -1 where they end."""

    __slots__ = ("depth", "next")

    def __init__(self, depth: int, following: dict):
        self.depth, self.next = depth, following


def _byte(string: bytes, at: int) -> int:
    return string[at] if at < len(string) else -1


def blind_trie_order(strings: list[bytes], rows: list[int]) -> list[int]:
    """``rows`` by their strings, through a blind trie; equal strings stay in order."""
    top: _Branch | list[int] = [rows[0]]
    for row in rows[1:]:
        string, node = strings[row], top
        while isinstance(node, _Branch):
            node = node.next.get(_byte(string, node.depth)) or next(iter(node.next.values()))
        other = strings[node[0]]
        depth = common_prefix(string, other)
        if depth == len(string) == len(other):
            node.append(row)
            continue
        above, node = None, top
        while isinstance(node, _Branch) and node.depth < depth:
            above, node = node, node.next[_byte(string, node.depth)]
        if isinstance(node, _Branch) and node.depth == depth:
            node.next[_byte(string, depth)] = [row]
            continue
        branch = _Branch(depth, {_byte(other, depth): node, _byte(string, depth): [row]})
        if above is None:
            top = branch
        else:
            above.next[_byte(string, above.depth)] = branch
    order, open_nodes = [], [top]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, _Branch):
            open_nodes += [node.next[byte] for byte in sorted(node.next, reverse=True)]
        else:
            order += node
    return order


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """The places of ``strings`` in ascending order."""
    order, open_parts = [], [(list(range(len(strings))), 0)]
    while open_parts:
        rows, depth = open_parts.pop()
        if len(rows) < 2:
            order += rows
        elif depth >= SHALLOW_BYTES:
            order += blind_trie_order(strings, rows)
        else:
            keys = [strings[row][depth:depth + KEY_BYTES] for row in rows]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, same, more = [], [], []
            for row, key in zip(rows, keys):
                (same if key == pivot else less if key < pivot else more).append(row)
            open_parts += [(more, depth), (same, depth + KEY_BYTES), (less, depth)]
    return order


def neighbour_prefixes(strings: list[bytes], order: list[int]) -> np.ndarray:
    """How many bytes each string in ``order`` shares with the one before it; 0 for the first."""
    return np.array([0, *(common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:]))])
