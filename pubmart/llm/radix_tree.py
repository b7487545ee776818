"""An adaptive radix tree: nodes grow with their children, and paths without branches are one node."""

from __future__ import annotations

from typing import Any


def common_length(one: bytes, two: bytes) -> int:
    """Number of leading bytes that two strings share."""
    low, high = 0, min(len(one), len(two))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == two[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A node, reached from its parent by ``label``, with what is known of the keys below it.

    ``count`` keys lie below, numbered ``first`` to ``last`` when keys come in
    order; ``least`` is their smallest value, and ``ends`` holds the values of
    the keys that end here.

    Children are kept in one of four layouts. Up to 4 or 16 children stand
    beside a list of their first bytes, which is searched; up to 48 are found
    through a table with an entry for every byte; up to 256 have a slot each.
    """

    __slots__ = ("label", "count", "first", "last", "least", "ends", "_bytes", "_slots", "used")

    def __init__(self, label: bytes, number: int, value: Any):
        self.label, self.count, self.first, self.last, self.least, self.ends = label, 0, number, number, value, []
        self._bytes, self._slots, self.used = bytearray(), [None] * 4, 0

    def child(self, byte: int) -> Node | None:
        """The child whose label starts with ``byte``."""
        room = len(self._slots)
        if room == 256:
            return self._slots[byte]
        at = self._bytes[byte] - 1 if room == 48 else self._bytes.find(byte)
        return self._slots[at] if at >= 0 else None

    def children(self) -> list[Node]:
        return [node for node in self._slots if node is not None]

    def add(self, node: Node) -> None:
        """Take in a child whose first byte is new."""
        if self.used == len(self._slots):
            self._grow()
        byte, room = node.label[0], len(self._slots)
        self._slots[byte if room == 256 else self.used] = node
        self.used += 1
        if room == 48:
            self._bytes[byte] = self.used
        elif room < 48:
            self._bytes.append(byte)

    def _grow(self) -> None:
        room = len(self._slots)
        if room == 48:
            self._slots = [self._slots[at - 1] if at else None for at in self._bytes]
            return
        if room == 16:
            table = bytearray(256)
            for at, byte in enumerate(self._bytes):
                table[byte] = at + 1
            self._bytes = table
        self._slots += [None] * (12 if room == 4 else 32)

    def split(self, length: int) -> None:
        """Shorten the label to ``length`` bytes; a new child takes the rest and all that lies below."""
        below = Node(self.label[length:], self.first, self.least)
        below.count, below.last, below.ends = self.count, self.last, self.ends
        below._bytes, below._slots, below.used = self._bytes, self._slots, self.used
        self.label, self.ends = self.label[:length], []
        self._bytes, self._slots, self.used = bytearray(), [None] * 4, 0
        self.add(below)


def insert(root: Node, key: bytes, number: int, value: Any) -> None:
    """Add a key with its value; ``number`` is larger than that of any key before."""
    node, at = root, 0
    while True:
        if not key.startswith(node.label, at):
            node.split(common_length(node.label, key[at : at + len(node.label)]))
        node.count += 1
        node.last = number
        node.least = min(node.least, value)
        at += len(node.label)
        if at == len(key):
            node.ends.append(value)
            return
        following = node.child(key[at])
        if following is None:
            following = Node(key[at:], number, value)
            node.add(following)
        node = following
