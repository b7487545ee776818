"""Longest common extensions of a sequence, from its suffix tree."""

from __future__ import annotations

import numpy as np


def _grow(symbols: list[int], kinds: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's construction: edges, and where the label of each node starts and ends.

    ``edges`` maps ``node * kinds + symbol`` to a child. The last symbol must
    be unique. Leaves end with the sequence. The link of node 0, the root, is
    never followed, so it takes the links that no new node waits for.
    """
    total = len(symbols)
    edges: dict[int, int] = {}
    starts, ends, links = [0], [0], [0]
    node, edge, depth, pending = 0, 0, 0, 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        pending += 1
        while pending:
            if not depth:
                edge = i
            key = node * kinds + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                starts.append(i)
                ends.append(total)
                links.append(0)
                links[unlinked], unlinked = node, 0
            else:
                start = starts[child]
                span = ends[child] - start
                if depth >= span:
                    edge, depth, node = edge + span, depth - span, child
                    continue
                if symbols[start + depth] == symbol:
                    links[unlinked] = node
                    depth += 1
                    break
                inner = len(starts)
                starts += (start, i)
                ends += (start + depth, total)
                links += (0, 0)
                edges[key] = inner
                edges[inner * kinds + symbol] = inner + 1
                edges[inner * kinds + symbols[start + depth]] = child
                starts[child] = start + depth
                links[unlinked], unlinked = inner, inner
            pending -= 1
            if node:
                node = links[node]
            elif depth:
                depth -= 1
                edge = i - pending + 1
    return edges, starts, ends


class Extensions:
    """How far any two suffixes of a sequence agree, in constant time each.

    The suffixes' leaves are visited in an Euler tour of the suffix tree. Two
    suffixes agree down to their lowest common ancestor, the shallowest node
    between their leaves on the tour; a table of minima over stretches of
    doubling length finds it. ``rank`` orders the suffixes.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        kinds = int(symbols.max()) + 2
        edges, starts, ends = _grow([*(symbols + 1).tolist(), 0], kinds)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(-keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        upto = np.cumsum(np.bincount(keys // kinds, minlength=len(starts))[::-1])[::-1]
        upto = [*upto.tolist(), 0]
        spans = (np.array(ends) - np.array(starts)).tolist()
        leaves, shallowest, low = [], [], 0
        tour, above = [0], [0]
        while tour:
            node, depth = tour.pop(), above.pop()
            if depth < low:
                low = depth
            depth += spans[node]
            first, last = upto[node + 1], upto[node]
            if first == last:
                leaves.append(size + 1 - depth)
                shallowest.append(low)
                low = size + 1
            else:
                tour += children[first:last]
                above += [depth] * (last - first)
        self.rank = np.empty(size + 1, np.int64)
        self.rank[leaves] = np.arange(size + 1)
        self._least = [np.array(shallowest, np.int32)]
        while 2 << (len(self._least) - 1) <= size + 1:
            row, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(row[:-half], row[half:]))

    def agree(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Number of symbols that the suffixes from ``one`` and from ``two`` share; the positions differ."""
        a, b = self.rank[one], self.rank[two]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            here = level == k
            row = self._least[k]
            out[here] = np.minimum(row[first[here]], row[last[here] - (1 << int(k))])
        return out
