"""Simple tree matching: the largest set of pairs of nodes of two ordered trees, such that paired nodes
have equal labels, paired parents, and the same order among their siblings.

Trees are lists of nodes in tree order, each with a ``label`` and a ``depth`` of 1 or more. Equal
subtrees share a number, so that they are compared once, however often pages repeat them. Nothing
here recurses along a tree, so its depth doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

Pairs = list[tuple[int, int]]


class Node(Protocol):
    label: int
    depth: int


class _Kind(NamedTuple):
    label: int
    depth: int


#: Cells of a table of sibling pairs; longer lists are cut in two where the best matching passes.
_CELLS = 1 << 20
#: Subtrees and results to remember.
_KNOWN = 200_000


def _steps(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Weight of the best matching of the first i rows with the first j columns, for each i."""
    best = np.zeros(len(columns) + 1, np.int64)
    yield best
    for row in rows:
        best = best.copy()
        best[1:] = np.maximum(best[1:], best[:-1] + weights[row][columns])
        best = np.maximum.accumulate(best)
        yield best


def best_order(weights: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Pairs:
    """The heaviest matching of two lists that keeps their order. ``rows`` and ``columns`` say which
    row and column of ``weights`` an entry has; pairs without weight don't match."""
    if not len(rows) or not len(columns):
        return []
    if len(rows) > 1 and len(rows) * len(columns) > _CELLS:
        half = len(rows) // 2
        *_, before = _steps(weights, rows[:half], columns)
        *_, after = _steps(weights, rows[half:][::-1], columns[::-1])
        cut = int(np.argmax(before + after[::-1]))
        later = best_order(weights, rows[half:], columns[cut:])
        return best_order(weights, rows[:half], columns[:cut]) + [(i + half, j + cut) for i, j in later]
    best = list(_steps(weights, rows, columns))
    i, j, out = len(rows), len(columns), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.append((i, j))
    return out[::-1]


class Shapes:
    """Subtrees by number, and what is known about pairs of them."""

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.labels: list[int] = []
        self.below: list[tuple[int, ...]] = []
        self.sizes: list[int] = []
        self.matches: dict[tuple[int, int], tuple[int, Pairs]] = {}
        self.wrappers: dict[bytes, Wrapper] = {}

    def number(self, label: int, below: tuple[int, ...]) -> int:
        found = self.numbers.setdefault((label, below), len(self.labels))
        if found == len(self.labels):
            self.labels.append(label)
            self.below.append(below)
            self.sizes.append(1 + sum(self.sizes[s] for s in below))
        return found

    def tree(self, nodes: Sequence[Node]) -> tuple[list[int], list[list[int]]]:
        """Number and children of each node, the root that holds all of them first."""
        children: list[list[int]] = [[] for _ in range(len(nodes) + 1)]
        path = [0]
        for i, node in enumerate(nodes, 1):
            del path[node.depth :]
            children[path[-1]].append(i)
            path.append(i)
        shapes = [0] * len(children)
        for i in range(len(nodes), -1, -1):
            shapes[i] = self.number(nodes[i - 1].label if i else 0, tuple(shapes[c] for c in children[i]))
        return shapes, children

    def _weight(self, a: int, b: int) -> int:
        if a == b:
            return self.sizes[a]
        return self.matches[a, b][0] if self.labels[a] == self.labels[b] else 0

    def match(self, a: int, b: int) -> Pairs:
        """Which children of two subtrees with equal labels match, by their places."""
        if a == b:
            return [(i, i) for i in range(len(self.below[a]))]
        todo = [(a, b)]
        while todo:
            x, y = todo[-1]
            if (x, y) in self.matches:
                todo.pop()
                continue
            left, right = self.below[x], self.below[y]
            # Equal subtrees at both beginnings, or both ends, match in one of the best matchings.
            short, head, tail = min(len(left), len(right)), 0, 0
            while head < short and left[head] == right[head]:
                head += 1
            while tail < short - head and left[-1 - tail] == right[-1 - tail]:
                tail += 1
            rows, row = np.unique(np.array(left[head : len(left) - tail], np.int64), return_inverse=True)
            columns, column = np.unique(np.array(right[head : len(right) - tail], np.int64), return_inverse=True)
            kinds: dict[int, list[int]] = {}
            for c in columns.tolist():
                kinds.setdefault(self.labels[c], []).append(c)
            pairs = [(r, c) for r in rows.tolist() for c in kinds.get(self.labels[r], ()) if r != c]
            if missing := [p for p in pairs if p not in self.matches]:
                todo += missing
                continue
            weights = np.array([[self._weight(r, c) for c in columns.tolist()] for r in rows.tolist()], np.int64)
            found = [(i, i) for i in range(head)]
            found += [(i + head, j + head) for i, j in best_order(weights, row, column)]
            found += [(len(left) - i, len(right) - i) for i in range(tail, 0, -1)]
            self.matches[x, y] = 1 + sum(self._weight(left[i], right[j]) for i, j in found), found
            todo.pop()
        return self.matches[a, b][1]

    def merge(self, a: int, b: int) -> int:
        """The tree of all nodes of two subtrees with equal labels, where matching nodes are one."""
        merged: dict[tuple[int, int], int] = {}
        todo = [(a, b)]
        while todo:
            x, y = todo[-1]
            left, right = self.below[x], self.below[y]
            pairs = [] if x == y else self.match(x, y)
            if missing := [p for i, j in pairs if (p := (left[i], right[j])) not in merged]:
                todo += missing
                continue
            below: list[int] = []
            for (i, j), (k, m) in pairwise([(-1, -1), *pairs, (len(left), len(right))]):
                below += left[i + 1 : k] + right[j + 1 : m]
                if k < len(left) and m < len(right):
                    below.append(merged[left[k], right[m]])
            merged[x, y] = x if x == y else self.number(self.labels[x], tuple(below))
            todo.pop()
        return merged[a, b]

    def wrapper(self, data: bytes) -> Wrapper:
        """The wrapper of ``Wrapper.to_bytes``. Forgets everything else once that is much."""
        if len(self.labels) + len(self.matches) > _KNOWN:
            self._clear()
        if data not in self.wrappers:
            labels, depths = np.frombuffer(data, "<i4").reshape(2, -1).tolist()
            self.wrappers[data] = Wrapper(self, list(map(_Kind, labels, depths)))
        return self.wrappers[data]


class Wrapper:
    """A tree that others are matched with. Neighbours with equal labels are one slot, which may
    repeat; a slot's number is the place of its first node."""

    def __init__(self, shapes: Shapes, nodes: list[Node]):
        self.nodes = nodes
        self.shapes, self.children = shapes.tree(nodes)
        self.slot = list(range(len(nodes) + 1))
        for below in self.children:
            for a, b in pairwise(below):
                if nodes[a - 1].label == nodes[b - 1].label:
                    self.slot[b] = self.slot[a]

    @classmethod
    def merge(cls, shapes: Shapes, trees: Sequence[Sequence[Node]]) -> Wrapper:
        """The wrapper with every node of the trees."""
        whole = shapes.number(0, ())
        for tree in trees:
            whole = shapes.merge(whole, shapes.tree(tree)[0][0])
        nodes, todo = [], [(whole, 0)]
        while todo:
            shape, depth = todo.pop()
            nodes.append(_Kind(shapes.labels[shape], depth))
            todo += [(s, depth + 1) for s in reversed(shapes.below[shape])]
        return cls(shapes, nodes[1:])

    def to_bytes(self) -> bytes:
        return np.array([[n.label for n in self.nodes], [n.depth for n in self.nodes]], "<i4").tobytes()

    def slots(self, shapes: Shapes, tree: Sequence[Node]) -> list[int | None]:
        """The slot of each node of a tree, None where nothing matches."""
        numbers, children = shapes.tree(tree)
        out: list[int | None] = [None] * len(numbers)
        todo = [(0, 0)]
        while todo:
            mine, other = todo.pop()
            out[other] = self.slot[mine]
            pairs = shapes.match(self.shapes[mine], numbers[other])
            todo += [(self.children[mine][i], children[other][j]) for i, j in pairs]
        return out[1:]
