"""Collinear chaining of seed matches in O(n log n), using a Fenwick tree of prefix maxima."""

import math
from collections.abc import Iterator, Sequence

Match = tuple[int, int]

_NO_PREDECESSOR = (-math.inf, -1)


class _MaxFenwickTree:
    """A Fenwick tree that returns the maximum (value, index) entry stored below a given rank."""

    def __init__(self, size: int) -> None:
        self._nodes = [_NO_PREDECESSOR] * (size + 1)

    def store(self, rank: int, entry: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes) and entry > self._nodes[node]:
            self._nodes[node] = entry
            node += node & -node

    def below(self, rank: int) -> tuple[float, int]:
        best = _NO_PREDECESSOR
        while rank:
            if self._nodes[rank] > best:
                best = self._nodes[rank]
            rank &= rank - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    Matches are (x, y) positions in two texts, in strictly ascending order of x. A chain increases in both. It
    scores 1 per match, with a penalty of ``gap_cost`` per position advanced in either text. The penalty separates
    into one term per endpoint of a step, so finding the best predecessor is a prefix maximum query over smaller y.
    """
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in matches}))}
    tree = _MaxFenwickTree(len(ranks))
    scores, predecessors = [], []
    for index, (x, y) in enumerate(matches):
        prefix_max, predecessor = tree.below(ranks[y])
        gain = prefix_max - gap_cost * (x + y)
        scores.append(1 + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        tree.store(ranks[y], (scores[-1] + gap_cost * (x + y), index))
    return scores, predecessors


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Yield disjoint chains, highest score first. Backtracking stops at a match already used by a better chain."""
    scores, predecessors = compute_chain_scores(matches, gap_cost)
    visited = [False] * len(matches)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not visited[index]:
            chain.append(matches[index])
            visited[index], index = True, predecessors[index]
        if chain:
            yield chain[::-1]
