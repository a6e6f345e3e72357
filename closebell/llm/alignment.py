"""Align two word sequences along a seed chain using greedy X-drop extension (Zhang et al., 2000)."""

from collections.abc import Iterable, Sequence
from itertools import count, product
from typing import NamedTuple

MAX_SCORE_DROP = 8
_MAX_EXCESS_EDITS = 16
_MAX_BRIDGE_LENGTH = 20


class Alignment(NamedTuple):
    """Half-open word ranges in a text and its source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """The fraction of the longer range that requires no edits."""
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


def align_chain(
    words: Sequence[bytes],
    source_words: Sequence[bytes],
    seeds: Iterable[tuple[int, int]],
    min_identity: float,
) -> list[Alignment]:
    """Return alignments of at least ``min_identity`` around collinear seeds, given as word index pairs.

    Each seed not yet covered is extended in both directions to the longest range that meets the threshold.
    Adjacent alignments are merged across a short gap, counted entirely as edits, if the result still meets it.
    """
    alignments: list[Alignment] = []
    for x, y in seeds:
        previous = alignments[-1] if alignments else Alignment(0, 0, 0, 0, 0)
        if x < previous.end or words[x] != source_words[y]:
            continue
        min_source_start = previous.source_end if previous.source_end <= y else 0
        left_extensions = _extend_alignment(
            words,
            source_words,
            range(x - 1, previous.end - 1, -1),
            range(y - 1, min_source_start - 1, -1),
            min_identity,
        )
        right_extensions = _extend_alignment(
            words,
            source_words,
            range(x, len(words)),
            range(y, len(source_words)),
            min_identity,
        )
        candidates = (
            Alignment(
                x - left[0], x + right[0], y - left[1], y + right[1], left[2] + right[2]
            )
            for left, right in product(left_extensions, right_extensions)
        )
        longest = max(
            (c for c in candidates if c.identity >= min_identity),
            key=lambda c: c.end - c.start,
        )
        gap = max(
            longest.start - previous.end, longest.source_start - previous.source_end
        )
        merged = previous._replace(
            end=longest.end,
            source_end=longest.source_end,
            edits=previous.edits + gap + longest.edits,
        )
        if (
            alignments
            and y >= previous.source_end
            and gap <= _MAX_BRIDGE_LENGTH
            and merged.identity >= min_identity
        ):
            alignments[-1] = merged
        else:
            alignments.append(longest)
    return alignments


def _extend_alignment(
    words: Sequence[bytes],
    source_words: Sequence[bytes],
    xs: range,
    ys: range,
    min_identity: float,
) -> list[tuple[int, int, int]]:
    """Return candidate endpoints along ``xs`` and ``ys`` as (words consumed, source words consumed, edits).

    A match scores 1 and an edit -1, and each new best score adds an endpoint. For each edit count, the wavefront
    holds the furthest offset on every diagonal that survives X-drop pruning. The search also terminates once a
    segment exceeds the edits allowed by ``min_identity`` by more than ``_MAX_EXCESS_EDITS``.
    """
    endpoints = []
    best_score = -1
    min_excess_edits = 0.0
    wavefront = {0: 0}
    for edits in count():
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            if offset > len(xs) or offset - diagonal > len(ys):
                continue
            for x, y in zip(xs[offset:], ys[offset - diagonal :]):
                if words[x] != source_words[y]:
                    break
                offset += 1
            score = max(offset, offset - diagonal) - 2 * edits
            if score > best_score:
                endpoints.append((offset, offset - diagonal, edits))
                best_score = score
            if score > best_score - MAX_SCORE_DROP:
                for next_diagonal, next_offset in (
                    (diagonal, offset + 1),
                    (diagonal + 1, offset + 1),
                    (diagonal - 1, offset),
                ):
                    next_wavefront[next_diagonal] = max(
                        next_offset, next_wavefront.get(next_diagonal, 0)
                    )
        excess_edits = edits - (1 - min_identity) * endpoints[-1][0]
        if not next_wavefront or excess_edits > min_excess_edits + _MAX_EXCESS_EDITS:
            return endpoints
        wavefront = next_wavefront
        min_excess_edits = min(excess_edits, min_excess_edits)
