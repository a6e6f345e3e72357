"""For each occurrence of a seed, find the earliest prior occurrence whose context aligns with its own.

Comparing all pairs is too slow for a seed in a frequently repeated line. Instead, candidates are looked up in an
inverted index of word trigrams, skipping the most frequent trigrams as long as they alone cannot form an alignment.

1. An edit breaks at most three trigrams, so an alignment preserves a known minimum number of them. A short frequent
   line has fewer than that, so a match must cover the shortfall with rare trigrams.
2. A longer line has enough trigrams on its own. However, an alignment only ends at a new best score: after three
   matches, or after a match, an edit and two matches. A match must therefore share such a skip-gram beyond the line.
3. Candidate pairs are filtered with an upper-bound score, which counts a word as matched if it appears anywhere on
   the same side of the other context. The remaining pairs are then aligned.

Each step prunes only pairs that cannot align, so the result is the same as aligning all pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np

from closebell.llm import arrays
from closebell.llm.alignment import MAX_SCORE_DROP, align_chain

_ROWS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 10, 1 << 21
_LEAST_SHORTFALL, _GROWTH = 2, 4
_SLOT_BITS = 11
_HASH_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def find_earliest_matches(
    contexts: np.ndarray,
    is_unresolved: Sequence[bool],
    min_words: int,
    min_identity: float,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Return (row, earliest match) for each unresolved row that aligns with an earlier row over at least ``min_words``.

    Each row of ``contexts`` holds zero-padded 32-bit word hashes, with the seed at the start of its second half.
    ``groups`` holds a 64-bit key per row that separates the rows of different seeds.
    """
    groups = (
        np.zeros(len(contexts), np.uint64) if groups is None else groups.view(np.uint64)
    )
    tracker = _MatchTracker(contexts, groups, min_words, min_identity)
    rows = np.flatnonzero(
        np.asarray(is_unresolved, bool)
        & (np.count_nonzero(contexts, axis=1) >= min_words)
    )
    tracker.find_by_endings(tracker.find_by_rare_triples(rows))
    matched_rows = rows[tracker.earliest[rows] < rows]
    return zip(matched_rows.tolist(), tracker.earliest[matched_rows].tolist())


class _InvertedIndex:
    """Maps the term at each (row, column) to a sorted posting list of the earlier rows that contain it.

    Each posting list is the slice of ``holders`` with its start in ``firsts`` and its length in ``counts``.
    """

    def __init__(
        self,
        contexts: np.ndarray,
        groups: np.ndarray,
        extract_terms: Callable[..., np.ndarray],
    ) -> None:
        width = extract_terms(contexts[:0], groups[:0]).shape[1]
        position_mask = np.uint64((1 << (len(contexts) * width).bit_length()) - 1)

        def pack_entries(chunk: slice) -> np.ndarray:
            terms = extract_terms(contexts[chunk], groups[chunk]).ravel()
            positions = np.flatnonzero(terms)
            return terms[positions] & ~position_mask | (
                positions + chunk.start * width
            ).view(np.uint64)

        entries = np.concatenate(
            [pack_entries(chunk) for chunk in _chunk_slices(len(contexts))]
        )
        entries.sort()
        positions = entries.astype(np.uint32) & np.uint32(position_mask)
        entries &= ~position_mask
        is_term_start = arrays.group_start_mask(entries)
        del entries
        is_repeated = ~(is_term_start & np.roll(is_term_start, -1))
        positions, is_term_start = positions[is_repeated], is_term_start[is_repeated]
        is_new_posting = is_term_start | arrays.group_start_mask(positions // width)
        posting_indices = np.cumsum(is_new_posting, dtype=np.int32) - 1
        starts = np.maximum.accumulate(posting_indices * is_term_start)
        self.holders = positions[is_new_posting] // width
        self.firsts, self.counts = np.zeros((2, len(contexts), width), np.int32)
        self.firsts.ravel()[positions], self.counts.ravel()[positions] = (
            starts,
            posting_indices - starts,
        )

    def pairs(
        self, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand posting list slices into sorted, distinct (row, earlier row) pairs and their frequencies."""
        posting_indices = np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        pairs, frequencies = np.unique(
            np.repeat(rows << 32, counts) | self.holders[posting_indices],
            return_counts=True,
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies


class _MatchTracker:
    """Tracks the ``earliest`` match found so far for each row. An unmatched row points to itself."""

    def __init__(
        self,
        contexts: np.ndarray,
        groups: np.ndarray,
        min_words: int,
        min_identity: float,
    ) -> None:
        self.contexts, self.groups = contexts, groups
        self.min_words = min_words
        self.min_identity = min_identity
        self.centre = contexts.shape[1] // 2
        self.earliest = np.arange(len(contexts))

    def find_by_rare_triples(self, rows: np.ndarray) -> np.ndarray:
        """Resolve the ``rows`` whose rare trigrams yield few candidates, and return the remaining rows."""
        if not len(rows):
            return rows
        index = _InvertedIndex(self.contexts, self.groups, _trigram_terms)
        deferred_rows = []
        num_earlier = arrays.positions_in_groups(arrays.group_start_mask(self.groups))
        for chunk_rows in (rows[chunk] for chunk in _chunk_slices(len(rows))):
            counts, shortfalls = self._rare_triples(index.counts[chunk_rows])
            max_candidates = np.minimum(
                num_earlier[chunk_rows], _PAIRS_AT_ONCE // _ROWS_AT_ONCE
            )
            is_cheap = (shortfalls > 0) & (counts.sum(axis=1) <= max_candidates)
            deferred_rows.append(chunk_rows[~is_cheap])
            indices, columns = np.nonzero(counts * is_cheap[:, None])
            indices, sources, num_shared = index.pairs(
                indices,
                index.firsts[chunk_rows[indices], columns],
                counts[indices, columns],
            )
            is_candidate = num_shared >= shortfalls[indices]
            self._align(chunk_rows[indices[is_candidate]], sources[is_candidate])
        return np.concatenate(deferred_rows)

    def find_by_endings(self, rows: np.ndarray) -> None:
        """Resolve ``rows`` by their ending skip-grams, however frequent, trying candidates in order until one aligns."""
        if not len(rows):
            return
        group_rows = np.flatnonzero(np.isin(self.groups, self.groups[rows]))
        index, rows = _InvertedIndex(
            self.contexts[group_rows], self.groups[group_rows], _skipgram_terms
        ), group_rows.searchsorted(rows)
        # For any window of min_words - 1 words around the seed, an alignment must have an endpoint outside it.
        sides = _split_contexts(np.arange(self.contexts.shape[1])[None] - self.centre)
        offsets = (
            np.hstack([np.tile(side[:, 1:], 2) for side in sides])
            + np.arange(1, self.min_words)[:, None]
        )
        is_outside = (offsets <= 0) | (offsets >= self.min_words)
        for chunk_rows in (rows[chunk] for chunk in _chunk_slices(len(rows))):
            counts = index.counts[chunk_rows]
            indices, columns = np.nonzero(
                counts
                * is_outside[(counts @ is_outside.T.astype(float)).argmin(axis=1)]
            )
            pending_rows = chunk_rows[indices]
            starts = index.firsts[chunk_rows[indices], columns]
            counts = counts[indices, columns]
            step = 1
            while len(pending_rows):
                pair_rows, sources, _ = index.pairs(
                    pending_rows, starts, np.minimum(counts, step)
                )
                self._align(group_rows[pair_rows], group_rows[sources])
                active = np.flatnonzero(counts > step)
                active = active[
                    group_rows[index.holders[starts[active] + step]]
                    < self.earliest[group_rows[pending_rows[active]]]
                ]
                pending_rows = pending_rows[active]
                starts = starts[active] + step
                counts = counts[active] - step
                step = min(
                    step * _GROWTH, _PAIRS_AT_ONCE // (len(pending_rows) + 1) + 1
                )

    def _rare_triples(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``counts`` with frequent trigrams zeroed out, and how many rare ones a match must share with each row."""
        thresholds, shortfalls = np.zeros((2, len(counts)), np.int32)
        shortfalls[:] = self._shortfalls(np.zeros((1, counts.shape[1]), bool), 3)
        rows = np.flatnonzero(counts.any(axis=1))
        threshold = 0
        while len(rows):
            is_frequent = counts[rows] > threshold
            thresholds[rows], shortfalls[rows] = threshold, self._shortfalls(
                is_frequent, 3
            )
            rows = rows[
                (shortfalls[rows] < (_LEAST_SHORTFALL if threshold else 1))
                & is_frequent.any(axis=1)
            ]
            threshold = threshold * _GROWTH + 1
        return counts * (counts <= thresholds[:, None]), shortfalls

    def _shortfalls(self, is_shared: np.ndarray, size: int) -> np.ndarray:
        """Return the minimum number of additional shared ``size``-grams each row needs to align through its seed."""
        min_ngrams_per_word = 1 - size * (1 - self.min_identity)
        cumulative_deficit = np.zeros((len(is_shared), is_shared.shape[1] + 1))
        np.cumsum(
            min_ngrams_per_word - is_shared, axis=1, out=cumulative_deficit[:, 1:]
        )
        ends = np.arange(
            max(self.centre + 1, self.min_words), self.contexts.shape[1] + 1
        )
        prefix_max = np.maximum.accumulate(
            cumulative_deficit[:, : self.centre + 1], axis=1
        )
        min_deficit = (
            cumulative_deficit[:, ends - size + 1]
            - prefix_max[:, np.minimum(ends - self.min_words, self.centre)]
        ).min(axis=1)
        return np.ceil(
            np.round(min_deficit - (size - 1) * (1 - min_ngrams_per_word), 6)
        )

    def _align(self, rows: np.ndarray, sources: np.ndarray) -> None:
        """Align the sorted (row, source) pairs and record the earliest matching source for each row."""
        is_eligible = (sources < self.earliest[rows]) & (
            self.groups[sources] == self.groups[rows]
        )
        pairs = np.column_stack([rows, sources])[is_eligible]
        for chunk_pairs in (pairs[chunk] for chunk in _chunk_slices(len(pairs))):
            for row, source in chunk_pairs[
                self._may_align(*self.contexts[chunk_pairs.T])
            ].tolist():
                if source >= self.earliest[row]:
                    continue
                if (
                    _aligned_words(
                        self.contexts[row], self.contexts[source], self.min_identity
                    )
                    >= self.min_words
                ):
                    self.earliest[row] = source

    def _may_align(self, contexts: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that may align, applying the cheaper filter first."""
        is_matched = list(
            map(_might_contain, _split_contexts(contexts), _split_contexts(sources))
        )
        endpoints = list(
            map(_find_candidate_endpoints, _split_contexts(contexts), is_matched)
        )
        candidates = np.flatnonzero(_max_alignment_length(*endpoints) >= self.min_words)
        bigrams = (
            [_bigram_hashes(side) for side in _split_contexts(rows[candidates])]
            for rows in (contexts, sources)
        )
        left_matches, right_matches = map(_might_contain, *bigrams)
        word_matches = np.hstack(
            [is_matched[0][candidates, :0:-1], is_matched[1][candidates]]
        )
        return candidates[
            (
                _max_alignment_length(
                    endpoints[0][candidates] & left_matches,
                    endpoints[1][candidates] & right_matches,
                )
                >= self.min_words
            )
            & (self._shortfalls(word_matches, 1) <= 0)
            & (
                self._shortfalls(np.hstack([left_matches[:, ::-1], right_matches]), 2)
                <= 0
            )
        ]


def _chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, count, _ROWS_AT_ONCE)
    )


def _split_contexts(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split contexts into left and right sides, each starting at the seed's first word and running outwards."""
    centre = contexts.shape[1] // 2
    return contexts[:, centre::-1], contexts[:, centre:]


def _hash_words(*words: np.ndarray) -> np.ndarray:
    """Combine word arrays element-wise into 64-bit hashes. Only the high bits are well mixed."""
    return reduce(
        lambda acc, word: (acc + word) * _HASH_MULTIPLIER, words, _HASH_MULTIPLIER
    )


def _trigram_terms(contexts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return an index term for each word trigram, or zero where the trigram overlaps the padding."""
    first, last = contexts[:, :-2], contexts[:, 2:]
    return _hash_words(groups[:, None], first, contexts[:, 1:-1], last) * (
        (first > 0) & (last > 0)
    )


def _skipgram_terms(contexts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return two index terms per word on each side: the bigram ending there, plus either of the two words before it."""
    terms = []
    for side, salts in zip(_split_contexts(contexts), (groups, ~groups)):
        padded, last = np.pad(side, ((0, 0), (2, 0)), "edge"), side[:, 1:]
        bigrams = _hash_words(salts[:, None], side[:, :-1], last)
        terms += [
            _hash_words(bigrams, third) * (last > 0)
            for third in (padded[:, 1:-2], padded[:, :-3])
        ]
    return np.hstack(terms)


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    """Return a ``_SLOT_BITS``-bit hash of each word bigram."""
    return _hash_words(words[:, :-1], words[:, 1:]) >> (64 - _SLOT_BITS)


def _might_contain(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Test whether each hash occurs in the same row of ``others``. Compares low bits only, so allows false positives."""
    row_offsets = np.arange(len(hashes))[:, None] << _SLOT_BITS
    probe_slots, occupied_slots = (
        values.astype(np.int64) & ((1 << _SLOT_BITS) - 1) | row_offsets
        for values in (hashes, others)
    )
    bitmap = np.zeros(len(hashes) << _SLOT_BITS, bool)
    bitmap[occupied_slots] = True
    return bitmap.take(probe_slots)


def _find_candidate_endpoints(sides: np.ndarray, is_matched: np.ndarray) -> np.ndarray:
    """Return a mask of the words where an alignment may reach a new best score, excluding each side's first word."""
    scores = np.cumsum(
        2 * (is_matched & (sides > 0))[:, 1:].astype(np.int16) - 1,
        axis=1,
        dtype=np.int32,
    )
    best_scores = np.maximum.accumulate(scores.clip(0), axis=1)
    return np.logical_and.accumulate(best_scores - scores <= MAX_SCORE_DROP, axis=1) & (
        np.diff(best_scores, prepend=0) > 0
    )


def _max_alignment_length(*endpoints: np.ndarray) -> np.ndarray:
    """Return the length in words from the furthest left endpoint to the furthest right endpoint."""
    return 1 + sum(
        (side.shape[1] - side[:, ::-1].argmax(axis=1)) * side.any(axis=1)
        for side in endpoints
    )


def _aligned_words(context: np.ndarray, source: np.ndarray, min_identity: float) -> int:
    seed = tuple(
        int(np.count_nonzero(row[: len(row) // 2])) for row in (context, source)
    )
    alignments = align_chain(
        context[context > 0].tolist(), source[source > 0].tolist(), [seed], min_identity
    )
    return max((alignment.end - alignment.start for alignment in alignments), default=0)
