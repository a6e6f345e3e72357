"""Sorted runs of sampled suffixes: sorting, front coding, merging and duplicate window detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebell.llm.arrays import group_bounds, positions_in_groups, group_start_mask
from closebell.llm.loser_tree import merge_runs

# Suffix location, bytes its windows span before and after it, and longest common prefix (LCP) with the previous suffix.
HEADER_DTYPE = np.dtype(
    [
        ("ordinal", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("lead", "<i2"),
        ("length", "<i2"),
        ("shared", "<i2"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("ordinal", "<i8"), ("variant", "<i8"), ("start", "<i8"), ("end", "<i8")]
)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes, each representing all windows from ``lead`` bytes before its start to ``length`` after it.

    Each row of ``ahead`` holds a suffix's bytes, and each row of ``behind`` holds the preceding bytes in
    reverse order. Both are zero-padded to the window size.
    """

    heads: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray

    @classmethod
    def cut(
        cls,
        padded_bytes: np.ndarray,
        starts: np.ndarray,
        headers: np.ndarray,
        window: int,
    ) -> "Suffixes":
        """Extract the suffixes at ``starts`` from a byte array padded by one window on each side."""
        windows = sliding_window_view(padded_bytes, window)
        suffix_bytes = windows[starts + window] * _length_mask(
            headers["length"], window
        )
        return cls(
            headers,
            suffix_bytes,
            windows[starts][:, ::-1] * _length_mask(headers["lead"], window),
        )

    @classmethod
    def concatenate(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate several batches of suffixes into one."""
        return cls(
            *map(
                np.concatenate,
                zip(*((part.heads, part.ahead, part.behind) for part in parts)),
            )
        )

    def __len__(self) -> int:
        return len(self.heads)

    def __getitem__(self, rows: np.ndarray | slice) -> "Suffixes":
        return Suffixes(self.heads[rows], self.ahead[rows], self.behind[rows])

    def sorted(self) -> "Suffixes":
        """Return the suffixes in lexicographic order, with ``shared`` set to the LCP lengths."""
        sorted_suffixes = self[_argsort_rows(self.ahead, self.heads["length"])]
        sorted_suffixes.heads["shared"] = _common_prefix_lengths(
            sorted_suffixes.ahead, sorted_suffixes.heads["length"]
        )
        return sorted_suffixes

    def one_per_window(self) -> "Suffixes":
        """Expand each suffix into one suffix per window it represents, starting at that window."""
        window = self.ahead.shape[1]
        rows = np.repeat(
            np.arange(len(self)), self.heads["lead"] + self.heads["length"] - window + 1
        )
        headers = self.heads[rows]
        leads = headers["lead"] - positions_in_groups(group_start_mask(rows))
        headers["position"], headers["lead"], headers["length"] = (
            headers["position"] - leads,
            0,
            window,
        )
        windows = sliding_window_view(
            np.hstack([self.behind[:, ::-1], self.ahead]), window, axis=1
        )
        return Suffixes(
            headers,
            windows[rows, window - leads],
            np.zeros((len(rows), window), np.uint8),
        )


def front_encode(
    sorted_suffixes: Suffixes, buckets: np.ndarray
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Yield one front-coded run per bucket as (bucket, headers, bytes after the common prefix, preceding bytes)."""
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes = sorted_suffixes[bucket_order]
    buckets = buckets[bucket_order]
    headers = suffixes.heads
    window = suffixes.ahead.shape[1]
    headers["shared"] = np.where(
        group_start_mask(buckets),
        0,
        _common_prefix_lengths(suffixes.ahead, headers["length"]),
    )
    tail_mask = _length_mask(headers["length"], window) & ~_length_mask(
        headers["shared"], window
    )
    lead_mask = _length_mask(headers["lead"], window)
    for start, end in group_bounds(buckets):
        run = slice(start, end)
        tails = suffixes.ahead[run][tail_mask[run]]
        preceding_bytes = suffixes.behind[run][lead_mask[run]]
        yield int(buckets[start]), headers[
            run
        ].tobytes(), tails.tobytes(), preceding_bytes.tobytes()


def merge_encoded_runs(
    run_headers: list[bytes],
    run_tails: list[bytes],
    run_preceding_bytes: list[bytes],
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs and return the headers and preceding bytes of their suffixes in sorted order."""
    merged = np.fromiter(
        merge_runs(list(map(_iter_run_entries, run_headers, run_tails))),
        np.dtype((np.int64, 2)),
    )
    headers = np.frombuffer(b"".join(run_headers), HEADER_DTYPE)
    preceding_bytes = np.zeros((len(headers), window), np.uint8)
    preceding_bytes[_length_mask(headers["lead"], window)] = np.frombuffer(
        b"".join(run_preceding_bytes), np.uint8
    )
    order = _ranks_from_order(np.argsort(merged[:, 0], kind="stable"))
    headers = headers[order]
    headers["shared"] = merged[:, 1]
    return headers, preceding_bytes[order]


def find_repeated_windows(
    headers: np.ndarray, preceding_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of windows that duplicate an earlier one, and a mask of suffixes with only duplicate windows.

    The suffixes must be sorted. Windows that start ``lead`` bytes before their suffixes are equal if the suffixes
    match for the rest of the window and the preceding ``lead`` bytes match too. Each condition selects a contiguous
    range in a sort order, so no candidate pairs are generated. All windows of a suffix overlap, so their union
    is a single span.
    """
    window = preceding_bytes.shape[1]
    leads, lengths, lcp = (
        headers[name].copy() for name in ("lead", "length", "shared")
    )
    sort_keys = [headers["position"], headers["variant"], headers["ordinal"]]
    corpus_order = np.lexsort(sort_keys)
    corpus_ranks = np.cumsum(
        group_start_mask(*(key[corpus_order] for key in sort_keys))
    )[_ranks_from_order(corpus_order)]
    left_order = _argsort_rows(preceding_bytes, leads)
    left_lcp = _common_prefix_lengths(preceding_bytes[left_order], leads[left_order])
    left_ranks = _ranks_from_order(left_order)
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))

    repeat_counts, min_leads, max_leads = (
        np.zeros(len(headers), np.int64) for _ in range(3)
    )
    for lead in range(leads.max(initial=0) + 1):
        rows = np.flatnonzero((leads >= lead) & (max_lcp >= window - lead))
        group_keys = (
            np.cumsum(lcp < window - lead)[rows] << 32
            | np.cumsum(left_lcp < lead)[left_ranks[rows]]
        )
        group_order = np.argsort(group_keys, kind="stable")
        rows = rows[group_order]
        is_group_start = group_start_mask(group_keys[group_order])
        min_ranks = np.minimum.reduceat(
            corpus_ranks[rows], np.flatnonzero(is_group_start)
        )
        duplicate_rows = rows[
            corpus_ranks[rows] > min_ranks[np.cumsum(is_group_start) - 1]
        ]
        min_leads[duplicate_rows[repeat_counts[duplicate_rows] == 0]] = lead
        max_leads[duplicate_rows] = lead
        repeat_counts[duplicate_rows] += 1
    spans = [
        headers["ordinal"],
        headers["variant"],
        headers["position"] - max_leads,
        headers["position"] - min_leads + window,
    ]
    return (
        np.rec.fromarrays(spans, SPAN_DTYPE)[repeat_counts > 0],
        repeat_counts == leads + lengths - window + 1,
    )


def _iter_run_entries(coded_heads: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    headers = np.frombuffer(coded_heads, HEADER_DTYPE)
    offsets = [0, *np.cumsum(headers["length"] - headers["shared"]).tolist()]
    return zip(
        headers["shared"].tolist(),
        (rests[start:end] for start, end in pairwise(offsets)),
    )


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _argsort_rows(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.lexsort(
        [lengths, np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]]
    )


def _ranks_from_order(order: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def _common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix with the previous row."""
    mismatches = rows[1:] != rows[:-1]
    lcp = np.zeros(len(rows), lengths.dtype)
    lcp[1:] = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))
