"""Brute-force reference implementations of the LLM operators, used to compute expected test results."""

import re
from collections.abc import Iterable
from itertools import combinations, groupby

import xxhash

from tests.llm.samples import Document, sort_in_corpus_order


def remove_repeated_spans(
    rows: Iterable[Document], window: int
) -> dict[Document, tuple[tuple, bytes]]:
    """Deduplicate substrings across documents and return each document's removed spans and remaining bytes."""
    seen_windows, results = set(), {}
    for row in sort_in_corpus_order(set(rows)):
        text = (row[1] or "").encode()
        removed_mask = [False] * len(text)
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen_windows:
                removed_mask[start : start + window] = [True] * window
            seen_windows.add(text[start : start + window])
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[row] = tuple((span[0], span[-1] + 1) for span in spans), remaining_bytes
    return results


def contamination(
    text: str | None,
    benchmark_items: Iterable[Document],
    window: int = 10,
    shingle_size: int = 3,
    containment: float = 1.0,
) -> tuple[int, tuple, tuple]:
    """Return a text's word count, its contaminated word positions and the IDs of the matching benchmark items."""
    words = _split_benchmark_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark_items:
        item_words = _split_benchmark_words(item_text)
        span_len, vocabulary = min(window, len(item_words)), set(item_words)
        shingle_len = min(shingle_size, span_len)
        candidate_starts = [
            start
            for start in range(len(words) - span_len + 1)
            if vocabulary & set(words[start : start + span_len])
        ]
        for start in candidate_starts:
            for item_start in range(len(item_words) - span_len + 1):
                doc_span, item_span = (
                    words[start : start + span_len],
                    item_words[item_start : item_start + span_len],
                )
                matches = [
                    doc_span[i : i + shingle_len] == item_span[i : i + shingle_len]
                    for i in range(span_len - shingle_len + 1)
                ]
                if sum(matches) >= containment * len(matches):
                    hit_positions.update(range(start, start + span_len))
                    item_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids - {None}))


def simhash(text: str | None) -> int:
    """Compute a text's unsigned 64-bit SimHash fingerprint from three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return all pairs of distinct fingerprints within a Hamming distance of ``max_distance``."""
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return {node: root for node, root in labels.items() if node != root}


def edit_distance(left: list, right: list) -> int:
    """Compute the Levenshtein distance between two lists."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def _split_benchmark_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))
