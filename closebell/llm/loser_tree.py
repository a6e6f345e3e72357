"""K-way merge of front-coded runs with a longest common prefix (LCP) loser tree (Bingmann et al., 2017)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = -1


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of strings, each encoded as (LCP length with the previous string, suffix).

    Yields one pair per string, in sorted order: the index of its run and its LCP length with the
    previous string in the merged output.

    Each node stores the loser of a comparison and its LCP length with the winner. All losers on the path
    of the last output string lost to that string, and front coding gives its LCP with its successor in
    the run. Of two such candidates, the one with the longer LCP sorts first, so bytes are compared only
    when the LCP lengths are equal, and only from that offset onwards.
    """
    iterators = [iter(run) for run in runs]
    current_strings = [b""] * len(runs)

    def advance(run_idx: int) -> tuple[int, int]:
        lcp, suffix = next(iterators[run_idx], (_EXHAUSTED, b""))
        current_strings[run_idx] = current_strings[run_idx][:lcp] + suffix
        return run_idx, lcp

    def compare_entries(
        left_entry: tuple[int, int], right_entry: tuple[int, int]
    ) -> tuple[tuple[int, int], tuple[int, int]]:
        if left_entry[1] < right_entry[1]:
            return right_entry, left_entry
        if left_entry[1] > right_entry[1] or left_entry[1] == _EXHAUSTED:
            return left_entry, right_entry
        left = current_strings[left_entry[0]]
        right = current_strings[right_entry[0]]
        lcp = common_prefix(left, right, left_entry[1])
        if left[lcp : lcp + 1] <= right[lcp : lcp + 1]:
            return left_entry, (right_entry[0], lcp)
        return right_entry, (left_entry[0], lcp)

    if not runs:
        return
    losers = [(0, _EXHAUSTED)] * len(runs)
    winners = losers + [advance(run_idx) for run_idx in range(len(runs))]
    for node in range(len(runs) - 1, 0, -1):
        winners[node], losers[node] = compare_entries(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while winner[1] != _EXHAUSTED:
        yield winner
        node = (len(runs) + winner[0]) // 2
        winner = advance(winner[0])
        while node:
            winner, losers[node] = compare_entries(winner, losers[node])
            node //= 2


def common_prefix(left: bytes, right: bytes, known: int) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8
