"""NumPy and Arrow helpers for processing text batches within a task."""

from collections.abc import Iterable, Iterator, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier (2^64 divided by the golden ratio), its inverse modulo 2^64, and a SplitMix64 multiplier.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_Part = TypeVar("_Part", bound=Sized)
_SPANS_PER_CHUNK = 1 << 14
_power_cache: dict[int, np.ndarray] = {}


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        for start, end in group_bounds((np.cumsum(lengths) - lengths) // target_bytes):
            yield batch.slice(start, end - start)


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a possibly empty list of rows."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def group_by_row_count(chunks: Iterable[_Part], min_rows: int) -> Iterator[list[_Part]]:
    """Group consecutive chunks until they total ``min_rows`` rows. The last group may be smaller but has rows."""
    group, row_count = [], 0
    for chunk in chunks:
        group.append(chunk)
        row_count += len(chunk)
        if row_count >= min_rows:
            yield group
            group, row_count = [], 0
    if row_count:
        yield group


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def group_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the half-open (start, end) range of each run of equal rows."""
    starts = np.flatnonzero(group_start_mask(*columns)).tolist()
    return zip(starts, [*starts[1:], len(columns[0])])


def positions_in_groups(starts: np.ndarray) -> np.ndarray:
    """Return each row's 0-based position within its group, given a mask from ``group_start_mask``."""
    row_indices = np.arange(len(starts))
    return row_indices - np.maximum.accumulate(np.where(starts, row_indices, 0))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to uint64 values, so that each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``values[start:end]``. ``starts`` must be sorted ascending."""
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SPANS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SPANS_PER_CHUNK)
        local_starts = starts[chunk] - starts[chunk_start]
        local_ends = ends[chunk] - starts[chunk_start]
        sums = _prefix_sums(values[starts[chunk_start] : ends[chunk].max()])
        polynomials = (sums[local_ends] - sums[local_starts]) * _get_powers(
            _INVERSE_HASH_BASE, len(sums)
        )[local_starts]
        hashes[chunk] = mix_hashes(
            polynomials * _MIX_MULTIPLIER
            + (local_ends - local_starts).astype(np.uint64)
        )
    return hashes


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window. Only the high bits are well mixed."""
    num_windows = max(len(values) - window_size + 1, 0)
    sums = _prefix_sums(values)
    hashes = sums[window_size:] - sums[:num_windows]
    hashes *= _get_powers(_INVERSE_HASH_BASE, num_windows)
    hashes *= _MIX_MULTIPLIER
    return hashes


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a 2D array, matching ``rolling_hashes`` for a window of the same values."""
    return np.einsum(
        "ij,j->i",
        rows,
        _get_powers(_HASH_BASE, rows.shape[1])
        * np.uint64(_INVERSE_HASH_BASE)
        * _MIX_MULTIPLIER,
    )


def sliding_argmin(priorities: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing only the upper 32 of the 64 bits."""
    packed = (priorities & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(priorities), dtype=np.uint64
    )
    return (sliding_minima(packed, window_size) & np.uint64(0xFFFFFFFF)).view(np.int64)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the column-wise minimum of each sliding window of ``window_size`` rows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _get_powers(_HASH_BASE, len(values)), out=sums[1:])
    return sums


def _get_powers(base: int, count: int) -> np.ndarray:
    if base not in _power_cache or len(_power_cache[base]) < count:
        _power_cache[base] = np.cumprod(np.full(count + count // 4, base, np.uint64))
    return _power_cache[base][:count]
