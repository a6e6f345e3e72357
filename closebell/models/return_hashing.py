"""Random-hyperplane LSH (Charikar, 2002) for return histories, so that correlated stocks share buckets.

Histories are hashed per period, so that a late listing or a spurious price jump outside two stocks' common
days does not cause a missed pair. Periods are six months long and overlap by half. For thinly traded stocks the
period length is doubled until it covers enough returns, so every stock is hashed however rarely it trades.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

MIN_VARIANCE = 1e-12
SIGNATURE_SCHEMA = "id long, period long, front long, back long, hashes array<long>"

_DAYS_PER_QUARTER = 91
# Below _LEAST_RETURNS a period yields too many false positives; at _AMPLE_RETURNS longer periods aren't needed.
_LEAST_RETURNS, _AMPLE_RETURNS = 10, 40
_RECALL_PER_PERIOD = 0.8
# How far a single period's correlation may fall below the full-history correlation.
_PERIOD_TOLERANCE = 0.02
_COLLISIONS_PER_PERIOD = 2
_SKETCH_BITS, _MOST_BITS = 128, 62
_STOCK_BATCH_SIZE = 1000


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: bits per hash, hashes per period, and the maximum Hamming distance between sketches."""

    bits: int
    hashes: int
    sketch_distance: int
    seed: int

    @classmethod
    def sized_for(
        cls, stock_count: int, sample: pd.DataFrame, min_correlation: float, seed: int
    ) -> "Hashing":
        """Choose the shortest hashes that yield only a few false positives per stock and period, at any market size.

        Unrelated stocks are not independent, since they share market and sector moves. The probability that
        they fall on the same side of a hyperplane is therefore estimated from a ``sample`` of the histories.
        """
        mismatch_prob = math.acos(min_correlation - _PERIOD_TOLERANCE) / math.pi
        bin_edges = np.linspace(0, 1 - mismatch_prob, 201)
        pair_counts = np.zeros(len(bin_edges) - 1)
        for _, _, vectors in _iter_period_vectors(sample):
            cosines = (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
            pair_counts += np.histogram(
                1 - np.arccos(cosines.clip(-1, 1)) / math.pi, bin_edges
            )[0]
        unrelated_counts = stock_count * pair_counts / max(pair_counts.sum(), 1)
        for num_bits in range(stock_count.bit_length() + 1, _MOST_BITS + 1):
            num_hashes = math.ceil(
                math.log(1 - _RECALL_PER_PERIOD)
                / math.log1p(-((1 - mismatch_prob) ** num_bits))
            )
            if (
                num_hashes * unrelated_counts @ bin_edges[1:] ** num_bits
                <= _COLLISIONS_PER_PERIOD
            ):
                break
        max_distance = _SKETCH_BITS * mismatch_prob + 4 * math.sqrt(
            _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
        )
        return cls(num_bits, num_hashes, math.ceil(max_distance), seed)

    def sign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Map ``stock_id``, ``days`` and ``returns`` to ``SIGNATURE_SCHEMA``: a two-part sketch and hashes per period."""
        chunks = (
            batch[offset:][:_STOCK_BATCH_SIZE]
            for batch in batches
            for offset in range(0, len(batch), _STOCK_BATCH_SIZE)
        )
        num_planes = _SKETCH_BITS + self.hashes * self.bits
        for period, ids, vectors in (
            item for chunk in chunks for item in _iter_period_vectors(chunk)
        ):
            rng = np.random.default_rng([self.seed, period])
            sign_bits = (
                vectors @ rng.standard_normal((vectors.shape[1], num_planes)) > 0
            )
            front, back = (
                np.ascontiguousarray(np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1))
                .view(np.int64)
                .T
            )
            hashes = sign_bits[:, _SKETCH_BITS:].reshape(-1, self.hashes, self.bits) @ (
                1 << np.arange(self.bits)
            )
            columns = {"id": ids, "period": period, "front": front, "back": back}
            yield pd.DataFrame(columns).assign(
                hashes=pd.Series(list(hashes), dtype=object)
            )


def _iter_period_vectors(
    stocks: pd.DataFrame, step_days: int = _DAYS_PER_QUARTER
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each period's id, the ids of the stocks to hash in it, and their centred daily returns as unit vectors."""
    if stocks.empty:
        return
    days = np.concatenate(stocks["days"].to_list())
    returns = np.concatenate(stocks["returns"].to_list())
    history_lengths = stocks["days"].map(len).to_numpy()
    stock_idx = np.repeat(np.arange(len(stocks)), history_lengths)
    half_periods = days // step_days
    is_covered = np.zeros(len(days), bool)
    for first_half in np.union1d(half_periods - 1, half_periods).tolist():
        in_period = (half_periods == first_half) | (half_periods == first_half + 1)
        counts = np.bincount(stock_idx[in_period], minlength=len(stocks))
        is_covered |= (
            in_period
            & (counts >= np.minimum(history_lengths, _AMPLE_RETURNS))[stock_idx]
        )
        in_period &= (counts >= np.minimum(history_lengths, _LEAST_RETURNS))[stock_idx]
        eligible_idx, row_idx = np.unique(stock_idx[in_period], return_inverse=True)
        means = np.bincount(row_idx, returns[in_period]) / counts[eligible_idx]
        matrix = np.zeros((len(eligible_idx), 2 * step_days))
        matrix[row_idx, days[in_period] - first_half * step_days] = (
            returns[in_period] - means[row_idx]
        )
        norms = np.linalg.norm(matrix, axis=1)
        if (has_variance := norms**2 >= MIN_VARIANCE * counts[eligible_idx]).any():
            ids = stocks["stock_id"].to_numpy()[eligible_idx[has_variance]]
            yield step_days << 32 | first_half % 2**32, ids, matrix[
                has_variance
            ] / norms[has_variance, None]
    is_sparse = np.bincount(
        stock_idx[~is_covered], minlength=len(stocks)
    ) >= np.minimum(history_lengths, _AMPLE_RETURNS)
    yield from _iter_period_vectors(stocks[is_sparse], 2 * step_days)
