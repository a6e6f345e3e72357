"""Outlier-robust sector volatility, using sigma clipping to remove spurious price jumps.

Returns far from the mean are discarded and the mean and standard deviation are recomputed, until
convergence. The retained returns always form an interval, so returns are pre-aggregated once into
magnitude buckets, and each iteration rescans only the buckets that straddle the interval's bounds.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebell.operators import series
from closebell.scratch import stored

# Relative tolerance that retains returns differing from their mean only by rounding error.
_TOLERANCE = 1e-13
_RESULT_SCHEMA = pa.schema(
    {
        "sector_name": pa.string(),
        "return_count": pa.int64(),
        "kept_count": pa.int64(),
        "rounds": pa.int32(),
        "mean_return_pct": pa.float64(),
        "annualised_volatility": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Moments:
    size: int
    mean: float
    deviation: float

    @classmethod
    def of(cls, buckets: Sequence[Row]) -> "_Moments":
        size = sum(bucket.size for bucket in buckets)
        mean = math.fsum(bucket.size * bucket.mean for bucket in buckets) / size
        sum_of_squares = math.fsum(
            bucket.size * (bucket.variance + (bucket.mean - mean) ** 2)
            for bucket in buckets
        )
        return cls(size, mean, math.sqrt(sum_of_squares / max(size - 1, 1)))


class _SectorState:
    """Sigma clipping state for one sector."""

    def __init__(self, buckets: list[Row]):
        self.bands = buckets
        self.all = self.kept = _Moments.of(buckets)
        self.low, self.high = -math.inf, math.inf
        self.passes = 0

    def tighten(self, sigmas: float) -> list[int]:
        """Narrow the clipping bounds and return the ids of the buckets that lie only partly within them."""
        half_width = sigmas * self.kept.deviation + _TOLERANCE * abs(self.kept.mean)
        self.low, self.high = max(self.low, self.kept.mean - half_width), min(
            self.high, self.kept.mean + half_width
        )
        overlapping = (
            bucket
            for bucket in self.bands
            if bucket.greatest >= self.low and bucket.least <= self.high
        )
        return [bucket.band for bucket in overlapping if not self._covers(bucket)]

    def recount(self, clipped_buckets: list[Row]) -> bool:
        """Recompute the moments from the fully covered and clipped buckets. Return whether anything was discarded."""
        previous, self.kept = self.kept, _Moments.of(
            [*filter(self._covers, self.bands), *clipped_buckets]
        )
        self.passes += self.kept.size < previous.size
        return self.kept.size < previous.size

    def _covers(self, bucket: Row) -> bool:
        return self.low <= bucket.least and bucket.greatest <= self.high


def clipped_volatility(
    panel: DataFrame, sigmas: float = 4, periods: int = series.TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute the sigma-clipped count, mean and annualised volatility for each sector with two or more returns."""
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could discard every return"
        )
    with stored(_bucket_returns(panel), "banded-returns") as returns:
        states = _sigma_clip(returns, sigmas)
    results = [
        (
            name,
            state.all.size,
            state.kept.size,
            state.passes,
            state.kept.mean,
            state.kept.deviation * math.sqrt(periods),
        )
        for name, state in states.items()
        if state.all.size > 1
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_RESULT_SCHEMA.names, result)) for result in results], _RESULT_SCHEMA
    )
    return panel.sparkSession.createDataFrame(table)


def _sigma_clip(returns: DataFrame, sigmas: float) -> dict[str, _SectorState]:
    states = {
        name: _SectorState(buckets)
        for name, buckets in _collect_moments(returns).items()
    }
    unconverged = states
    while unconverged:
        bounds = [
            {
                "sector_name": name,
                "band": bucket_id,
                "low": state.low,
                "high": state.high,
            }
            for name, state in unconverged.items()
            for bucket_id in state.tighten(sigmas)
        ]
        clipped_buckets = (
            _collect_moments(_filter_within_bounds(returns, bounds)) if bounds else {}
        )
        unconverged = {
            name: state
            for name, state in unconverged.items()
            if state.recount(clipped_buckets.get(name, []))
        }
    return states


def _bucket_returns(panel: DataFrame) -> DataFrame:
    """Assign each return a signed log2 bucket (``band``) and sort by it within partitions to enable data skipping."""
    value = F.col("return_pct")
    bucket = (
        (F.signum(value) * F.floor(F.log2(1 + F.abs(value)))).cast("int").alias("band")
    )
    return (
        series.with_returns(panel)
        .select("sector_name", bucket, value)
        .dropna()
        .sortWithinPartitions("band")
    )


def _filter_within_bounds(returns: DataFrame, bounds: list[dict]) -> DataFrame:
    bounds_df = returns.sparkSession.createDataFrame(pa.Table.from_pylist(bounds))
    boundary_returns = returns.filter(
        F.col("band").isin({bound["band"] for bound in bounds})
    )
    return boundary_returns.join(bounds_df, ["sector_name", "band"]).filter(
        "return_pct BETWEEN low AND high"
    )


def _collect_moments(returns: DataFrame) -> dict[str, list[Row]]:
    """Collect moments by sector and bucket: under 140 rows per sector for 18-digit prices, regardless of bar count."""
    value = F.col("return_pct")
    bucket_stats = returns.groupBy("sector_name", "band").agg(
        F.count(value).alias("size"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    by_sector = defaultdict(list)
    for row in bucket_stats.collect():
        by_sector[row.sector_name].append(row)
    return by_sector
