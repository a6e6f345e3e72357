"""Property-based tests comparing per-bar indicators with exact rational arithmetic."""

import math
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.operators import series
from tests.builders import history, make_panel

CENTS = st.integers(-3, 3) | st.integers(0, 10**4) | st.integers(-(10**9), 10**9)
VOLUMES = st.integers(-2, 5) | st.integers(0, 10**11) | st.integers(-(2**63), 2**63 - 1)
MARKETS = st.lists(
    st.lists(st.tuples(CENTS, VOLUMES), min_size=1, max_size=30),
    min_size=8,
    max_size=16,
)


def round_fraction(value, places):
    scaled_magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(scaled_magnitude if value >= 0 else -scaled_magnitude, 10**places)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(market=MARKETS, length=st.integers(1, 8), partitions=st.integers(1, 5))
def test_indicators_match_exact_arithmetic_for_any_partitioning(
    spark, market, length, partitions
):
    bars = [
        bar
        for index, stock in enumerate(market)
        for bar in history(
            str(index),
            (Decimal(cents) / 100 for cents, _ in stock),
            (volume for _, volume in stock),
        )
    ]
    indicators_df = series.with_volatility(
        series.with_returns(make_panel(spark, bars).repartition(partitions)), length
    )
    indicators_df = series.with_volume_profile(
        series.with_moving_averages(indicators_df, [length]), length
    )
    rows = iter(
        sorted(indicators_df.collect(), key=lambda row: (int(row.ticker), row.date))
    )

    for stock in market:
        closes, volumes, returns = [], [], []
        for (cents, volume), row in zip(stock, rows):
            close = Fraction(cents, 100)
            returns.append(
                100 * (close / closes[-1] - 1) if closes and closes[-1] else None
            )
            closes.append(close)
            volumes.append(Fraction(volume))
            mean_volume = statistics.mean(volumes[-length:])
            non_null_returns = [
                value for value in returns[-length:] if value is not None
            ]

            assert row[f"ma_{length}"] == float(
                round_fraction(statistics.mean(closes[-length:]), 2)
            )
            assert row.daily_return_pct == (
                None if returns[-1] is None else float(round_fraction(returns[-1], 4))
            )
            assert row[f"avg_volume_{length}d"] == round_fraction(mean_volume, 0)
            assert row.is_volume_spike == (volume > 2 * mean_volume)
            assert row.volume_ratio == (
                float(round_fraction(volume / mean_volume, 2)) if mean_volume else None
            )
            volatility = row[f"volatility_{length}d"]
            if len(non_null_returns) > 1:
                assert volatility == pytest.approx(
                    statistics.stdev(non_null_returns), rel=1e-12, abs=0.0000501
                )
            else:
                assert volatility is None
    assert next(rows, None) is None
