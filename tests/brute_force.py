"""Pure-Python reference implementations of the core per-stock metrics, used to compute expected test results."""

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Row


def group_bars_by_ticker(panel_df: DataFrame) -> dict[str, list[Row]]:
    """Collect the bars and group them by ticker, sorted by date."""
    bars_by_ticker = defaultdict(list)
    for bar in sorted(panel_df.collect(), key=lambda bar: bar.date):
        bars_by_ticker[bar.ticker].append(bar)
    return bars_by_ticker


def compute_returns(bars: list[Row]) -> list[float | None]:
    """Compute each bar's percent return, or None if the previous close is missing or zero."""
    closes = [Fraction(bar.close) for bar in bars]
    return [
        None,
        *(
            float(100 * (close - prev_close) / prev_close) if prev_close else None
            for prev_close, close in pairwise(closes)
        ),
    ]


def flag_volume_spikes(bars: list[Row]) -> list[bool]:
    """Flag each bar whose volume exceeds twice its 20-bar moving average."""
    windows = (
        [bar.volume for bar in bars[max(0, end - 20) : end]]
        for end in range(1, len(bars) + 1)
    )
    return [window[-1] * len(window) > 2 * sum(window) for window in windows]


def compute_sector_returns(panel_df: DataFrame) -> dict[str, list[float]]:
    """Group the non-null returns by sector, omitting sectors that have none."""
    returns_by_sector = defaultdict(list)
    for bars in group_bars_by_ticker(panel_df).values():
        for pct_return in compute_returns(bars):
            if pct_return is not None:
                returns_by_sector[bars[0].sector_name].append(pct_return)
    return returns_by_sector
