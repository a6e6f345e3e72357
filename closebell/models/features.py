"""Feature engineering helpers. Outputs stay finite on invalid bars and have no look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators import series


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def range_pct() -> Column:
    """Return a bar's high-low range as a percentage of its close, or null if the close is zero."""
    high, low, close = (F.col(name).cast("double") for name in ("high", "low", "close"))
    return F.abs(F.try_divide(100 * (high - low), close))


def with_moving_means(
    bars: DataFrame, columns: Sequence[str], window_sizes: Sequence[int]
) -> DataFrame:
    """Add each column's n-bar rolling means (``<column>_<n>``) and cumulative mean (``<column>_all``), ignoring nulls."""
    running_totals = {}
    means = {}
    for name in columns:
        total_col = f"{name}_total"
        count_col = f"{name}_count"
        running_totals[total_col] = F.sum(F.coalesce(name, F.lit(0.0))).over(
            series.cumulative_window(bars)
        )
        running_totals[count_col] = F.count(name).over(series.cumulative_window(bars))
        means[f"{name}_all"] = F.try_divide(total_col, count_col)
        for n in window_sizes:
            means[f"{name}_{n}"] = F.try_divide(
                series.rolling_sum(bars, total_col, n),
                series.rolling_sum(bars, count_col, n),
            )
    return bars.withColumns(running_totals).withColumns(means)
