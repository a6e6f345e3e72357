"""Window transformations over each stock's bars in date order.

The transformations share one partitioning and ordering, so chaining them costs one shuffle and one
sort. A stock has one bar per day, so window partition size is bounded by the number of dates,
regardless of the number of stocks. Frames are measured in bars, not days; they include the current
bar and are shorter at the start of a stock's history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.arithmetic import (
    percent_change,
    round_half_away,
    rounded_percent_change,
    rounded_ratio,
)

MA_WINDOW_SIZES = (20, 50)
VOLATILITY_WINDOW_SIZE = 30
VOLUME_WINDOW_SIZE = 20
SPIKE_FACTOR = 2
TRADING_DAYS_PER_YEAR = 252


def stock_key(bars: DataFrame) -> list[str]:
    """Return the stock key columns present in ``bars``: ``stock_id``, ``ticker`` or both.

    Partitioning by id lets a window reuse the shuffle from the dimension join. Including the ticker
    lets a filter on a view be pushed down through the window to the scan.
    """
    if not {"stock_id", "ticker"} & set(bars.columns):
        raise ValueError("bars need a stock_id or a ticker column")
    return [name for name in ("stock_id", "ticker") if name in bars.columns]


def history(bars: DataFrame) -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy(*stock_key(bars)).orderBy("date")


def cumulative_window(bars: DataFrame) -> WindowSpec:
    """Return a window over the stock's current bar and all preceding bars."""
    return history(bars).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_history_window(bars: DataFrame) -> WindowSpec:
    """Return a window over all of the stock's bars."""
    return history(bars).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def rolling_sum(bars: DataFrame, running_total_column: str, length: int) -> Column:
    """Compute the sum over the last ``length`` bars as the difference of two running totals.

    Spark recomputes a sliding frame for every row, whereas this costs the same for any length.
    """
    if length < 1:
        raise ValueError(f"a frame needs at least one bar, not {length}")
    return F.col(running_total_column) - F.lag(running_total_column, length, 0).over(
        history(bars)
    )


def frame_size(length: int) -> Column:
    """Return the actual number of bars in a frame of up to ``length``. Requires the ``bar_number`` column."""
    return F.least("bar_number", F.lit(length))


def with_rolling_sums(
    bars: DataFrame, prefix: str, value: Column, lengths: Sequence[int]
) -> DataFrame:
    """Add ``bar_number`` and an n-bar rolling sum ``<prefix>_<n>`` for each length n. ``value`` must be non-null."""
    running_totals = bars.withColumns(
        {
            "bar_number": F.row_number().over(history(bars)),
            "running_total": F.sum(value).over(cumulative_window(bars)),
        }
    )
    sums = {
        f"{prefix}_{length}": rolling_sum(bars, "running_total", length)
        for length in lengths
    }
    return running_totals.withColumns(sums).drop("running_total")


def with_moving_averages(
    bars: DataFrame, lengths: Sequence[int] = MA_WINDOW_SIZES
) -> DataFrame:
    """Add ``ma_<n>`` (the mean close to two decimal places) and the exact ``close_sum_<n>`` for each length n."""
    close_sums = with_rolling_sums(bars, "close_sum", F.col("close"), lengths)
    return close_sums.withColumns(
        {
            f"ma_{n}": rounded_ratio(F.col(f"close_sum_{n}"), frame_size(n), 2)
            for n in lengths
        }
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``, the unrounded ``return_pct``, and ``daily_return_pct`` rounded to four decimal places.

    Both returns are null on a stock's first bar and after a close of zero.
    """
    close = F.col("close")
    prev_close = F.col("prev_close")
    return bars.withColumn("prev_close", F.lag(close).over(history(bars))).withColumns(
        {
            "return_pct": percent_change(close, prev_close),
            "daily_return_pct": rounded_percent_change(close, prev_close, 4),
        }
    )


def with_volatility(
    returns: DataFrame, length: int = VOLATILITY_WINDOW_SIZE
) -> DataFrame:
    """Add ``volatility_<length>d`` to the result of ``with_returns``.

    Volatility is the sample standard deviation of the frame's unrounded returns, rounded to four
    decimal places. It is daily, not annualised, and null until the frame has two returns.
    """
    stddev = F.stddev_samp("return_pct").over(
        history(returns).rowsBetween(1 - length, Window.currentRow)
    )
    return returns.withColumn(f"volatility_{length}d", round_half_away(stddev, 4))


def decimal_volume() -> Column:
    """Cast the volume to decimal so that sums and products cannot overflow."""
    return F.col("volume").cast("decimal(19,0)")


def volume_to_mean_ratio(
    volume: Column, volume_sum: Column, bar_count: Column
) -> Column:
    """Divide a ``decimal_volume`` by its frame's unrounded mean, to two decimal places; null if the mean is zero."""
    # Lowering the precision leaves the quotient enough scale to be rounded correctly.
    return rounded_ratio((volume * bar_count).cast("decimal(24,0)"), volume_sum, 2)


def with_volume_profile(
    bars: DataFrame, length: int = VOLUME_WINDOW_SIZE, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Add ``avg_volume_<length>d``, ``volume_ratio`` and ``is_volume_spike``.

    A spike is a volume strictly above ``factor`` times the exact mean, so a ratio that rounds to 2.00
    may or may not be flagged.
    """
    volume = decimal_volume()
    volume_sum = F.col(f"volume_sum_{length}")
    bar_count = frame_size(length)
    return with_rolling_sums(bars, "volume_sum", volume, [length]).withColumns(
        {
            f"avg_volume_{length}d": rounded_ratio(volume_sum, bar_count, 0),
            "volume_ratio": volume_to_mean_ratio(volume, volume_sum, bar_count),
            "is_volume_spike": volume * bar_count > volume_sum * factor,
        }
    )


def earliest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return each stock's first ``limit`` bars. Spark drops most other rows before the shuffle."""
    return _top_n_bars(bars, history(bars), limit)


def latest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return each stock's last ``limit`` bars. Spark drops most other rows before the shuffle."""
    return _top_n_bars(
        bars, Window.partitionBy(*stock_key(bars)).orderBy(F.desc("date")), limit
    )


def around_additions(
    existing_bars: DataFrame, new_bars: DataFrame, length: int
) -> DataFrame:
    """Return the bars needed to incrementally update frames of up to ``length`` bars after inserting ``new_bars``.

    ``is_added`` flags the new bars, and ``is_affected`` flags every bar whose frame contains a new one.
    The remaining rows are the lookback history that those frames need.
    """
    bars = existing_bars.withColumn("is_added", F.lit(False)).unionByName(
        new_bars.withColumn("is_added", F.lit(True))
    )
    added_count = F.count_if("is_added")
    counts = bars.withColumns(
        {
            "so_far": added_count.over(cumulative_window(bars)),
            "in_all": added_count.over(full_history_window(bars)),
        }
    )
    lookahead_count = F.coalesce(
        F.lead("so_far", length - 1).over(history(bars)), "in_all"
    )
    flagged_bars = counts.withColumns(
        {
            "is_affected": rolling_sum(bars, "so_far", length) > 0,
            "is_context": lookahead_count > F.col("so_far"),
        }
    )
    return flagged_bars.filter(F.col("is_affected") | F.col("is_context")).drop(
        "so_far", "in_all", "is_context"
    )


def _top_n_bars(bars: DataFrame, window: WindowSpec, limit: int) -> DataFrame:
    return (
        bars.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= limit)
        .drop("place")
    )
