"""Recursive indicators, which depend on their own previous values and cannot be expressed as window functions.

Spark shuffles and sorts the bars; each task then processes many stocks at once with vectorized NumPy operations.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators import series

# EWMA decay factor: the weight of the previous day's variance. 0.94 is the standard for daily risk metrics.
VARIANCE_DECAY = 0.94

# Takes the sorted bars of one or more complete stocks and the row offset at which each stock starts.
StockKernel = Callable[[pa.Table, np.ndarray], pa.Table]


def apply_per_stock(
    bars: DataFrame,
    columns: Sequence[str],
    kernel: StockKernel,
    schema: str,
    chunk_size: int = 200_000,
) -> DataFrame:
    """Apply ``kernel`` to ``columns`` in chunks of about ``chunk_size`` rows, never splitting a stock across chunks."""

    def process_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        return (
            kernel(chunk, np.flatnonzero(chunk["is_first"])).to_batches()
            if len(chunk)
            else []
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                chunk = pa.Table.from_batches(buffer)
                last_start = np.flatnonzero(chunk["is_first"])[-1]
                yield from process_chunk(chunk.slice(0, last_start))
                buffer = chunk.slice(last_start).to_batches()
        if buffer:
            yield from process_chunk(pa.Table.from_batches(buffer))

    flagged_bars = bars.withColumn(
        "is_first", F.row_number().over(series.history(bars)) == 1
    )
    sorted_bars = flagged_bars.sortWithinPartitions(*series.stock_key(bars), "date")
    return sorted_bars.select("is_first", *columns).mapInArrow(
        process_partition, schema
    )


def exponential_averages(
    panel: DataFrame, spans: Sequence[int] = series.MA_WINDOW_SIZES
) -> DataFrame:
    """Compute exponential moving averages of the close and the exponentially weighted volatility of returns.

    Each is seeded with the stock's first value and covers its full history. A null return
    leaves the volatility unchanged.
    """

    def ewma_kernel(bars: pa.Table, starts: np.ndarray) -> pa.Table:
        group_ids = np.repeat(starts, np.diff(starts, append=len(bars)))

        def ewma(values: np.ndarray, alpha: float) -> np.ndarray:
            return (
                pd.Series(values)
                .groupby(group_ids)
                .ewm(alpha=alpha, adjust=False, ignore_na=True)
                .mean()
                .to_numpy()
            )

        averages = {
            f"ema_{span}": ewma(bars["close"].to_numpy(), 2 / (span + 1))
            for span in spans
        }
        variance = ewma(bars["return_pct"].to_numpy() ** 2, 1 - VARIANCE_DECAY)
        volatility = pa.array(np.sqrt(variance), from_pandas=True)
        return pa.table(
            {
                "ticker": bars["ticker"],
                "date": bars["date"],
                **averages,
                "ewma_volatility": volatility,
            }
        )

    returns = series.with_returns(panel).withColumn(
        "close", F.col("close").cast("double")
    )
    schema = f"ticker string, date date, {', '.join(f'ema_{span} double' for span in spans)}, ewma_volatility double"
    return apply_per_stock(
        returns, ["ticker", "date", "close", "return_pct"], ewma_kernel, schema
    )


def unmasked_volume_spikes(
    panel: DataFrame,
    length: int = series.VOLUME_WINDOW_SIZE,
    factor: int = series.SPIKE_FACTOR,
) -> DataFrame:
    """Detect volume spikes against a baseline that excludes earlier spikes.

    One outlier can inflate the simple moving average enough to mask the next; ``was_masked`` flags
    the spikes that the volume anomaly view misses for that reason.
    """

    def spike_kernel(bars: pa.Table, starts: np.ndarray) -> pa.Table:
        volume = bars["volume"].to_numpy()
        if np.abs(volume.astype(float)).max() * length * factor > 2**62:
            # Fall back to Python integers, which are slow but cannot overflow.
            volume = volume.astype(object)
        baseline, is_spike, is_sma_spike = _scan_volumes(volume, starts, length, factor)
        spike_columns = {
            "actual_volume": bars["volume"],
            "baseline_volume": baseline,
            "was_masked": ~is_sma_spike,
        }
        return pa.table(
            {"ticker": bars["ticker"], "date": bars["date"], **spike_columns}
        ).filter(is_spike)

    schema = "ticker string, date date, actual_volume long, baseline_volume double, was_masked boolean"
    return apply_per_stock(panel, ["ticker", "date", "volume"], spike_kernel, schema)


def _scan_volumes(
    volume: np.ndarray, starts: np.ndarray, length: int, factor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bar's baseline (excluding earlier spikes) and its spike flags against that baseline and the SMA."""
    bar_counts = np.diff(starts, append=len(volume))
    baseline = np.zeros(len(volume))
    is_spike, is_sma_spike = np.zeros((2, len(volume)), dtype=bool)
    window_sum, non_spike_sum, non_spike_count = np.zeros(
        (3, len(starts)), dtype=volume.dtype
    )
    for offset in range(bar_counts.max()):
        active_stocks = np.flatnonzero(bar_counts > offset)
        rows = starts[active_stocks] + offset
        if offset >= length:
            evicted_volume = volume[rows - length]
            was_non_spike = ~is_spike[rows - length]
            window_sum[active_stocks] -= evicted_volume
            non_spike_sum[active_stocks] -= evicted_volume * was_non_spike
            non_spike_count[active_stocks] -= was_non_spike
        current_volume = volume[rows]
        total = non_spike_sum[active_stocks] + current_volume
        count = non_spike_count[active_stocks] + 1
        baseline[rows] = total / count
        is_spike[rows] = current_volume * count > factor * total
        window_sum[active_stocks] += current_volume
        is_sma_spike[rows] = (
            current_volume * min(offset + 1, length)
            > factor * window_sum[active_stocks]
        )
        non_spike_sum[active_stocks] += current_volume * ~is_spike[rows]
        non_spike_count[active_stocks] += ~is_spike[rows]
    return baseline, is_spike, is_sma_spike
