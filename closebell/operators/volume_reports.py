"""Volume anomaly reports.

With ``spikes_only``, reports include only flagged days; otherwise they include every day in the anomaly view.
``profile`` is the result of ``series.with_volume_profile`` on the panel, passed in so that reports can share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.arithmetic import (
    to_cents,
    percent_change,
    rounded_ratio,
    total,
)
from closebell.operators import indicators, series

SPIKES_ONLY_MODES = (True, False)
_DETAIL_COLUMNS = (
    "date",
    "ticker",
    "sector_name",
    "actual_volume",
    "avg_volume_20d",
    "volume_ratio",
)


def volume_spikes(panel: DataFrame) -> DataFrame:
    """Return the rows of the anomaly view that are flagged as volume spikes."""
    return indicators.volume_anomaly(panel).filter("is_volume_spike")


def latest_spikes(panel: DataFrame, count: int = 20) -> DataFrame:
    """Return the most recent volume spikes across all stocks."""
    return volume_spikes(panel).orderBy(F.desc("date"), "ticker").limit(count)


def anomaly_timeline(profile: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Return the included days with their volume metrics, most recent first."""
    filtered = profile.withColumnRenamed("volume", "actual_volume").filter(
        _covers(spikes_only)
    )
    return _rebalance_and_sort(
        filtered.select(*_DETAIL_COLUMNS), F.desc("date"), "ticker"
    )


def anomaly_tickers(profile: DataFrame, spikes_only: bool = True) -> DataFrame:
    """Return the sorted tickers that have at least one included day."""
    return anomaly_counts(profile, [spikes_only]).select("ticker").orderBy("ticker")


def anomaly_detail(
    profile: DataFrame, modes: Sequence[bool] = SPIKES_ONLY_MODES
) -> DataFrame:
    """Return the anomaly timeline for each ``spikes_only`` mode in a single pass over the bars."""
    matching_modes = F.array_compact(
        F.array(*(F.when(_covers(mode), mode) for mode in modes))
    )
    exploded = profile.withColumnRenamed("volume", "actual_volume").withColumn(
        "spikes_only", F.explode(matching_modes)
    )
    return _rebalance_and_sort(
        exploded.select("spikes_only", *_DETAIL_COLUMNS),
        F.desc("spikes_only"),
        F.desc("date"),
        "ticker",
    )


def anomaly_counts(
    profile: DataFrame, modes: Sequence[bool] = SPIKES_ONLY_MODES
) -> DataFrame:
    """Count the included days per stock for each ``spikes_only`` mode, highest count first."""
    affected = _aggregate_by_stock(profile, modes).filter(F.col("anomaly_count") > 0)
    counts = affected.select("spikes_only", "ticker", "sector_name", "anomaly_count")
    return _rebalance_and_sort(
        counts, F.desc("spikes_only"), F.desc("anomaly_count"), "ticker"
    )


def anomaly_kpis(
    profile: DataFrame, modes: Sequence[bool] = SPIKES_ONLY_MODES
) -> DataFrame:
    """Return the day count, affected stock count and mean displayed volume ratio for each ``spikes_only`` mode."""
    # A placeholder row per mode keeps that mode in the output even when there are no bars.
    placeholders = profile.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(modes))).alias("spikes_only")
    )
    stock_stats = _aggregate_by_stock(profile, modes).unionByName(
        placeholders, allowMissingColumns=True
    )
    mean_ratio = rounded_ratio(
        F.sum("hundredths").cast("decimal(28,0)"), F.sum("ratios") * 100, 2
    )
    return stock_stats.groupBy("spikes_only").agg(
        total(F.col("anomaly_count")).alias("anomaly_days"),
        F.count_if(F.col("anomaly_count") > 0).alias("stocks_affected"),
        mean_ratio.alias("avg_volume_ratio"),
    )


def spike_follow_through(
    panel: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return the mean forward return after spike and non-spike days, per sector and horizon (in bars)."""
    future_closes = {
        f"close_in_{horizon}": F.lead("close", horizon).over(series.history(panel))
        for horizon in horizons
    }
    bars = series.with_volume_profile(panel.withColumns(future_closes))
    forward_returns = {
        horizon: percent_change(F.col(f"close_in_{horizon}"), F.col("close"))
        for horizon in horizons
    }
    horizon_stats = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.count(forward_return).alias("bar_count"),
            F.avg(forward_return).alias("avg_forward_pct"),
            F.avg(F.abs(forward_return)).alias("avg_abs_forward_pct"),
        )
        for horizon, forward_return in forward_returns.items()
    ]
    aggregated = bars.groupBy("sector_name", "is_volume_spike").agg(
        F.array(*horizon_stats).alias("outcomes")
    )
    return aggregated.select(
        "sector_name", "is_volume_spike", F.inline("outcomes")
    ).filter(F.col("bar_count") > 0)


def _rebalance_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    # A global sort evaluates its input twice, first for sampling. Shuffling beforehand runs the windows only once.
    return df.hint("rebalance").orderBy(*order_by)


def _covers(spikes_only: bool) -> Column:
    return F.col("is_volume_spike") if spikes_only else F.lit(True)


def _aggregate_by_stock(profile: DataFrame, modes: Sequence[bool]) -> DataFrame:
    """Compute the included day count and the count and exact sum of volume ratios per stock and mode."""

    def aggregate_mode(spikes_only: bool) -> Column:
        ratio_hundredths = F.when(_covers(spikes_only), to_cents(F.col("volume_ratio")))
        return F.struct(
            F.lit(spikes_only).alias("spikes_only"),
            F.count_if(_covers(spikes_only)).alias("anomaly_count"),
            F.count(ratio_hundredths).alias("ratios"),
            F.sum(ratio_hundredths).alias("hundredths"),
        )

    by_stock = profile.groupBy(*series.stock_key(profile), "sector_name")
    return by_stock.agg(F.array(*map(aggregate_mode, modes)).alias("tallies")).select(
        "ticker", "sector_name", F.inline("tallies")
    )
