"""The five analytical views, implemented as transformations of the price panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.arithmetic import rounded_ratio
from closebell.operators import series


def cast_to_double(*price_columns: str) -> list[Column]:
    """Cast decimal price columns to double for reporting."""
    return [F.col(name).cast("double") for name in price_columns]


def bar_label_columns() -> list[Column | str]:
    """Return the leading columns shared by all per-bar views."""
    return ["date", "ticker", F.col("company").alias("company_name"), "sector_name"]


def moving_averages(
    panel: DataFrame, lengths: Sequence[int] = series.MA_WINDOW_SIZES
) -> DataFrame:
    """Return each bar's close and its simple moving averages."""
    averages = series.with_moving_averages(panel, lengths)
    return averages.select(
        *bar_label_columns(),
        *cast_to_double("close"),
        *(f"ma_{length}" for length in lengths),
    )


def daily_returns(panel: DataFrame) -> DataFrame:
    """Return each bar's percent change from the stock's previous close, regardless of any gap in dates."""
    prev_close = F.col("prev_close").cast("double").alias("prev_close_price")
    return series.with_returns(panel).select(
        *bar_label_columns(), *cast_to_double("close"), prev_close, "daily_return_pct"
    )


def rolling_volatility(
    panel: DataFrame, length: int = series.VOLATILITY_WINDOW_SIZE
) -> DataFrame:
    """Return the rolling standard deviation of daily returns for each bar."""
    volatility = series.with_volatility(series.with_returns(panel), length)
    return volatility.select(*bar_label_columns(), f"volatility_{length}d")


def volume_anomaly(
    panel: DataFrame,
    length: int = series.VOLUME_WINDOW_SIZE,
    factor: float = series.SPIKE_FACTOR,
) -> DataFrame:
    """Compare each bar's volume with its trailing mean and flag spikes."""
    return series.with_volume_profile(panel, length, factor).select(
        *bar_label_columns(),
        F.col("volume").alias("actual_volume"),
        f"avg_volume_{length}d",
        "volume_ratio",
        "is_volume_spike",
        *cast_to_double("close", "high", "low"),
    )


def aggregate_sector_daily(panel: DataFrame) -> DataFrame:
    """Aggregate by date and sector into ``stock_count``, exact ``close_sum`` and unrounded ``sector_return_pct``."""
    return (
        series.with_returns(panel)
        .groupBy("date", "sector_name")
        .agg(
            F.count("*").alias("stock_count"),
            F.sum("close").alias("close_sum"),
            F.avg("return_pct").alias("sector_return_pct"),
        )
    )


def sector_performance(panel: DataFrame) -> DataFrame:
    """Return the number of stocks traded, their mean return and their mean close per date and sector."""
    performance = aggregate_sector_daily(panel).select(
        "date",
        "sector_name",
        "stock_count",
        F.round("sector_return_pct", 4).alias("avg_daily_return_pct"),
        rounded_ratio(F.col("close_sum"), F.col("stock_count"), 2).alias("avg_close"),
    )
    return performance.orderBy("date", "sector_name")
