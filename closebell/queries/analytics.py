"""Queries for signals, risk metrics and sector analysis not covered by the report pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import (
    market_reports,
    recurrences,
    sector_reports,
    signals,
    sketches,
    stock_reports,
    valuation,
    volume_reports,
)
from closebell.queries import VALUATION_AS_OF
from closebell.sources.dataset import Dataset


def stock_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock with its latest indicators and its rank within its sector."""
    return signals.stock_screener(Dataset(spark, data_dir).panel())


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock's 20-day moving average crosses its 50-day moving average."""
    return signals.ma_crossovers(Dataset(spark, data_dir).panel())


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving average crossover strategy against buy-and-hold for each stock."""
    return signals.crossover_backtest(Dataset(spark, data_dir).panel())


def prices_as_of(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    as_of: date = VALUATION_AS_OF,
) -> DataFrame:
    """Return the forward-filled close and its age for each calendar day before ``as_of``, for one or all stocks."""
    return valuation.prices_as_of(Dataset(spark, data_dir).star().only(ticker), as_of)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and recovery date."""
    return signals.max_drawdown(Dataset(spark, data_dir).panel())


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with month-on-month returns."""
    return stock_reports.monthly_bars(Dataset(spark, data_dir).star())


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility for each bar."""
    return recurrences.exponential_averages(Dataset(spark, data_dir).panel())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks that advance, decline, trade above trend or have a volume spike each day."""
    return market_reports.market_breadth(Dataset(spark, data_dir).panel())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return market_reports.daily_top_movers(Dataset(spark, data_dir).panel())


def sector_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sectors pairwise by how often one outperforms the other and how correlated they are."""
    return sector_reports.sector_head_to_head(Dataset(spark, data_dir).panel())


def chained_sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each sector, starting at 100."""
    return sector_reports.chained_sector_index(Dataset(spark, data_dir).panel())


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the rest of its sector."""
    return sector_reports.sector_beta(Dataset(spark, data_dir).panel())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each sector's daily returns."""
    return sketches.approx_return_quantiles(Dataset(spark, data_dir).panel())


def spike_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price moves after volume spikes with those after normal days."""
    return volume_reports.spike_follow_through(Dataset(spark, data_dir).panel())


def unmasked_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes, including those masked by earlier spikes."""
    return recurrences.unmasked_volume_spikes(Dataset(spark, data_dir).panel())
