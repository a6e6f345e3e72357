"""Queries for the four report pages and their tables."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import (
    market_reports,
    sector_reports,
    series,
    stock_reports,
    volume_reports,
)
from closebell.operators.indicators import cast_to_double
from closebell.plans.pages import build_page
from closebell.queries import DEFAULT_TICKER
from closebell.sources.dataset import Dataset


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's main table: each stock's total return alongside its sector's."""
    return build_page("overview", Dataset(spark, data_dir).star()).stocks()


def stock_detail_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock page's main table for all stocks: close, moving averages, return and volatility."""
    return build_page("stock_detail", Dataset(spark, data_dir).star()).indicators()


def sector_compare_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector page's main table: average closes rebased to 100."""
    return build_page("sector_compare", Dataset(spark, data_dir).star()).index()


def volume_anomaly_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume page's main table: days with a volume spike, most recent first."""
    return build_page("volume_anomaly", Dataset(spark, data_dir).star()).timeline()


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closes and volumes by ticker and date."""
    return market_reports.price_history(Dataset(spark, data_dir).panel())


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stocks and sectors with prices, and the date range covered."""
    return market_reports.market_kpis(Dataset(spark, data_dir).star())


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's unrounded return from its first close to its last."""
    returns_df = market_reports.total_returns(Dataset(spark, data_dir).star())
    return returns_df.select(
        "ticker",
        "sector_name",
        *cast_to_double("first_close", "last_close"),
        "total_return_pct"
    )


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by total return."""
    return market_reports.stock_summary(
        market_reports.total_returns(Dataset(spark, data_dir).star())
    )


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by the average total return of their stocks."""
    return market_reports.sector_returns(
        market_reports.total_returns(Dataset(spark, data_dir).star())
    )


def stock_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored stock with a display label."""
    return stock_reports.stock_directory(Dataset(spark, data_dir).table("dim_stock"))


def stock_ma_series(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Return one stock's close and moving averages by date."""
    return stock_reports.stock_ma_series(Dataset(spark, data_dir).panel(ticker)).drop(
        "ticker"
    )


def stock_return_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return daily returns by date, optionally filtered to one ticker."""
    return stock_reports.stock_return_series(Dataset(spark, data_dir).panel(ticker))


def stock_volatility_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return rolling volatility by date, optionally filtered to one ticker."""
    return stock_reports.stock_volatility_series(Dataset(spark, data_dir).panel(ticker))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's daily returns into 60 equal-width bins."""
    return stock_reports.return_histogram(Dataset(spark, data_dir).panel())


def earliest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's first ten rows of moving averages and returns."""
    return stock_reports.earliest_rows(Dataset(spark, data_dir).star())


def latest_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's ten most recent volatility values."""
    return stock_reports.latest_volatility(Dataset(spark, data_dir).star())


def sector_avg_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded average close per sector and date."""
    return sector_reports.sector_avg_close(Dataset(spark, data_dir).panel())


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's price-weighted index, rebased to 100."""
    return sector_reports.sector_index(Dataset(spark, data_dir).panel()).drop(
        "avg_close"
    )


def sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by average annualised volatility."""
    return sector_reports.sector_volatility(Dataset(spark, data_dir).panel())


def latest_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent rows of sector performance."""
    return sector_reports.latest_sector_performance(Dataset(spark, data_dir).panel())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flagged rows of the volume anomaly view."""
    return volume_reports.volume_spikes(Dataset(spark, data_dir).panel())


def latest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent volume spikes."""
    return volume_reports.latest_spikes(Dataset(spark, data_dir).panel())


def anomaly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume anomaly KPIs for spike days and for all days."""
    return volume_reports.anomaly_kpis(_volume_profile(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spike days and total days per stock."""
    return volume_reports.anomaly_counts(_volume_profile(spark, data_dir))


def anomaly_detail(
    spark: SparkSession, data_dir: str, ticker: str | None = DEFAULT_TICKER
) -> DataFrame:
    """Return one stock's volume metrics for spike days and for all days."""
    return volume_reports.anomaly_detail(_volume_profile(spark, data_dir, ticker))


def anomaly_timeline(
    spark: SparkSession, data_dir: str, spikes_only: bool = False
) -> DataFrame:
    """Return daily volume metrics, most recent first, optionally filtered to spike days."""
    return volume_reports.anomaly_timeline(
        _volume_profile(spark, data_dir), spikes_only
    )


def anomaly_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers with at least one volume spike."""
    return volume_reports.anomaly_tickers(_volume_profile(spark, data_dir))


def _volume_profile(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    return series.with_volume_profile(Dataset(spark, data_dir).panel(ticker))
