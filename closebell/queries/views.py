"""Queries for the price panel, the five analytical views and their SQL interface."""

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import indicators
from closebell.plans import views
from closebell.queries import DEFAULT_TICKER
from closebell.sources.dataset import Dataset

RETURNS_WITH_VOLATILITY_SQL = """
    SELECT date, daily_return_pct, volatility_30d
    FROM vw_daily_returns JOIN vw_volatility USING (ticker, date)
    WHERE ticker = :ticker
    ORDER BY date
"""


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with its ticker, company and sector."""
    return Dataset(spark, data_dir).panel().drop("stock_id")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day and 50-day moving averages of the close for each bar."""
    return indicators.moving_averages(Dataset(spark, data_dir).panel())


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percent change from the previous close."""
    return indicators.daily_returns(Dataset(spark, data_dir).panel())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-day standard deviation of daily returns for each bar."""
    return indicators.rolling_volatility(Dataset(spark, data_dir).panel())


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average return and close per sector and trading day."""
    return indicators.sector_performance(Dataset(spark, data_dir).panel())


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with its 20-day average and flag spikes."""
    return indicators.volume_anomaly(Dataset(spark, data_dir).panel())


def avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day average volume for each bar."""
    return volume_anomaly(spark, data_dir).select(
        "ticker", "date", "actual_volume", "avg_volume_20d"
    )


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each bar's volume to its 20-day average."""
    return volume_anomaly(spark, data_dir).select(
        "ticker", "date", "actual_volume", "volume_ratio"
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables and views by name, and return a sanity-check metric for each view."""
    views.register_views(Dataset(spark, data_dir).star())
    return views.check_views(spark)


def run_query(
    spark: SparkSession, data_dir: str, ticker: str = DEFAULT_TICKER
) -> DataFrame:
    """Query the SQL views for one stock's returns and volatility, passing the ticker as a bound parameter."""
    views.register_views(Dataset(spark, data_dir).star())
    return views.run_query(
        spark, RETURNS_WITH_VOLATILITY_SQL, {"ticker": ticker}, ticker
    )
