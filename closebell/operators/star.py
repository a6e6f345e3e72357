"""The star schema and the denormalized price panel that all views and reports are built on.

The stock dimension grows with the market, so it is broadcast only while it is small. Otherwise the
facts are joined to it on ``stock_id``, and the per-stock windows reuse that shuffle.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.joins import fits_broadcast
from closebell.schemas import OHLCV_COLUMNS


@dataclass(frozen=True)
class Star:
    """The star schema's tables. Tickers are unique, and each stock has at most one fact row per day."""

    dim_sector: DataFrame
    dim_stock: DataFrame
    fact_prices: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by name."""
        return dict(vars(self))

    def only(self, ticker: str | None) -> "Star":
        """Filter the star schema to one ticker, or return it unfiltered for ``None``.

        The stock ID is collected first so that the filter can be pushed down to the fact table scan.
        """
        if ticker is None:
            return self
        stock = self.dim_stock.filter(F.col("ticker") == ticker)
        stock_ids = [row.stock_id for row in stock.select("stock_id").collect()]
        return replace(
            self,
            dim_stock=stock,
            fact_prices=self.fact_prices.filter(F.col("stock_id").isin(stock_ids)),
        )


def attach_stocks(
    df: DataFrame, star: Star, keep_unassigned: bool = False
) -> DataFrame:
    """Add the ticker, company and sector by joining on ``stock_id``.

    Rows for unknown stocks are dropped. Rows for stocks without a known sector are also dropped unless
    ``keep_unassigned`` is set.
    """
    return _join_dimensions(
        df,
        "stock_id",
        star.dim_stock,
        star.dim_sector,
        "left" if keep_unassigned else "inner",
    )


def price_panel(star: Star, keep_unassigned: bool = False) -> DataFrame:
    """Return one row per bar, with the dimension attributes added by ``attach_stocks``."""
    bars = attach_stocks(star.fact_prices, star, keep_unassigned)
    return bars.select(
        "stock_id", "date", "ticker", "company", "sector_name", *OHLCV_COLUMNS
    )


def prices_by_natural_key(star: Star) -> DataFrame:
    """Return the facts of all known stocks by natural key, which unlike surrogate keys is the same for any load."""
    return price_panel(star, keep_unassigned=True).select(
        "ticker", "date", "company", "sector_name", *OHLCV_COLUMNS
    )


def attach_sector(
    df: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame
) -> DataFrame:
    """Add the stored ``sector_name`` by joining on ``ticker``, dropping unmatched rows.

    If the stock dimension is too large to broadcast, adaptive query execution handles skewed tickers.
    """
    ticker_sectors = dim_stock.select("ticker", "sector_id")
    return _join_dimensions(df, "ticker", ticker_sectors, dim_sector, "inner").drop(
        "sector_id"
    )


def table_counts(star: Star) -> DataFrame:
    """Return the row count of each table."""
    counts = (
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in star.tables().items()
    )
    return reduce(DataFrame.unionByName, counts)


def _join_dimensions(
    df: DataFrame, join_key: str, dim_stock: DataFrame, dim_sector: DataFrame, how: str
) -> DataFrame:
    if fits_broadcast(dim_stock, dim_sector):
        return df.join(F.broadcast(dim_stock), join_key).join(
            F.broadcast(dim_sector), "sector_id", how
        )
    # Join the dimensions to each other first so that the input is never shuffled by sector.
    return df.join(dim_stock.join(dim_sector, "sector_id", how), join_key)
