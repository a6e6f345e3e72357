"""The configured symbol universe: watchlist tickers with their sectors and company names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.joins import join_lookup
from closebell.schemas import COMPANY_NAMES_SCHEMA, WATCHLIST_SCHEMA


def attach_company(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's ``company``, defaulting to the ticker itself."""
    joined = stocks.join(companies.select("ticker", "company"), "ticker", "left")
    return joined.withColumn("company", F.coalesce("company", "ticker"))


def symbol_universe(watchlist: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``ticker``, ``sector`` and ``company`` for each symbol in the watchlist."""
    return attach_company(watchlist.select("ticker", "sector"), companies)


def universe_from_mappings(
    spark: SparkSession, sectors: Mapping[str, str], companies: Mapping[str, str]
) -> DataFrame:
    """Build the ``symbol_universe`` for a small watchlist from two in-memory mappings keyed by ticker."""
    return symbol_universe(
        spark.createDataFrame(list(sectors.items()), WATCHLIST_SCHEMA),
        spark.createDataFrame(list(companies.items()), COMPANY_NAMES_SCHEMA),
    )


def tag_bars(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add each bar's ``sector``, which is null for symbols outside the watchlist."""
    return join_lookup(bars, symbols.select("ticker", "sector"), "ticker", "left")
