"""Derive new sector and stock dimension rows from staged data. Existing rows are never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.parsing import blank_to_null
from closebell.operators.numbering import max_across_tables, with_surrogate_ids
from closebell.operators.star import Star
from closebell.operators.symbols import attach_company
from closebell.schemas import DIM_SECTOR_SCHEMA, DIM_STOCK_SCHEMA


def summarize_symbol_arrivals(
    staged: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate staged rows, including invalid ones, to the first occurrence of each ticker and sector.

    ``order_by`` lists the columns that define arrival order, such as file and line number. The result
    keeps the first line per file, which a hash aggregation can compute without sorting.
    """
    symbols = staged.select(
        *(blank_to_null(F.col(name)).alias(name) for name in ("ticker", "sector")),
        *order_by
    )
    if not order_by:
        return symbols.distinct()
    *source_cols, line_col = order_by
    return symbols.groupBy("ticker", "sector", *source_cols).agg(
        F.min(line_col).alias(line_col)
    )


def distinct_symbols(staged: DataFrame) -> DataFrame:
    """Return the distinct ticker and sector pairs, dropping null tickers but keeping null sectors."""
    return summarize_symbol_arrivals(staged).dropna(subset="ticker")


def new_sectors(
    arrivals: DataFrame, dim_sector: DataFrame, dim_stock: DataFrame
) -> DataFrame:
    """Build dimension rows for the sectors from ``summarize_symbol_arrivals`` that are not in ``dim_sector``.

    New ids exceed every ``sector_id`` that a stock references, so orphaned stocks never join to a new sector.
    """
    sector_names = (
        arrivals.select(F.col("sector").alias("sector_name")).dropna().distinct()
    )
    missing_sectors = sector_names.join(dim_sector, "sector_name", "left_anti")
    with_ids = with_surrogate_ids(
        missing_sectors,
        "sector_id",
        max_across_tables("sector_id", dim_sector, dim_stock),
        ["sector_name"],
    )
    return with_ids.select(*DIM_SECTOR_SCHEMA.names)


def get_first_sectors(arrivals: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Return each ticker from ``summarize_symbol_arrivals`` with the sector of its first row, even if null.

    Without ``order_by``, the alphabetically first sector name is used.
    """
    first_row = F.min(F.struct(*order_by, F.col("sector").isNull(), "sector"))
    return (
        arrivals.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(first_row["sector"].alias("sector_name"))
    )


def resolve_sector_ids(stocks: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Look up each row's ``sector_id`` by ``sector_name``, leaving it null for unknown sectors."""
    return stocks.join(dim_sector, "sector_name", "left")


def new_stocks(
    stocks: DataFrame, companies: DataFrame, star: Star, max_fact_stock_id: int
) -> DataFrame:
    """Build dimension rows for the tickers from ``get_first_sectors`` that are not in the stock dimension.

    New ids exceed every ``stock_id`` that a fact references, so orphaned prices never join to a new stock.
    """
    missing_stocks = stocks.join(star.dim_stock, "ticker", "left_anti")
    enriched = resolve_sector_ids(
        attach_company(missing_stocks, companies), star.dim_sector
    )
    id_offset = F.greatest(
        max_across_tables("stock_id", star.dim_stock), F.lit(max_fact_stock_id)
    )
    return with_surrogate_ids(enriched, "stock_id", id_offset, ["ticker"]).select(
        *DIM_STOCK_SCHEMA.names
    )


def resolve_stock_ids(bars: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Look up each row's ``stock_id`` by ticker, dropping rows with unknown tickers."""
    return bars.join(dim_stock.select("ticker", "stock_id"), "ticker")


def unknown_tickers(staged: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Count rows per ticker that ``resolve_stock_ids`` would drop. Null and blank tickers are grouped into one row."""
    counts = staged.groupBy(blank_to_null(F.col("ticker")).alias("ticker")).agg(
        F.count("*").alias("skipped_rows")
    )
    return counts.join(dim_stock, "ticker", "left_anti")
