"""Clean and normalize provider bars. All transformations are row-level and require no shuffle."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.arithmetic import finite_or_null, round_half_even
from closebell.schemas import PRICE_COLUMNS, PROVIDER_BARS_SCHEMA

LOOKBACK_DAYS = 730


def normalize_column_name(name: str) -> str:
    """Convert a provider's column name to snake case, e.g. ``Adj Close`` to ``adj_close``."""
    return name.lower().replace(" ", "_")


def normalize_columns(bars: DataFrame) -> DataFrame:
    """Conform provider bars to the standard schema, filling missing columns with nulls and dropping extra ones."""
    source_columns = {
        normalize_column_name(raw_name): bars[f"`{raw_name}`"]
        for raw_name in reversed(bars.columns)
    }
    normalized_columns = [
        source_columns.get(name, F.lit(None))
        .try_cast(PROVIDER_BARS_SCHEMA[name].dataType)
        .alias(name)
        for name in ("ticker", "date", *PRICE_COLUMNS, "adj_close", "volume")
    ]
    return bars.select(*normalized_columns)


def lookback_range(as_of: date, days: int = LOOKBACK_DAYS) -> tuple[date, date]:
    """Return the inclusive start and exclusive end of the ``days`` days before ``as_of``."""
    return as_of - timedelta(days=days), as_of


def filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return the bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    # Cast the bounds to the column's type so predicate pushdown works for both dates and timestamps.
    lower_bound, upper_bound = (
        F.lit(day).cast(bars.schema["date"].dataType) for day in (start, end)
    )
    return bars.filter((F.col("date") >= lower_bound) & (F.col("date") < upper_bound))


def lookback(bars: DataFrame, as_of: date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return the bars of the ``days`` days before ``as_of``, which is excluded as its session may still be open."""
    return filter_date_range(bars, *lookback_range(as_of, days))


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Adjust OHLC prices for splits and dividends by scaling by ``adj_close / close``. Volume is unchanged."""
    factor = F.try_divide("adj_close", "close")
    return bars.withColumns(
        {name: finite_or_null(F.col(name) * factor) for name in PRICE_COLUMNS}
    ).drop("adj_close")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Truncate timestamps to dates and round prices to cents."""
    prices = {
        name: finite_or_null(round_half_even(F.col(name), 2)) for name in PRICE_COLUMNS
    }
    return bars.withColumns({"date": F.col("date").cast("date"), **prices})


def union_bars(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )
