"""Data quality checks for stored rows that the views would silently drop, average or misinterpret."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import total
from closebell.operators import series
from closebell.operators.joins import join_lookup
from closebell.operators.star import Star
from closebell.schemas import PRICE_COLUMNS
from closebell.scratch import materialize

UNIQUE_KEYS = {
    "dim_sector": (["sector_id"], ["sector_name"]),
    "dim_stock": (["stock_id"], ["ticker"]),
    "fact_prices": (["price_id"], ["stock_id", "date"]),
}


def warehouse_audit(star: Star) -> DataFrame:
    """Run referential integrity and bar validity checks, returning the row and violation counts for each."""
    bar_checks = {
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "inconsistent_range": (F.greatest("open", "close") > F.col("high"))
        | (F.least("open", "close") < F.col("low")),
        "nonpositive_volume": F.col("volume") <= 0,
    }
    bar_counts = star.fact_prices.groupBy("stock_id").agg(
        F.count("*").alias("bars"),
        *(
            F.count_if(is_invalid).alias(name)
            for name, is_invalid in bar_checks.items()
        ),
    )
    facts = _flag_missing(bar_counts, star.dim_stock, "stock_id", "no_stock")
    stocks = _flag_missing(star.dim_stock, bar_counts, "stock_id", "no_facts")
    stocks = _flag_missing(stocks, star.dim_sector, "sector_id", "no_sector")
    sectors = _flag_missing(star.dim_sector, star.dim_stock, "sector_id", "no_stocks")

    fact_checks = {
        "orphan_fact": F.col("no_stock") * F.col("bars"),
        **{name: F.col(name) for name in bar_checks},
    }
    stock_checks = {
        "stock_without_sector": F.col("no_sector"),
        "stock_without_facts": F.col("no_facts"),
    }
    results = [
        _count_violations(facts, F.col("bars"), fact_checks),
        _count_violations(stocks, F.lit(1), stock_checks),
        _count_violations(
            sectors, F.lit(1), {"sector_without_stocks": F.col("no_stocks")}
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def key_audit(star: Star) -> DataFrame:
    """Count the rows checked and the duplicates beyond the first occurrence for each of the ``UNIQUE_KEYS``.

    The load keeps these keys unique and the views rely on that, but file storage enforces no
    constraints, so a second writer or a manual fix could introduce duplicates.
    """

    def count_duplicates(name: str, key: list[str]) -> DataFrame:
        key_counts = star.tables()[name].groupBy(*key).count()
        return _count_violations(
            key_counts,
            F.col("count"),
            {f"{name}({', '.join(key)})": F.col("count") - 1},
        )

    return reduce(
        DataFrame.unionByName,
        (
            count_duplicates(name, key)
            for name, keys in UNIQUE_KEYS.items()
            for key in keys
        ),
    )


def trading_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps in each stock's history, measured in trading days (dates on which any stock traded)."""
    # The calendar has one row per date regardless of the number of stocks, so an unpartitioned window is safe.
    calendar = (
        panel.select("date")
        .distinct()
        .withColumn("day_number", F.row_number().over(Window.orderBy("date")))
    )
    stock_window = series.history(panel)
    intervals = join_lookup(panel, materialize(calendar, "calendar"), "date").select(
        "ticker",
        F.lag("date").over(stock_window).alias("prev_date"),
        F.col("date").alias("next_date"),
        (F.col("day_number") - F.lag("day_number").over(stock_window) - 1)
        .cast("long")
        .alias("missing_days"),
    )
    return intervals.filter(F.col("missing_days") > 0)


def _flag_missing(
    df: DataFrame, reference: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, set to 1 where ``key`` has no match in ``reference`` and 0 otherwise."""
    reference_keys = reference.select(key).distinct().withColumn(flag_column, F.lit(0))
    return df.join(reference_keys, key, "left").fillna({flag_column: 1})


def _count_violations(
    df: DataFrame, row_count: Column, violation_counts: Mapping[str, Column]
) -> DataFrame:
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            total(row_count).alias("checked"),
            total(count).alias("violations"),
        )
        for name, count in violation_counts.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
