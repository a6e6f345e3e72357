"""Market-wide reports.

Reports that take a star schema rather than a panel aggregate the fact table before joining the dimensions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import percent_change, rounded_percent_change
from closebell.operators import series
from closebell.operators.indicators import cast_to_double
from closebell.operators.joins import join_lookup
from closebell.operators.star import Star, attach_stocks


def price_history(panel: DataFrame) -> DataFrame:
    """Return all closes and volumes with their stock attributes, ordered by ticker and date."""
    prices = panel.select(
        "date", *cast_to_double("close"), "volume", "ticker", "company", "sector_name"
    )
    return prices.orderBy("ticker", "date")


def market_kpis(star: Star) -> DataFrame:
    """Return one row with the number of stocks and sectors that have prices, and the overall date range."""
    date_ranges = star.fact_prices.groupBy("stock_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    return attach_stocks(date_ranges, star).agg(
        F.count("*").alias("stock_count"),
        F.count_distinct("sector_name").alias("sector_count"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def total_returns(star: Star) -> DataFrame:
    """Return each stock's first and last close and the unrounded percent change between them."""
    closes = star.fact_prices.groupBy("stock_id").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
    )
    total_return = percent_change(F.col("last_close"), F.col("first_close")).alias(
        "total_return_pct"
    )
    return attach_stocks(closes, star).select(
        "ticker", "sector_name", "first_close", "last_close", total_return
    )


def sector_returns(returns: DataFrame) -> DataFrame:
    """Return the equal-weighted mean of ``total_returns`` per sector, highest first."""
    avg_returns = returns.groupBy("sector_name").agg(
        F.avg("total_return_pct").alias("avg_return_pct")
    )
    return avg_returns.orderBy(F.desc_nulls_last("avg_return_pct"), "sector_name")


def stock_summary(returns: DataFrame) -> DataFrame:
    """Round ``total_returns`` to two decimal places and sort highest first. Extra columns are preserved."""
    total_return = rounded_percent_change(F.col("last_close"), F.col("first_close"), 2)
    first_close, last_close = cast_to_double("first_close", "last_close")
    summary = returns.withColumns(
        {
            "first_close": first_close,
            "last_close": last_close,
            "total_return_pct": total_return,
        }
    )
    return summary.orderBy(F.desc_nulls_last("total_return_pct"), "ticker")


def stocks_against_sectors(returns: DataFrame) -> DataFrame:
    """Return ``stock_summary`` with the mean return of each stock's sector, rounded to one decimal place."""
    sectors = sector_returns(returns).select(
        "sector_name", F.round("avg_return_pct", 1).alias("sector_return_pct")
    )
    return stock_summary(
        join_lookup(returns, sectors, "sector_name").select(
            *returns.columns, "sector_return_pct"
        )
    )


def market_breadth(panel: DataFrame) -> DataFrame:
    """Count advancers, decliners, closes above the 50-day moving average and volume spikes per date and sector.

    Each date also has a market-wide rollup row with a null sector.
    """
    close = F.col("close")
    bars = series.with_volume_profile(
        series.with_moving_averages(series.with_returns(panel), [50])
    )
    conditions = {
        "stock_count": F.lit(True),
        "advancers": close > F.col("prev_close"),
        "decliners": close < F.col("prev_close"),
        "above_ma_50": close * series.frame_size(50) > F.col("close_sum_50"),
        "spike_count": F.col("is_volume_spike"),
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    sector_counts = bars.groupBy("date", "sector_name").agg(*counts)
    grouped = sector_counts.groupingSets(
        [["date", "sector_name"], ["date"]], "date", "sector_name"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in conditions))


def daily_top_movers(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, breaking ties by ascending ticker.

    Each task keeps only its local top N before the shuffle, so no task receives all rows for a date.
    """
    daily_return = F.col("daily_return_pct")
    movers = series.with_returns(panel).select(
        "date",
        F.when(daily_return > 0, "gainer")
        .when(daily_return < 0, "loser")
        .alias("side"),
        "ticker",
        "sector_name",
        daily_return,
    )
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "ticker"
    )
    top_movers = movers.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_movers.filter(daily_return != 0).select(
        "date", "side", "place", "ticker", "sector_name", daily_return
    )
