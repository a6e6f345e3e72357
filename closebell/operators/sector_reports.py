"""Sector comparison reports.

One sector may hold a large share of the market, so bars are never partitioned by sector alone. To avoid
skew, they are aggregated to one row per sector and date before any sector-level window or self-join.
"""

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.arithmetic import correlation
from closebell.operators import indicators, series
from closebell.scratch import materialize

INDEX_BASE = 100
# Returns within _TIE_TOLERANCE count as a tie; a series with variance below _MIN_VARIANCE counts as constant.
_TIE_TOLERANCE = 1e-9
_MIN_VARIANCE = 1e-12


def sector_avg_close(panel: DataFrame) -> DataFrame:
    """Return the unrounded mean close per sector and date, over the stocks that traded."""
    return panel.groupBy("sector_name", "date").agg(
        (F.sum("close").cast("double") / F.count("*")).alias("avg_close")
    )


def sector_index(panel: DataFrame, base: float = INDEX_BASE) -> DataFrame:
    """Return each sector's mean close, rebased to the sector's first date.

    The index is price-weighted, so it jumps when a constituent is missing; ``chained_sector_index`` does not.
    """
    rebased = (
        F.try_divide("avg_close", F.first("avg_close").over(_sector_window())) * base
    )
    return (
        sector_avg_close(panel)
        .withColumn("sector_index", rebased)
        .orderBy("sector_name", "date")
    )


def chained_sector_index(panel: DataFrame, base: float = INDEX_BASE) -> DataFrame:
    """Compute an equal-weighted index by compounding each sector's mean daily return."""
    growth_factor = F.coalesce(1 + F.col("sector_return_pct") / 100, F.lit(1.0))
    index = (base * F.product(growth_factor).over(_sector_window())).alias(
        "chained_index"
    )
    return indicators.aggregate_sector_daily(panel).select(
        "sector_name", "date", "sector_return_pct", index
    )


def sector_volatility(
    panel: DataFrame, periods: int = series.TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return the annualised mean rolling volatility over all of each sector's bars, highest first."""
    annualised = F.round(F.avg("volatility_30d") * math.sqrt(periods), 4).alias(
        "avg_annualised_volatility"
    )
    sectors = (
        indicators.rolling_volatility(panel).groupBy("sector_name").agg(annualised)
    )
    return sectors.dropna().orderBy(F.desc("avg_annualised_volatility"), "sector_name")


def latest_sector_performance(panel: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest ``limit`` rows (not days) of the sector performance view."""
    # The rows span at most ``limit`` days, and computing returns needs one earlier bar.
    recent_bars = series.latest_bars(panel, limit + 1)
    return (
        indicators.sector_performance(recent_bars)
        .orderBy(F.desc("date"), "sector_name")
        .limit(limit)
    )


def sector_head_to_head(panel: DataFrame) -> DataFrame:
    """For each sector pair, count the common days on which each outperformed and correlate their returns."""
    returns = (
        indicators.aggregate_sector_daily(panel)
        .select("date", "sector_name", "sector_return_pct")
        .dropna()
    )
    pairs = returns.toDF("date", "sector_a", "a").join(
        returns.toDF("date", "sector_b", "b"), "date"
    )
    return_a, return_b = F.col("a"), F.col("b")
    both_have_variance = (F.var_samp(return_a) >= _MIN_VARIANCE) & (
        F.var_samp(return_b) >= _MIN_VARIANCE
    )
    return (
        pairs.filter(F.col("sector_a") < F.col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(
            F.count("*").alias("common_days"),
            F.count_if(return_a - return_b > _TIE_TOLERANCE).alias("a_wins"),
            F.count_if(return_b - return_a > _TIE_TOLERANCE).alias("b_wins"),
            F.when(both_have_variance, correlation(return_a, return_b)).alias(
                "correlation"
            ),
        )
    )


def sector_beta(panel: DataFrame) -> DataFrame:
    """Regress each stock's returns on the mean return of the other stocks in its sector.

    The leave-one-out mean subtracts the stock's return from the sector's daily total, avoiding a pairwise self-join.
    """
    stock_return = F.col("return_pct")
    returns = series.with_returns(panel)
    totals = returns.groupBy("sector_name", "date").agg(
        F.sum(stock_return).alias("total"), F.count(stock_return).alias("members")
    )
    peer_mean = F.try_divide(F.col("total") - stock_return, F.col("members") - 1)
    joined = returns.join(
        materialize(totals, "sector-totals"), ["sector_name", "date"]
    ).withColumn("peers", peer_mean)
    peers_have_variance = F.var_samp("peers") >= _MIN_VARIANCE
    regressions = joined.groupBy(*series.stock_key(panel), "sector_name").agg(
        F.count("peers").alias("paired_days"),
        F.when(peers_have_variance, F.regr_slope(stock_return, "peers")).alias("beta"),
        F.when(peers_have_variance, F.regr_intercept(stock_return, "peers")).alias(
            "alpha_pct"
        ),
    )
    return regressions.drop("stock_id")


def _sector_window() -> WindowSpec:
    return Window.partitionBy("sector_name").orderBy("date")
