"""Infer a stock's sector from its returns.

Each stock is assigned to the sector whose market-adjusted returns are most similar to its own.
It is compared with leave-one-out daily sector totals, which avoids pairwise stock comparisons
and keeps its stored sector from leaking into the prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.models.features import clamp
from closebell.operators import series
from closebell.scratch import materialize

_RETURN_CAP_PCT = 10.0
_SCALED_RETURN_CAP = 3.0


def infer_sectors(panel: DataFrame, min_returns: int = 60) -> DataFrame:
    """Return the stored sector and ``predicted_sector`` of each stock with at least ``min_returns`` returns.

    ``panel`` should include stocks without a sector, since they benefit most from a prediction.
    """
    scaled_returns = materialize(_scale_returns(panel, min_returns), "scaled-moves")
    stocks = scaled_returns.groupBy("stock_id", "ticker", "sector_name").agg(
        F.count("*").alias("return_count")
    )
    predicted = F.coalesce("best_match", _fallback_sector(stocks)).alias(
        "predicted_sector"
    )
    matched = stocks.join(_find_best_matches(scaled_returns), "stock_id", "left")
    return matched.select("ticker", "return_count", "sector_name", predicted)


def _scale_returns(panel: DataFrame, min_returns: int) -> DataFrame:
    """Scale returns to thousandths of the stock's mean absolute return, capped so that no stock or day dominates.

    Integer sums are exact, so subtracting a stock from a total leaves no floating-point residue.
    """
    stock_window = series.full_history_window(panel)
    mean_abs_return = F.avg(clamp(F.abs("return_pct"), 0.0, _RETURN_CAP_PCT)).over(
        stock_window
    )
    returns = series.with_returns(panel).withColumns(
        {
            "typical": mean_abs_return,
            "returns": F.count("return_pct").over(stock_window),
        }
    )
    scaled = clamp(
        F.try_divide("return_pct", "typical"), -_SCALED_RETURN_CAP, _SCALED_RETURN_CAP
    )
    quantized = F.rint(F.coalesce(scaled, F.lit(0.0)) * 1000).cast("int").alias("move")
    eligible = returns.filter(
        F.col("return_pct").isNotNull() & (F.col("returns") >= min_returns)
    )
    return eligible.select("stock_id", "ticker", "sector_name", "date", quantized)


def _find_best_matches(scaled_returns: DataFrame) -> DataFrame:
    sector_totals = scaled_returns.groupBy(
        "date", F.col("sector_name").alias("candidate")
    ).agg(F.sum("move").alias("total"), F.count("*").alias("members"))
    date_window = Window.partitionBy("date")
    sector_totals = sector_totals.withColumn(
        "market", F.sum("total").over(date_window) / F.sum("members").over(date_window)
    )
    joined = scaled_returns.join(
        materialize(sector_totals.dropna(subset="candidate"), "sector-moves"), "date"
    )

    is_member = F.col("sector_name").eqNullSafe(F.col("candidate")).cast("int")
    stock_excess = F.col("move") - F.col("market")
    peer_excess = (
        F.col("total")
        - is_member * F.col("move")
        - (F.col("members") - is_member) * F.col("market")
    )
    similarity = F.round(
        F.try_divide(
            F.sum(stock_excess * peer_excess), F.sqrt(F.sum(peer_excess * peer_excess))
        ),
        6,
    )
    scores = (
        joined.groupBy("stock_id", "candidate")
        .agg(similarity.alias("likeness"))
        .dropna()
    )
    return scores.groupBy("stock_id").agg(
        F.max(F.struct("likeness", "candidate"))["candidate"].alias("best_match")
    )


def _fallback_sector(stocks: DataFrame) -> Column:
    """Return the most common sector among the other stocks, for a stock that shares no day with any labelled stock."""
    sector_counts = stocks.dropna(subset="sector_name").groupBy("sector_name").count()
    top_sectors = sector_counts.orderBy(F.desc("count"), F.desc("sector_name")).take(2)
    candidates = [
        F.struct(
            (count - F.col("sector_name").eqNullSafe(name).cast("int")).alias("others"),
            F.lit(name).alias("name"),
        )
        for name, count in top_sectors
    ]
    if not candidates:
        return F.lit(None)
    largest = F.array_max(F.array(*candidates))
    return F.when(largest["others"] > 0, largest["name"])
