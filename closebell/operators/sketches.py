"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.parsing import blank_to_null
from closebell.operators import series

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_return_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate quantiles of each sector's daily returns, with the exact number of returns."""
    fractions = [percentile / 100 for percentile in percentiles]
    sectors = (
        series.with_returns(panel)
        .groupBy("sector_name")
        .agg(
            F.count("return_pct").alias("return_count"),
            F.percentile_approx("return_pct", fractions, _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "quantiles"))
    estimates = sectors.select(
        "sector_name", "return_count", quantiles.alias("percent_point", "return_pct")
    )
    return estimates.select(
        "sector_name", "percent_point", "return_count", "return_pct"
    )


def approx_staging_profile(batches: DataFrame) -> DataFrame:
    """Return each batch's row count, approximate distinct tickers and bars, and cumulative distinct bars."""
    ticker = blank_to_null(F.col("ticker"))
    bar_date = blank_to_null(F.substring("date", 1, 10))
    bar_hash = F.when(
        ticker.isNotNull() & bar_date.isNotNull(), F.xxhash64(ticker, bar_date)
    )
    sketches = batches.groupBy("batch_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(ticker, _HLL_PRECISION).alias("tickers"),
        F.hll_sketch_agg(bar_hash, _HLL_PRECISION).alias("bars"),
    )

    def estimate_cardinality(sketch: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))

    # There is only one sketch per calendar day, so an unpartitioned window is safe for the running union.
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("batch_date"))
    return sketches.select(
        "batch_date",
        "row_count",
        estimate_cardinality(F.col("tickers")).alias("approx_tickers"),
        estimate_cardinality(F.col("bars")).alias("approx_bars"),
        estimate_cardinality(cumulative_sketch).alias("approx_bars_so_far"),
    )


def approx_heavy_tickers(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the heavy hitters: tickers that account for at least ``min_share`` of the staged rows with a ticker.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts the candidates exactly and puts all other tickers in one group, so the full set is never shuffled.
    """
    tickers = staged.select("ticker").filter(F.col("ticker") != "")
    candidates = tickers.freqItems(["ticker"], min_share / 2).first()[0]
    candidate_ticker = F.when(F.col("ticker").isin(candidates), F.col("ticker")).alias(
        "ticker"
    )
    counts = tickers.groupBy(candidate_ticker).agg(F.count("*").alias("approx_rows"))
    totals = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("approx_rows").alias("total_rows"),
    )
    candidate_counts = totals.select(F.inline("counts"), "total_rows").dropna(
        subset="ticker"
    )
    return candidate_counts.filter(
        F.col("approx_rows") / F.col("total_rows") >= min_share
    )
