"""Stock split detection and adjustment.

Stored history is never readjusted, so a split after the initial load looks like a price crash.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import to_cents, finite_or_null
from closebell.operators.dimensions import resolve_stock_ids
from closebell.operators.indicators import cast_to_double
from closebell.schemas import PRICE_COLUMNS


def announced_splits(provider_bars: DataFrame) -> DataFrame:
    """Return ``ticker``, ``date`` and ``split_ratio`` for each split reported by the provider."""
    ratio = finite_or_null(F.col("stock_splits"))
    splits = provider_bars.filter(
        (ratio > 0) & (ratio != 1) & F.col("date").isNotNull()
    )
    return splits.groupBy("ticker", F.col("date").cast("date").alias("date")).agg(
        F.max(ratio).alias("split_ratio")
    )


def false_split_jumps(
    splits: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Return the stored closes before and after each of ``announced_splits``, flagging jumps that match its ratio."""
    # On a log scale, a jump is closer to the split ratio than to 1 when its square is beyond the ratio.
    ratio = F.col("split_ratio")
    excess = (
        to_cents(F.col("close_before")) ** 2
        - ratio * to_cents(F.col("close_after")) ** 2
    )
    is_false_jump = (
        F.when(ratio > 1, excess > 0).otherwise(excess < 0).alias("is_false_jump")
    )
    return _with_adjacent_bars(splits, dim_stock, fact_prices).select(
        "ticker",
        "split_date",
        ratio,
        *cast_to_double("close_before", "close_after"),
        is_false_jump
    )


def unadjusted_splits(
    splits: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Return ``stock_id``, ``split_date`` and ``split_ratio`` for the ``announced_splits`` not yet adjusted for.

    Splits between the same two bars share one price jump, so they are evaluated together. The earlier bar may
    already be adjusted for the first few, so this selects the trailing splits whose combined ratio best fits the jump.
    """
    gap_window = Window.partitionBy("stock_id", "date_before")
    log_jump = F.log(to_cents(F.col("close_before")) / to_cents(F.col("close_after")))
    residual = F.abs(
        log_jump
        - F.sum(F.log("split_ratio")).over(gap_window.orderBy(F.desc("split_date")))
    )
    # Round away floating-point error so that an exact tie leaves the prices unchanged.
    scored = _with_adjacent_bars(splits, dim_stock, fact_prices).withColumn(
        "gain", F.round(F.abs(log_jump) - residual, 12)
    )
    with_best_fit = scored.withColumn(
        "best", F.max(F.struct("gain", "split_date")).over(gap_window)
    )
    unadjusted = with_best_fit.filter(
        (F.col("best.gain") > 0) & (F.col("split_date") >= F.col("best.split_date"))
    )
    return unadjusted.select("stock_id", "split_date", "split_ratio")


def split_adjusted_prices(
    unadjusted: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Return the stored bars of known stocks, back-adjusted for the ``unadjusted_splits``.

    Each price is divided by ``split_factor``, the product of the ratios of the stock's later unadjusted
    splits. Volume is left unchanged, matching the provider's own adjustment.
    """
    latest_first = Window.partitionBy("stock_id").orderBy(F.desc("split_date"))
    factor_ranges = unadjusted.select(
        F.col("stock_id").alias("split_stock"),
        F.lead("split_date").over(latest_first).alias("since"),
        F.col("split_date").alias("until"),
        F.product("split_ratio").over(latest_first).alias("split_factor"),
    )
    day = F.col("date")
    in_range = (
        (F.col("stock_id") == F.col("split_stock"))
        & (day >= F.coalesce("since", day))
        & (day < F.col("until"))
    )
    bars = (
        fact_prices.join(factor_ranges, in_range, "left")
        .join(dim_stock, "stock_id")
        .fillna({"split_factor": 1.0})
    )
    adjusted_prices = (
        (F.col(name).cast("double") / F.col("split_factor")).alias(name)
        for name in PRICE_COLUMNS
    )
    return bars.select("ticker", "date", *adjusted_prices, "volume", "split_factor")


def _with_adjacent_bars(
    splits: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Union the splits with the bars and use a window in each direction to find each split's adjacent closes."""
    split_events = resolve_stock_ids(splits, dim_stock)
    closes = fact_prices.filter(F.col("close") > 0).join(
        split_events, "stock_id", "left_semi"
    )
    timeline = split_events.unionByName(
        closes.select("stock_id", "date", "close"), allowMissingColumns=True
    )
    # A split row has a null close, so it sorts before the bar with the same date.
    stock_window = Window.partitionBy("stock_id")
    last_close = F.last("close", ignorenulls=True)
    earliest_first = stock_window.orderBy("date", F.asc_nulls_first("close"))
    adjacent_columns = {
        "date_before": F.max(F.when(F.col("close").isNotNull(), F.col("date"))).over(
            earliest_first
        ),
        "close_before": last_close.over(earliest_first),
        "close_after": last_close.over(
            stock_window.orderBy(F.desc("date"), F.desc_nulls_last("close"))
        ),
    }
    splits_with_closes = timeline.withColumns(adjacent_columns).dropna(
        subset=["split_ratio", *adjacent_columns]
    )
    return splits_with_closes.withColumnRenamed("date", "split_date")
