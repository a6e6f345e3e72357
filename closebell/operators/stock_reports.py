"""Per-stock reports. Use ``Star.only`` to filter to a single ticker."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import rounded_percent_change
from closebell.functions.labels import stock_label
from closebell.operators import indicators, series
from closebell.operators.indicators import cast_to_double
from closebell.operators.star import Star, attach_stocks

HISTOGRAM_BINS = 60


def stock_directory(dim_stock: DataFrame) -> DataFrame:
    """List every stored stock with a display label, including stocks without prices."""
    label = stock_label(F.col("ticker"), F.col("company")).alias("label")
    return dim_stock.select("ticker", "company", label).orderBy("ticker")


def stock_indicators(panel: DataFrame) -> DataFrame:
    """Return the close, moving averages, daily return and volatility for each bar."""
    bars = series.with_volatility(
        series.with_moving_averages(series.with_returns(panel))
    )
    return bars.select(
        "ticker",
        "date",
        *cast_to_double("close"),
        "ma_20",
        "ma_50",
        "daily_return_pct",
        "volatility_30d",
    )


def stock_ma_series(panel: DataFrame) -> DataFrame:
    """Return closes and moving averages, sorted by ticker and date."""
    return _build_plot_series(
        panel, indicators.moving_averages, "close", "ma_20", "ma_50"
    )


def stock_return_series(panel: DataFrame) -> DataFrame:
    """Return daily returns, sorted by ticker and date, including the leading null."""
    return _build_plot_series(panel, indicators.daily_returns, "daily_return_pct")


def stock_volatility_series(panel: DataFrame) -> DataFrame:
    """Return rolling volatility, sorted by ticker and date, including the leading nulls."""
    return _build_plot_series(panel, indicators.rolling_volatility, "volatility_30d")


def return_histogram(panel: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each stock's daily returns in equal-width bins between its minimum and maximum return.

    Empty bins are omitted, and a stock whose returns are all equal has only bin 1.
    """
    # Use whole ticks of 0.0001 percentage points so that a return on a bin edge falls in the correct bin.
    ticks_per_percent = 10_000
    ticks = F.col("ticks")
    min_ticks = F.col("least")
    span = F.col("span")
    returns = series.with_returns(panel).withColumn(
        "ticks", F.rint(F.col("daily_return_pct") * ticks_per_percent)
    )
    stock_window = series.full_history_window(panel)
    with_bounds = returns.withColumns(
        {
            "least": F.min(ticks).over(stock_window),
            "greatest": F.max(ticks).over(stock_window),
        }
    )
    with_bounds = with_bounds.filter(ticks.isNotNull()).withColumn(
        "span", F.col("greatest") - min_ticks
    )
    bin_index = F.when(span == 0, 1).otherwise(
        F.least(F.floor(bins * (ticks - min_ticks) / span) + 1, F.lit(bins))
    )
    counts = with_bounds.groupBy(
        *series.stock_key(panel), min_ticks, span, bin_index.cast("int").alias("bin")
    ).count()
    return counts.select(
        "ticker",
        "bin",
        ((min_ticks + (F.col("bin") - 1) * span / bins) / ticks_per_percent).alias(
            "bin_low"
        ),
        ((min_ticks + F.col("bin") * span / bins) / ticks_per_percent).alias(
            "bin_high"
        ),
        F.col("count").alias("day_count"),
    )


def earliest_rows(star: Star, count: int = 10) -> DataFrame:
    """Return each stock's first bars with moving averages and returns, showing the indicators' warm-up period."""
    first_bars = series.earliest_bars(star.fact_prices, count)
    bars = attach_stocks(
        series.with_moving_averages(series.with_returns(first_bars)), star
    )
    prev_close = F.col("prev_close").cast("double").alias("prev_close_price")
    return bars.select(
        "ticker",
        "date",
        *cast_to_double("close"),
        "ma_20",
        "ma_50",
        prev_close,
        "daily_return_pct",
    )


def latest_volatility(star: Star, count: int = 10) -> DataFrame:
    """Return each stock's latest volatility values, computed from only the bars their window frames need."""
    lookback_bars = series.latest_bars(
        star.fact_prices, count + series.VOLATILITY_WINDOW_SIZE
    )
    volatility = series.latest_bars(
        series.with_volatility(series.with_returns(lookback_bars)), count
    )
    return attach_stocks(volatility, star).select(
        *indicators.bar_label_columns(), "volatility_30d"
    )


def monthly_bars(star: Star) -> DataFrame:
    """Aggregate daily bars by calendar month, with the return since the most recent prior month that has bars."""
    monthly = star.fact_prices.groupBy(
        "stock_id", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").alias("trading_days"),
    )
    monthly = monthly.withColumn(
        "previous",
        F.lag("close").over(Window.partitionBy("stock_id").orderBy("month_start")),
    )
    monthly_return = rounded_percent_change(F.col("close"), F.col("previous"), 4).alias(
        "monthly_return_pct"
    )
    prices = cast_to_double("open", "high", "low", "close")
    return attach_stocks(monthly, star).select(
        "ticker", "month_start", *prices, "volume", "trading_days", monthly_return
    )


def _build_plot_series(
    panel: DataFrame, view: Callable[[DataFrame], DataFrame], *measures: str
) -> DataFrame:
    # Range-partition by ticker so that the windows and the final sort share one shuffle.
    by_ticker = panel.drop("stock_id").repartitionByRange("ticker")
    return view(by_ticker).select("ticker", "date", *measures).orderBy("ticker", "date")
