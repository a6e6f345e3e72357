"""Per-stock signals: latest indicators, screening, moving average crossovers and drawdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import (
    to_cents,
    percent_change,
    round_half_away,
    rounded_percent_change,
    rounded_ratio,
)
from closebell.operators import series
from closebell.operators.indicators import cast_to_double
from closebell.operators.numbering import with_row_number


def get_latest_indicators(panel: DataFrame) -> DataFrame:
    """Return one row per stock with the indicators for its latest bar, its bar count and its total return.

    Only the last frame of each stock is needed, so it is aggregated directly instead of with a sliding window.
    """
    later_bars = F.count("*").over(
        series.full_history_window(panel)
    ) - F.row_number().over(series.history(panel))
    bars = series.with_returns(panel.withColumn("later_bars", later_bars))

    def last_n(value: Column, length: int) -> Column:
        return F.when(F.col("later_bars") < length, value)

    def mean_close(length: int) -> Column:
        closes = last_n(F.col("close"), length)
        return rounded_ratio(F.sum(closes), F.count(closes), 2).alias(f"ma_{length}")

    close = F.max(last_n(F.col("close"), 1))
    volume = F.max(last_n(series.decimal_volume(), 1))
    returns = last_n(F.col("return_pct"), series.VOLATILITY_WINDOW_SIZE)
    volumes = last_n(series.decimal_volume(), series.VOLUME_WINDOW_SIZE)
    indicators = bars.groupBy(
        *series.stock_key(panel), F.col("company").alias("company_name"), "sector_name"
    ).agg(
        F.count("*").alias("bar_count"),
        F.max("date").alias("last_date"),
        close.cast("double").alias("close"),
        *(mean_close(length) for length in series.MA_WINDOW_SIZES),
        round_half_away(F.stddev_samp(returns), 4).alias("volatility_30d"),
        series.volume_to_mean_ratio(volume, F.sum(volumes), F.count(volumes)).alias(
            "volume_ratio"
        ),
        rounded_percent_change(close, F.min_by("close", "date"), 2).alias(
            "total_return_pct"
        ),
    )
    return indicators.drop("stock_id")


def stock_screener(panel: DataFrame) -> DataFrame:
    """Return the output of ``get_latest_indicators`` with each stock ranked within its sector by total return."""
    indicators = (
        get_latest_indicators(panel)
        .drop("company_name", "bar_count")
        .withColumnRenamed("last_date", "date")
    )
    ranked = with_row_number(
        indicators,
        "sector_rank",
        "sector_name",
        [F.desc_nulls_last("total_return_pct"), "ticker"],
    )
    return ranked.withColumn("sector_rank", F.col("sector_rank").cast("int"))


def ma_crossovers(panel: DataFrame) -> DataFrame:
    """Return the bars on which the 20-day moving average crosses the 50-day moving average.

    Averages that become equal and then return to their previous order do not count as a crossover.
    """
    crossovers = _with_crossovers(panel).dropna(subset="direction")
    return crossovers.select(
        "ticker", "date", "direction", *cast_to_double("close"), "ma_20", "ma_50"
    )


def crossover_backtest(panel: DataFrame) -> DataFrame:
    """Backtest buying on upward ``ma_crossovers`` and selling on downward ones against buy-and-hold, per stock.

    Orders fill at the first positive close after the crossover, since the signal is only known once the day
    has closed. Each backtest starts in cash, and an open position is sold at the last positive close.
    Costs, interest and dividends are ignored. Stocks without a positive close are excluded.
    """
    stock_window = series.history(panel)
    full_window = series.full_history_window(panel)
    bars = _with_crossovers(panel).withColumn(
        "price", F.when(F.col("close") > 0, F.col("close"))
    )
    bars = bars.withColumns(
        {
            "fill": F.expr("lead(price) IGNORE NULLS").over(stock_window),
            "first_price": F.first("price", ignorenulls=True).over(full_window),
            "last_price": F.last("price", ignorenulls=True).over(full_window),
        }
    )
    # The first bar is never a crossover. Keep it as a placeholder so stocks with no trades stay in the output.
    is_order = F.col("direction").isNotNull() & F.col("fill").isNotNull()
    orders = bars.filter(is_order | (F.col("bar_number") == 1)).dropna(
        subset="last_price"
    )
    exit_price = F.coalesce(F.lead("fill").over(stock_window), "last_price")
    trades = orders.withColumn(
        "growth",
        F.when(
            F.col("direction") == "up", to_cents(exit_price) / to_cents(F.col("fill"))
        ),
    )
    results = trades.groupBy(*series.stock_key(panel), "sector_name").agg(
        F.count("growth").alias("trade_count"),
        F.count_if(F.col("growth") > 1).alias("winning_trades"),
        F.zeroifnull((F.product("growth") - 1) * 100).alias("strategy_return_pct"),
        percent_change(F.max("last_price"), F.max("first_price")).alias(
            "hold_return_pct"
        ),
    )
    return results.drop("stock_id")


def max_drawdown(panel: DataFrame) -> DataFrame:
    """Return each stock's maximum drawdown with its peak, trough and recovery dates.

    Non-positive closes are treated as bad data and excluded.
    """
    close = F.col("close")
    bar_date = F.col("date")
    trough = F.col("worst")
    bars = panel.filter(close > 0).withColumn(
        "peak", F.max(close).over(series.cumulative_window(panel))
    )
    drawdown = F.struct(
        percent_change(close, F.col("peak")).alias("change"), bar_date, "peak"
    )
    bars = bars.withColumn(
        "worst", F.min(drawdown).over(series.full_history_window(panel))
    )

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when((trough["change"] < 0) & condition, bar_date))

    drawdowns = bars.groupBy(*series.stock_key(panel)).agg(
        F.abs(F.min(trough["change"])).alias("max_drawdown_pct"),
        first_date_where(close == trough["peak"]).alias("peak_date"),
        first_date_where(bar_date == trough["date"]).alias("trough_date"),
        first_date_where((bar_date > trough["date"]) & (close >= trough["peak"])).alias(
            "recovery_date"
        ),
    )
    return drawdowns.drop("stock_id")


def _with_crossovers(panel: DataFrame) -> DataFrame:
    """Add the moving averages and, on crossover bars, the ``direction``. Directions alternate within a stock."""
    short_ma, long_ma = F.col("ma_20"), F.col("ma_50")
    trend = F.when(short_ma > long_ma, "up").when(short_ma < long_ma, "down")
    preceding_window = series.history(panel).rowsBetween(Window.unboundedPreceding, -1)
    prev_trend = F.last(trend, ignorenulls=True).over(preceding_window)
    return series.with_moving_averages(panel).withColumn(
        "direction", F.when(trend != prev_trend, trend)
    )
