"""Fetch monitoring: per-symbol status, data freshness and reconciliation between feeds."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.arithmetic import to_cents, total


def fetch_status(symbols: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return each symbol's status (``ok``, ``empty`` or ``failed``), bar count, date range and failure details."""
    fetch_stats = fetched.groupBy("ticker", "failure").agg(
        F.count("date").alias("bar_count"),
        F.min("date").cast("date").alias("first_date"),
        F.max("date").cast("date").alias("last_date"),
    )
    status = (
        F.when(F.col("failure").isNotNull(), "failed")
        .when(F.col("bar_count") > 0, "ok")
        .otherwise("empty")
    )
    return symbols.join(fetch_stats, "ticker", "left").select(
        "ticker",
        "sector",
        status.alias("status"),
        F.zeroifnull("bar_count").alias("bar_count"),
        "first_date",
        "last_date",
        "failure.failed_at",
        "failure.message",
    )


def ingestion_summary(status_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``fetch_status`` into one row of configured, failed and fetched totals."""
    return status_df.agg(
        F.count("*").alias("configured_stocks"),
        F.count_distinct("sector").alias("configured_sectors"),
        F.count_if(F.col("status") == "failed").alias("failed_stocks"),
        total(F.col("bar_count")).alias("row_count"),
        F.count_if(F.col("status") == "ok").alias("stocks_saved"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def symbol_freshness(
    symbols: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame, as_of: date
) -> DataFrame:
    """Return each configured symbol's latest stored date and its lag in days, stalest first.

    Repeated failed or empty fetches raise no error, so the symbol's data goes stale silently.
    """
    last_dates = (
        fact_prices.groupBy("stock_id")
        .agg(F.max("date").alias("last_date"))
        .join(dim_stock, "stock_id")
    )
    symbol_dates = symbols.select("ticker", "sector").join(
        last_dates.select("ticker", "last_date"), "ticker", "left"
    )
    freshness = symbol_dates.withColumn(
        "days_behind", F.datediff(F.lit(as_of), "last_date")
    )
    return freshness.orderBy(F.desc_nulls_first("days_behind"), "ticker")


def feed_agreement(left: DataFrame, right: DataFrame) -> DataFrame:
    """Reconcile two cleaned feeds, counting per ticker the days both have a close and the days they disagree.

    The gap is the absolute difference between the feeds' closes. If a feed has several closes for a day, the one
    nearest to the other feed is used and the day counts toward ``inconsistent_days``. Differences of one cent are
    tolerated as rounding.
    """
    left, right = (
        feed.select(
            "ticker",
            "date",
            to_cents(F.col("close")).alias("cents"),
            F.lit(feed_id).alias("feed"),
        ).dropna()
        for feed_id, feed in enumerate((left, right))
    )
    price_window = Window.partitionBy("ticker", "date").orderBy("cents")
    feed_changed = F.col("feed") != F.lag("feed").over(price_window)
    closes = left.unionByName(right).distinct()
    gaps = closes.withColumn(
        "gap", F.when(feed_changed, F.col("cents") - F.lag("cents").over(price_window))
    )
    closes_by_feed = (
        F.when(F.col("feed") == feed_id, F.col("cents")) for feed_id in (0, 1)
    )
    spread = F.greatest(
        *(F.max(feed_close) - F.min(feed_close) for feed_close in closes_by_feed)
    )
    daily_gaps = gaps.groupBy("ticker", "date").agg(
        F.min("gap").alias("gap"), spread.alias("spread")
    )
    mismatch_date = F.when(F.col("gap") > 1, F.col("date"))
    return (
        daily_gaps.dropna(subset="gap")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("common_days"),
            F.count(mismatch_date).alias("disputed_days"),
            F.max(mismatch_date).alias("last_disputed"),
            (F.max("gap") / 100).alias("widest_gap"),
            F.count_if(F.col("spread") > 1).alias("inconsistent_days"),
        )
    )
