"""As-of prices: each stock's last known close on every calendar day, including non-trading days."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.star import Star, attach_stocks


def prices_as_of(star: Star, as_of: date) -> DataFrame:
    """Forward-fill each ticker's close over every calendar day from its first bar up to ``as_of`` (exclusive).

    ``bar_date`` and ``days_stale`` give the age of the close; a halted or delisted stock keeps its last one.
    Duplicate bars for a day are resolved by lowest ``price_id``. Each bar is exploded into one row per day
    after the final shuffle, which avoids a join with a calendar table.
    """
    bars = attach_stocks(star.fact_prices.filter(F.col("date") < as_of), star)
    closes = bars.groupBy("ticker", F.col("date").alias("bar_date")).agg(
        F.min_by("close", "price_id").alias("close")
    )
    end_date = F.coalesce(
        F.lead("bar_date").over(Window.partitionBy("ticker").orderBy("bar_date")),
        F.lit(as_of),
    )
    intervals = closes.withColumn("days", F.datediff(end_date, "bar_date"))
    filled = intervals.withColumn(
        "days_stale", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return filled.select(
        "ticker",
        F.date_add("bar_date", "days_stale").alias("date"),
        "bar_date",
        "close",
        "days_stale",
    )
