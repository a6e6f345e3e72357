"""Join helpers for skewed join keys and lookup tables that may exceed the broadcast threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables' combined estimated size is within the session's broadcast threshold."""
    threshold = (
        tables[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        sum(
            table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            for table in tables
        )
        <= threshold
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per join key.

    A small lookup table is broadcast. Otherwise adaptive query execution splits skewed partitions
    across tasks. That requires both sides to come directly from a shuffle, so a rebalance hint
    discards any partitioning the lookup table has from an earlier join or aggregation.
    """
    return df.join(
        F.broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("rebalance"),
        on,
        how,
    )


def get_date_ranges(bars: DataFrame, key: str) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` for each ``key``."""
    return bars.groupBy(key).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def prune_by_date_ranges(df: DataFrame, date_ranges: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to each key's range from ``get_date_ranges``; a no-op if the ranges are too large to broadcast.

    Before a join on key and date, this stops one late-arriving bar from pulling in the history of every other key.
    """
    date_ranges = date_ranges.select(
        F.col(key).alias("span_key"), "first_date", "last_date"
    )
    in_range = (F.col(key) == F.col("span_key")) & F.col("date").between(
        F.col("first_date"), F.col("last_date")
    )
    return (
        df.join(F.broadcast(date_ranges), in_range, "left_semi")
        if fits_broadcast(date_ranges)
        else df
    )
