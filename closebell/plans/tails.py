"""Per-ticker state for incremental jobs, so the cost of a daily run doesn't grow with the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType

from closebell.functions.day_sets import day_bitmask, day_block_index
from closebell.operators.facts import filter_unloaded_rows
from closebell.schemas import DATE, LONG, MONEY, STRING, layout
from closebell.scratch import materialize
from closebell.sources.tables import KeyedTable

# Covers the longest window (50 bars), plus a buffer for bars that arrive a few days late.
TAIL_LENGTH = 64

_BAR_SCHEMA = layout(date=DATE, close=MONEY, volume=LONG)
_TICKER_STATE_SCHEMA = layout(
    ticker=STRING, held_days=MapType(IntegerType(), LONG), tail=ArrayType(_BAR_SCHEMA)
)


class TickerStateTable:
    """One row per ticker, with a bitmap of loaded dates (``held_days``) and the latest bars, newest first (``tail``).

    Nearly every row changes each trading day, so each revision is a full snapshot that is read with a plain scan.
    Methods that take ``before`` read the state as it was before that revision.
    """

    def __init__(self, spark: SparkSession, path: str, length: int = TAIL_LENGTH):
        self.table = KeyedTable(spark, path, _TICKER_STATE_SCHEMA, ("ticker",))
        self.length = length

    def open_with(self, history_df: DataFrame) -> None:
        """Initialize revision 0 from ``history_df`` if no state exists yet."""
        if not self.table.next_revision():
            self.extend(history_df, 0)

    def extend(self, bars_df: DataFrame, revision: int | None = None) -> None:
        """Merge new bars into the state. This operation is idempotent."""
        grouped_by_block = bars_df.repartition("ticker").groupBy(
            "ticker", day_block_index("date").alias("block")
        )
        updates_df = (
            grouped_by_block.agg(
                F.bit_or(day_bitmask("date")).alias("bits"),
                F.collect_list(F.struct(*_BAR_SCHEMA.names)).alias("bars"),
            )
            .groupBy("ticker")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias(
                    "new_days"
                ),
                F.flatten(F.collect_list("bars")).alias("bars"),
            )
        )
        date_bitmap = F.coalesce(
            F.map_zip_with("held_days", "new_days", _merge_date_bitmaps),
            "new_days",
            "held_days",
        )
        merged_df = updates_df.join(self.table.read(revision), "ticker", "full")
        merged_df = merged_df.withColumn(
            "both", F.sort_array(F.concat("bars", "tail"), asc=False)
        )
        distinct_bars = F.filter(
            "both", lambda bar, i: ~bar.eqNullSafe(F.get("both", i - 1))
        )
        tail = F.slice(
            F.coalesce(distinct_bars, F.sort_array("bars", asc=False), "tail"),
            1,
            self.length,
        )
        self.table.replace(
            merged_df.withColumns({"held_days": date_bitmap, "tail": tail}), revision
        )

    def absent(self, bars_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the bars not yet loaded, with ``is_late`` flagging those older than their ticker's latest bar."""
        state_df = self.table.read(before).select(
            "ticker", "held_days", F.get("tail.date", 0).alias("newest")
        )
        is_late = F.coalesce(F.col("date") < F.col("newest"), F.lit(False))
        return filter_unloaded_rows(bars_df, state_df).select(
            *bars_df.columns, is_late.alias("is_late")
        )

    def context(
        self,
        new_bars_df: DataFrame,
        history_df: DataFrame,
        window_size: int,
        before: int | None = None,
    ) -> DataFrame:
        """Return loaded bars, including all that share a window of ``window_size`` bars with a new bar.

        Bars come from the stored tails. ``history_df`` is read only for tickers whose new bars need a longer
        lookback. ``is_distant`` flags tail bars that are too old to share a window with any new bar.
        """
        new_dates_df = new_bars_df.groupBy("ticker").agg(
            F.collect_set("date").alias("days"), F.min("date").alias("first_day")
        )
        state_df = self.table.read(before).join(new_dates_df, "ticker")
        prior_bar_count = F.size(
            F.filter("tail.date", lambda day: day < F.col("first_day"))
        )
        tail_covers_window = (F.size("tail.date") < self.length) | (
            prior_bar_count >= window_size - 1
        )
        tails_df = state_df.filter(tail_covers_window).withColumn(
            "tail", F.filter("tail", lambda bar: ~F.array_contains("days", bar["date"]))
        )
        lookback_df = tails_df.select(
            "ticker",
            "tail",
            (F.size("tail") - prior_bar_count + window_size - 1).alias("reach"),
        )
        exploded_df = lookback_df.select(
            "ticker", "reach", F.posexplode("tail").alias("place", "bar")
        )
        tail_bars_df = exploded_df.select(
            "ticker", "bar.*", (F.col("place") >= F.col("reach")).alias("is_distant")
        )
        late_tickers_df = materialize(
            state_df.filter(~tail_covers_window).select("ticker"), "late-tickers"
        )
        if late_tickers_df.isEmpty():
            return tail_bars_df
        history_bars_df = history_df.select("ticker", *_BAR_SCHEMA.names).join(
            late_tickers_df, "ticker", "left_semi"
        )
        return tail_bars_df.unionByName(
            history_bars_df.withColumn("is_distant", F.lit(False))
        )

    def nearby(
        self,
        new_bars_df: DataFrame,
        history_df: DataFrame,
        window_size: int,
        before: int | None = None,
    ) -> DataFrame:
        """Return the result of ``context``, excluding bars flagged ``is_distant``."""
        return (
            self.context(new_bars_df, history_df, window_size, before)
            .filter(~F.col("is_distant"))
            .drop("is_distant")
        )


def _merge_date_bitmaps(block: Column, one: Column, other: Column) -> Column:
    return F.coalesce(one.bitwiseOR(other), one, other)
