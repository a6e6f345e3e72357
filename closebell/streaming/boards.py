"""Live tables upserted on each delivery. Deduplication keeps the first version of a bar, however late it arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebell.functions.arithmetic import rounded_percent_change, rounded_ratio
from closebell.operators import dimensions, series
from closebell.operators.bars import union_bars
from closebell.operators.facts import deduplicate_keep_first
from closebell.operators.indicators import cast_to_double
from closebell.operators.validation import valid_rows
from closebell.schemas import BAR_KEY, DATE, DOUBLE, LONG, MONEY, STRING, layout
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.tables import AppendOnlyFolderTable, KeyedTable
from closebell.streaming.job import LiveTable
from closebell.streaming.ledger import LIVE_VALUE_COLUMNS, BarDeduplicator

_LATEST_TWO_BARS_SCHEMA = layout(
    ticker=STRING, date=DATE, close=MONEY, volume=LONG, prev_date=DATE, prev_close=MONEY
)
_SECTOR_MEMBERS_SCHEMA = layout(ticker=STRING, sector_name=STRING)
_SECTOR_TOTALS_SCHEMA = layout(
    sector_name=STRING, date=DATE, stock_count=LONG, close_sum=DecimalType(28, 2)
)
_INDICATORS_SCHEMA = layout(
    ticker=STRING,
    date=DATE,
    close=DOUBLE,
    ma_20=DOUBLE,
    ma_50=DOUBLE,
    volatility_30d=DOUBLE,
)


class LatestBars(LiveTable):
    """Maintains the latest bar and daily return per ticker, keeping only two bars per ticker as state."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.board = KeyedTable(
            spark, f"{output}/board", _LATEST_TWO_BARS_SCHEMA, ("ticker",)
        )

    def read(self) -> DataFrame:
        """Return each ticker's latest bar with its previous close and daily return."""
        close = F.col("close")
        prev_close = F.col("prev_close")
        return self.board.read().select(
            *BAR_KEY,
            *cast_to_double("close"),
            "volume",
            prev_close.cast("double").alias("prev_close_price"),
            rounded_percent_change(close, prev_close, 4).alias("daily_return_pct"),
        )

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        latest_bar = F.struct("date", "close", "volume")
        prev_bar = F.struct(
            F.col("prev_date").alias("date"),
            F.col("prev_close").alias("close"),
            "volume",
        )
        existing_df = (
            self.board.read(before=step)
            .select("ticker", F.inline(F.array(latest_bar, prev_bar)))
            .dropna()
        )
        incoming_df = deduplicate_keep_first(
            valid_rows(validated_df), DELIVERY_ORDER, LIVE_VALUE_COLUMNS
        )
        bars_df = union_bars(existing_df, series.latest_bars(incoming_df, 2))

        # Existing bars have a null batch_date, so they sort ahead of incoming duplicates for the same date.
        ticker_window = Window.partitionBy("ticker").orderBy(
            F.desc("date"), F.asc_nulls_first("batch_date")
        )
        is_duplicate = F.lag("date").over(ticker_window).eqNullSafe(F.col("date"))
        deduplicated_df = bars_df.withColumn("is_repeat", is_duplicate).filter(
            ~F.col("is_repeat")
        )
        ranked_df = deduplicated_df.withColumns(
            {
                "place": F.row_number().over(ticker_window),
                **{
                    f"prev_{name}": F.lead(name).over(ticker_window)
                    for name in ("date", "close", "batch_date")
                },
            }
        )
        has_changed = F.coalesce("batch_date", "prev_batch_date").isNotNull()
        self.board.upsert(ranked_df.filter((F.col("place") == 1) & has_changed), step)


class SectorCloses(LiveTable):
    """Maintains the daily stock count and average close per sector. A ticker keeps the sector of its first row."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ledger = BarDeduplicator(spark, output, tail=1)
        self.members = AppendOnlyFolderTable(
            spark, f"{output}/members", _SECTOR_MEMBERS_SCHEMA
        )
        self.totals = KeyedTable(
            spark, f"{output}/totals", _SECTOR_TOTALS_SCHEMA, ("sector_name", "date")
        )

    def read(self) -> DataFrame:
        """Return the current stock count and average close per sector and date."""
        avg_close = rounded_ratio(F.col("close_sum"), F.col("stock_count"), 2)
        return self.totals.read().withColumn("avg_close", avg_close).drop("close_sum")

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        tickers_df = dimensions.get_first_sectors(
            dimensions.summarize_symbol_arrivals(validated_df, DELIVERY_ORDER),
            DELIVERY_ORDER,
        )
        self.members.append(
            tickers_df.join(self.members.read(), "ticker", "left_anti"), step
        )
        inserted_df = self.ledger.admit(validated_df, step)
        increments_df = inserted_df.join(
            self.members.read().dropna(), "ticker"
        ).withColumns(
            {
                "stock_count": F.lit(1),
                "close_sum": F.col("close"),
                "is_gain": F.lit(True),
            }
        )
        totals_df = (
            union_bars(increments_df, self.totals.read(before=step))
            .groupBy("sector_name", "date")
            .agg(
                *(F.sum(name).alias(name) for name in ("stock_count", "close_sum")),
                F.max("is_gain").alias("grew"),
            )
        )
        self.totals.upsert(totals_df.filter("grew"), step)


class LiveIndicators(LiveTable):
    """Maintains moving averages and volatility per bar. A late bar updates every row whose window includes it."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.ledger = BarDeduplicator(spark, output)
        self.indicators = KeyedTable(
            spark, f"{output}/indicators", _INDICATORS_SCHEMA, BAR_KEY
        )

    def read(self) -> DataFrame:
        """Return the current indicators, equivalent to a batch computation over all bars received so far."""
        return self.indicators.read()

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        self.ledger.admit(validated_df, step)
        max_window_size = max(
            *series.MA_WINDOW_SIZES, series.VOLATILITY_WINDOW_SIZE + 1
        )
        window_bars_df = self.ledger.around_additions(step, max_window_size)
        indicators_df = series.with_volatility(
            series.with_moving_averages(series.with_returns(window_bars_df))
        )
        self.indicators.upsert(indicators_df.filter("is_affected"), step)
