"""A materialized table of moving averages and returns, for readers that find the windowed views too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import series
from closebell.operators.facts import find_new_bars
from closebell.operators.joins import get_date_ranges, prune_by_date_ranges
from closebell.plans.tails import TickerStateTable
from closebell.schemas import BAR_KEY, DATE, DOUBLE, STRING, layout
from closebell.scratch import materialize, stored
from closebell.sources.tables import KeyedTable, conform_to_schema

_INDICATOR_COLUMNS = ("ma_20", "ma_50", "daily_return_pct")
_INPUT_COLUMNS = (*BAR_KEY, "close", "volume")
INDICATORS_SCHEMA = layout(
    ticker=STRING, date=DATE, close=DOUBLE, **dict.fromkeys(_INDICATOR_COLUMNS, DOUBLE)
)


class IndicatorTable:
    """One row of indicators per bar, kept equal to a full recomputation by upserting only the changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, INDICATORS_SCHEMA, BAR_KEY)
        self.tails = TickerStateTable(spark, f"{path}/tails")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()

    def build(self, panel: DataFrame) -> int:
        """Compute and upsert the indicators for all bars, and return the row count."""
        self.tails.extend(panel)
        return self.table.upsert(_with_indicators(panel))

    def refresh(self, existing_bars: DataFrame, added_bars: DataFrame) -> DataFrame:
        """Incrementally update the table after ``added_bars`` were appended to ``existing_bars``.

        New days are computed from each ticker's stored trailing bars. ``existing_bars`` is read only for tickers
        with a late-arriving bar, which also shifts the window frames of subsequent bars. Returns the upserted
        rows, with an ``outcome`` of ``inserted`` or ``updated``. The refresh is idempotent.
        """
        window_size = max(series.MA_WINDOW_SIZES)
        self.tails.open_with(existing_bars)
        with stored(added_bars.select(*_INPUT_COLUMNS), "added-bars") as new_bars:
            context_bars = series.around_additions(
                self.tails.nearby(new_bars, existing_bars, window_size),
                new_bars,
                window_size,
            )
            with stored(
                conform_to_schema(
                    _with_indicators(context_bars).filter("is_affected"),
                    INDICATORS_SCHEMA,
                ),
                "recomputed",
            ) as recomputed:
                changes = self._changes(recomputed)
            # Update the ticker state first, since ``catch_up`` retries a refresh only while the table lacks its bars.
            self.tails.extend(new_bars)
        self.table.upsert(changes)
        return changes

    def catch_up(self, panel: DataFrame) -> DataFrame:
        """Run ``refresh`` for all bars in ``panel`` that are missing from the table, whenever they were loaded."""
        with stored(
            find_new_bars(panel.select(*_INPUT_COLUMNS), self.read()), "missing-bars"
        ) as missing_bars:
            return self.refresh(find_new_bars(panel, missing_bars), missing_bars)

    def _changes(self, recomputed: DataFrame) -> DataFrame:
        measures = F.struct(*_INDICATOR_COLUMNS)
        old_measures = F.col("old")
        outcome = F.when(old_measures.isNull(), "inserted").otherwise("updated")
        with stored(
            get_date_ranges(recomputed, "ticker"), "recomputed-days"
        ) as date_ranges:
            current = prune_by_date_ranges(self.read(), date_ranges, "ticker").select(
                *BAR_KEY, measures.alias("old")
            )
            changed = recomputed.join(current, list(BAR_KEY), "left").filter(
                ~old_measures.eqNullSafe(measures)
            )
            return materialize(
                changed.withColumn("outcome", outcome).drop("old"), "indicator-changes"
            )


def _with_indicators(bars: DataFrame) -> DataFrame:
    return series.with_moving_averages(series.with_returns(bars))
