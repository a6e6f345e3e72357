"""Stateful deduplication of incoming bars against those a stream has already seen."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from closebell.operators import series
from closebell.operators.bars import union_bars
from closebell.operators.facts import deduplicate_keep_first
from closebell.operators.validation import valid_rows
from closebell.plans.tails import TAIL_LENGTH, TickerStateTable
from closebell.schemas import BAR_KEY, DATE, LONG, MONEY, STRING, layout
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.tables import AppendOnlyFolderTable

# The only value columns that the live tables use.
LIVE_VALUE_COLUMNS = ("close", "volume")
_ARRIVED_BARS_SCHEMA = layout(
    ticker=STRING, date=DATE, close=MONEY, volume=LONG, is_late=BooleanType()
)


class BarDeduplicator:
    """Keeps the first version of every bar, optionally bootstrapped from ``initial_bars_df``.

    Duplicate detection and window calculations for new bars use the ``TickerStateTable``. The full bar
    history is retained only for tickers that later receive a late-arriving bar.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        initial_bars_df: DataFrame | None = None,
        tail: int = TAIL_LENGTH,
    ):
        self.arrivals = AppendOnlyFolderTable(
            spark, f"{output}/bars", _ARRIVED_BARS_SCHEMA
        )
        self.tails = TickerStateTable(spark, f"{output}/tails", tail)
        self.opening = initial_bars_df

    def admit(self, validated_df: DataFrame, step: int) -> DataFrame:
        """Record a delivery and return the bars it inserted. Replaying a step returns the same bars."""
        if self.opening is not None or self.arrivals.commits(before=step):
            self.tails.open_with(self._history(step))
        unseen_df = self.tails.absent(valid_rows(validated_df), before=step)
        self.arrivals.append(
            deduplicate_keep_first(
                unseen_df, DELIVERY_ORDER, (*LIVE_VALUE_COLUMNS, "is_late")
            ),
            step,
        )
        inserted_df = self.arrivals.read_commits([step])
        self.tails.extend(inserted_df, step)
        return inserted_df

    def around_additions(self, step: int, window_size: int) -> DataFrame:
        """Return the bars inserted at ``step`` with their surrounding bars; see ``series.around_additions``."""
        inserted_df = self.arrivals.read_commits([step]).select(
            *BAR_KEY, *LIVE_VALUE_COLUMNS
        )
        return series.around_additions(
            self.tails.nearby(inserted_df, self._history(step), window_size, step),
            inserted_df,
            window_size,
        )

    def _history(self, before: int) -> DataFrame:
        ingested_df = self.arrivals.read_commits(self.arrivals.commits(before))
        return (
            ingested_df
            if self.opening is None
            else union_bars(self.opening, ingested_df)
        )
