"""Streaming alerts for volume spikes, emitted as bars arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import series
from closebell.schemas import DATE, DOUBLE, LONG, STRING, layout
from closebell.sources.tables import AppendOnlyFolderTable
from closebell.streaming.job import LiveTable
from closebell.streaming.ledger import BarDeduplicator

_ALERTS_SCHEMA = layout(
    ticker=STRING, date=DATE, batch_date=DATE, actual_volume=LONG, volume_ratio=DOUBLE
)


class SpikeAlerts(LiveTable):
    """Checks each new bar once for a spike, using ``initial_bars_df`` and deliveries up to and including its own."""

    def __init__(
        self, spark: SparkSession, output: str, initial_bars_df: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.ledger = BarDeduplicator(spark, output, initial_bars_df)
        self.alerts = AppendOnlyFolderTable(spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return all alerts. Later deliveries never update an existing alert."""
        return self.alerts.read()

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        self.ledger.admit(validated_df, step)
        profile_df = series.with_volume_profile(
            self.ledger.around_additions(step, series.VOLUME_WINDOW_SIZE)
        )
        spikes_df = profile_df.filter(
            F.col("is_volume_spike") & F.col("is_added")
        ).withColumn("batch_date", F.lit(batch_date))
        self.alerts.append(spikes_df.withColumnRenamed("volume", "actual_volume"), step)
