"""Base classes that handle the source, trigger and checkpoint for all streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.operators.validation import validate_rows
from closebell.scratch import stored
from closebell.sources.folders import exists, make_folder
from closebell.sources.staging import stream_deliveries

# Step numbers reserved per micro-batch. Must exceed the number of deliveries in any backlog.
_STEPS_PER_BATCH = 100_000


class DeliveryJob(ABC):
    """A streaming job that processes complete deliveries one at a time, in date order.

    Neither the results nor the work performed depend on how deliveries are grouped into micro-batches.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint

    @abstractmethod
    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        """Process the validated rows of one delivery. Steps are positive and increasing, but not consecutive.

        Implementations must be idempotent: after a failure, the delivery is retried with the same step.
        """

    def prepared_for(self, validated_df: DataFrame) -> AbstractContextManager:
        """Return a context manager for setup that is shared by all deliveries in a micro-batch."""
        return nullcontext()

    def process(self, staged_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch once, then call ``take`` for each delivery not completed by an earlier attempt."""
        with stored(
            validate_rows(staged_df), "checked", partition_by="batch_date"
        ) as validated_df, self.prepared_for(validated_df):
            batch_dates = sorted(
                row.batch_date
                for row in validated_df.select("batch_date").distinct().collect()
            )
            for step, batch_date in enumerate(
                batch_dates, batch_id * _STEPS_PER_BATCH + 1
            ):
                if not exists(
                    self.spark, success_marker := f"{self.checkpoint}/steps/{step}"
                ):
                    self.take(
                        validated_df.filter(F.col("batch_date") == batch_date),
                        batch_date,
                        step,
                    )
                    make_folder(self.spark, success_marker)

    def start(self, landing: str, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Trigger at the ``every`` interval if given, or stop once caught up."""
        writer = stream_deliveries(self.spark, landing).writeStream.option(
            "checkpointLocation", self.checkpoint
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, landing: str) -> None:
        """Process all deliveries that have landed since the last run, and stop."""
        self.start(landing).awaitTermination()


class LiveTable(DeliveryJob):
    """A job that maintains one table under ``output``.

    Commits are numbered by step, so the checkpoint is stored in the same folder: the table and
    its checkpoint must be reset together.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""
