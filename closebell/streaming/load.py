"""Incrementally load deliveries into the warehouse and record audit metrics for each."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.facts import FactSummary
from closebell.plans.load import append_validated_rows, summarised_facts
from closebell.schemas import DATE, LONG, layout
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.tables import AppendOnlyFolderTable
from closebell.sources.warehouse import Warehouse, open_warehouse
from closebell.streaming.job import DeliveryJob, LiveTable
from closebell.streaming.ledger import BarDeduplicator

_AUDIT_SCHEMA = layout(
    batch_date=DATE,
    input_rows=LONG,
    rejected=LONG,
    inserted=LONG,
    conflicts=LONG,
    late_inserts=LONG,
)


class IncrementalLoad(DeliveryJob):
    """Runs the batch load on each delivery. Only missing rows are inserted, so replays are idempotent."""

    def __init__(self, warehouse: Warehouse, checkpoint: str, companies: DataFrame):
        super().__init__(warehouse.spark, checkpoint)
        self.warehouse = warehouse
        self.companies = companies
        self._summary: FactSummary | None = None

    @contextmanager
    def prepared_for(self, validated_df: DataFrame) -> Iterator[None]:
        with summarised_facts(validated_df, self.warehouse) as self._summary:
            try:
                yield
            finally:
                self._summary = None

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        append_validated_rows(
            validated_df, self.warehouse, self.companies, DELIVERY_ORDER, self._summary
        )


def incremental_load(
    spark: SparkSession,
    landing: str,
    warehouse: Warehouse | str,
    checkpoint: str,
    companies: DataFrame,
) -> None:
    """Load the deliveries that have landed since the last call with this checkpoint."""
    IncrementalLoad(open_warehouse(spark, warehouse), checkpoint, companies).catch_up(
        landing
    )


class LoadAudit(LiveTable):
    """Records one row of load metrics per delivery, treating ``initial_bars_df`` as already loaded."""

    def __init__(
        self, spark: SparkSession, output: str, initial_bars_df: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.ledger = BarDeduplicator(spark, output, initial_bars_df, tail=1)
        self.audit = AppendOnlyFolderTable(spark, f"{output}/audit", _AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the counts of input, rejected, inserted, conflicting and late-inserted rows per delivery."""
        return self.audit.read()

    def take(self, validated_df: DataFrame, batch_date: date, step: int) -> None:
        validity_df = validated_df.select(F.col("bad_field").isNull().alias("is_valid"))
        inserted_df = self.ledger.admit(validated_df, step).select("is_late")
        metrics_df = validity_df.unionByName(inserted_df, allowMissingColumns=True).agg(
            F.lit(batch_date).alias("batch_date"),
            F.count("is_valid").alias("input_rows"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
            F.count("is_late").alias("inserted"),
            (F.count_if("is_valid") - F.count("is_late")).alias("conflicts"),
            F.count_if("is_late").alias("late_inserts"),
        )
        self.audit.append(metrics_df, step)
