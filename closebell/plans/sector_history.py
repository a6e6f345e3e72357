"""Type 2 slowly changing dimension (SCD2) that tracks the sector changes the stock dimension ignores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from closebell.operators.dimensions import summarize_symbol_arrivals
from closebell.schemas import DATE, STRING, layout
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.tables import KeyedTable

SECTOR_HISTORY_SCHEMA = layout(
    ticker=STRING,
    version=IntegerType(),
    sector_name=STRING,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BooleanType(),
)


class SectorHistory:
    """SCD2 table with one numbered version for each period in which a ticker belongs to a sector.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Versions seeded from the
    dimensions have a null ``valid_from``, and current versions have a null ``valid_to``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, SECTOR_HISTORY_SCHEMA, ("ticker", "version")
        )

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.table.read()

    def update(
        self, batches_df: DataFrame, dim_stock: DataFrame, dim_sector: DataFrame
    ) -> int:
        """Close and insert versions based on one or more batches, and return the number of rows written.

        A ticker with no history is seeded with its sector from the dimensions, if any. Batches must arrive in date
        order, but replaying one is a no-op. A ticker missing from a batch keeps its current version.
        """
        current_df = (
            self.read()
            .filter("is_current")
            .select("ticker", "sector_name", "valid_from", "version")
        )
        seed_df = _get_stored_sectors(dim_stock, dim_sector).join(
            current_df, "ticker", "left_anti"
        )
        updates_df = _get_batch_sectors(batches_df).unionByName(
            seed_df, allowMissingColumns=True
        )
        return self.table.upsert(_compute_scd2_changes(current_df, updates_df))


def _get_stored_sectors(dim_stock: DataFrame, dim_sector: DataFrame) -> DataFrame:
    return (
        dim_stock.join(dim_sector, "sector_id")
        .groupBy("ticker")
        .agg(F.min_by("sector_name", "stock_id").alias("sector_name"))
    )


def _get_batch_sectors(batches_df: DataFrame) -> DataFrame:
    """Return the first non-null sector per ticker and batch, even if its row fails validation."""
    symbols_df = summarize_symbol_arrivals(batches_df, DELIVERY_ORDER).dropna(
        subset=["ticker", "sector"]
    )
    first_sector = F.min(F.struct("line_id", "sector"))["sector"]
    return symbols_df.groupBy("ticker", F.col("batch_date").alias("valid_from")).agg(
        first_sector.alias("sector_name")
    )


def _compute_scd2_changes(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the new versions to insert and the current versions that they close.

    The input has one row per ticker and batch, so each window partition is bounded by the number of batch dates.
    """
    ticker_window = Window.partitionBy("ticker")
    ordered_window = ticker_window.orderBy(F.asc_nulls_first("valid_from"))
    is_stored = F.col("version").isNotNull()
    valid_from = F.col("valid_from")

    combined_df = current_df.unionByName(updates_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "since", F.max(F.when(is_stored, valid_from)).over(ticker_window)
    )
    candidates_df = combined_df.filter(
        is_stored | F.col("since").isNull() | (valid_from > F.col("since"))
    )
    candidates_df = candidates_df.withColumn(
        "former", F.lag("sector_name").over(ordered_window)
    )
    versions_df = candidates_df.filter(
        ~F.col("sector_name").eqNullSafe(F.col("former"))
    ).withColumns(
        {
            "number": F.coalesce(F.first("version").over(ordered_window), F.lit(1))
            + F.row_number().over(ordered_window)
            - 1,
            "valid_to": F.lead(valid_from).over(ordered_window),
        }
    )
    changed_df = versions_df.filter(~is_stored | F.col("valid_to").isNotNull())
    return changed_df.withColumns(
        {"version": F.col("number"), "is_current": F.col("valid_to").isNull()}
    )
