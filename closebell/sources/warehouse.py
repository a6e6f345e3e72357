"""Storage for the star schema: two dimension tables, the price fact table, and a quarantine for rejected input."""

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closebell.operators.star import Star
from closebell.schemas import QUARANTINE_SCHEMA, STAR_TABLE_SCHEMAS
from closebell.sources.database import Database, DatabaseTable
from closebell.sources.tables import BranchTable, AppendOnlyFolderTable, Table


@dataclass(frozen=True)
class Warehouse:
    """The target tables of a load. A location with no data is treated as an empty warehouse."""

    spark: SparkSession
    dim_sector: Table
    dim_stock: Table
    fact_prices: Table
    quarantine: Table

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, database: Database | None = None
    ) -> "Warehouse":
        """Open the Parquet warehouse at ``location``. With a ``database``, only the quarantine uses ``location``."""
        tables = {
            name: open_table(
                spark, name if database else f"{location}/{name}", schema, database
            )
            for name, schema in STAR_TABLE_SCHEMAS.items()
        }
        return cls(
            spark,
            **tables,
            quarantine=AppendOnlyFolderTable(
                spark, f"{location}/quarantine", QUARANTINE_SCHEMA
            ),
        )

    @classmethod
    def branch(cls, star: Star, location: str) -> "Warehouse":
        """Create a zero-copy branch of ``star`` that stores appended rows under ``location``.

        This lets a load run against read-only or production tables without copying them.
        """
        overlay = cls.at(star.fact_prices.sparkSession, location)
        return replace(
            overlay,
            **{
                name: BranchTable(df, getattr(overlay, name))
                for name, df in star.tables().items()
            },
        )

    def star(self) -> Star:
        """Return the current contents of the dimension and fact tables."""
        return Star(
            self.dim_sector.read(), self.dim_stock.read(), self.fact_prices.read()
        )


def open_table(
    spark: SparkSession,
    target: str,
    schema: StructType,
    database: Database | None = None,
) -> Table:
    """Open ``target`` as a table name if ``database`` is given, otherwise as a folder path."""
    return (
        DatabaseTable(spark, database, target, schema)
        if database
        else AppendOnlyFolderTable(spark, target, schema)
    )


def open_warehouse(spark: SparkSession, warehouse: Warehouse | str) -> Warehouse:
    """Open the warehouse at the given path, or return an existing ``Warehouse`` unchanged."""
    return Warehouse.at(spark, warehouse) if isinstance(warehouse, str) else warehouse
