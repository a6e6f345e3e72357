"""Read feed, staging and star schema tables from ``<table>.parquet`` paths or a warehouse folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebell import schemas
from closebell.operators.star import Star, price_panel
from closebell.scratch import create_scratch_folder
from closebell.sources.folders import exists
from closebell.sources.providers import TableProvider
from closebell.sources.tables import AppendOnlyFolderTable, create_empty_df
from closebell.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "watchlist": schemas.WATCHLIST_SCHEMA,
    "company_names": schemas.COMPANY_NAMES_SCHEMA,
    "provider_bars": schemas.PROVIDER_BARS_SCHEMA,
    "provider_errors": schemas.PROVIDER_ERRORS_SCHEMA,
    "provider_files": schemas.PROVIDER_FILES_SCHEMA,
    "staging_files": schemas.STAGING_FILES_SCHEMA,
    "raw_prices": schemas.RAW_PRICES_SCHEMA,
    **schemas.STAR_TABLE_SCHEMAS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a folder. Only the tables that are requested need to exist."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from ``TABLE_SCHEMAS``."""
        if exists(self.spark, f"{self.folder}/{name}"):
            return AppendOnlyFolderTable(
                self.spark, f"{self.folder}/{name}", TABLE_SCHEMAS[name]
            ).read()
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def star(self, *table_names: str) -> Star:
        """Read the star schema. If ``table_names`` are given, the other tables are left empty."""
        tables = {
            name: (
                create_empty_df(self.spark, schema)
                if table_names and name not in table_names
                else self.table(name)
            )
            for name, schema in schemas.STAR_TABLE_SCHEMAS.items()
        }
        return Star(**tables)

    def panel(self, ticker: str | None = None) -> DataFrame:
        """Return the price panel, optionally filtered to one ticker."""
        return price_panel(self.star().only(ticker))

    def branch(self, *table_names: str) -> Warehouse:
        """Create a writable warehouse in a new scratch folder, seeded from ``star(*table_names)``."""
        return Warehouse.branch(
            self.star(*table_names), create_scratch_folder(self.spark, "warehouse")
        )

    def provider(self) -> TableProvider:
        """Return a provider that serves ``provider_bars`` and reports the failures in ``provider_errors``."""
        return TableProvider(self.table("provider_bars"), self.table("provider_errors"))
