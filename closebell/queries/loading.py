"""Queries for loading staged data into the warehouse. Loads write to a branch of the existing tables."""

import logging
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import dimensions, facts, star, symbols, validation
from closebell.plans import load, refresh, restatement
from closebell.plans.indicator_table import IndicatorTable
from closebell.plans.sector_history import SectorHistory
from closebell.queries import AS_OF
from closebell.schemas import OHLCV_COLUMNS, FACT_PRICES_SCHEMA, STAGING_COLUMNS
from closebell.scratch import create_scratch_folder, stored
from closebell.sources.database import Database
from closebell.sources.dataset import Dataset
from closebell.sources.staging import DELIVERY_ORDER, FILE_ORDER, land_deliveries
from closebell.sources.tables import Table
from closebell.sources.untidy import parse_staging_files
from closebell.sources.warehouse import Warehouse, open_table

log = logging.getLogger(__name__)


def coerce_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged rows, cast to the fact table's column types."""
    return validation.coerce_prices(_read_raw_prices(spark, data_dir)).select(
        "line_id", *STAGING_COLUMNS
    )


def rejected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid staged rows in full and return each with the field that failed validation."""
    rejected_df = validation.rejected_rows(
        validation.validate_rows(_read_raw_prices(spark, data_dir))
    )
    quarantine_table = open_table(
        spark, create_scratch_folder(spark, "quarantine"), rejected_df.schema
    )
    quarantine_table.append(rejected_df)
    return quarantine_table.read().select(
        "line_id", "batch_date", "ticker", "bad_field", "bad_value"
    )


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (ticker, sector) pairs in staging."""
    return dimensions.distinct_symbols(_read_raw_prices(spark, data_dir))


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged tickers missing from the stock dimension, with the number of rows that would be dropped."""
    return dimensions.unknown_tickers(
        _read_raw_prices(spark, data_dir), Dataset(spark, data_dir).table("dim_stock")
    )


def attach_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged symbols with the company name that a load would assign."""
    return symbols.attach_company(
        distinct_symbols(spark, data_dir),
        Dataset(spark, data_dir).table("company_names"),
    )


def resolve_sector_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``sector_id`` for each staged ticker's first sector. The id is null for new sectors."""
    stocks_df = dimensions.get_first_sectors(
        dimensions.summarize_symbol_arrivals(
            _read_raw_prices(spark, data_dir), DELIVERY_ORDER
        ),
        DELIVERY_ORDER,
    )
    resolved_df = dimensions.resolve_sector_ids(
        stocks_df, Dataset(spark, data_dir).table("dim_sector")
    )
    return resolved_df.select("ticker", "sector_name", "sector_id")


def resolve_stock_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged rows for known stocks, with the ticker replaced by ``stock_id``."""
    resolved_df = dimensions.resolve_stock_ids(
        coerce_prices(spark, data_dir), Dataset(spark, data_dir).table("dim_stock")
    )
    return resolved_df.select("line_id", "stock_id", "date", *OHLCV_COLUMNS)


def seed_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged sectors and return the sector dimension with an ``is_new`` flag."""
    warehouse = Dataset(spark, data_dir).branch("dim_sector")
    load.seed_sectors(
        dimensions.summarize_symbol_arrivals(_read_raw_prices(spark, data_dir)),
        warehouse,
    )
    return warehouse.dim_sector.read_marked("is_new").select(
        "sector_name", "sector_id", "is_new"
    )


def seed_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged sectors and tickers, and return the stock dimension with an ``is_new`` flag."""
    warehouse = Dataset(spark, data_dir).branch("dim_sector", "dim_stock")
    with stored(
        dimensions.summarize_symbol_arrivals(
            _read_raw_prices(spark, data_dir), DELIVERY_ORDER
        ),
        "sightings",
    ) as symbols_df:
        load.seed_sectors(symbols_df, warehouse)
        load.seed_stocks(
            symbols_df,
            warehouse,
            Dataset(spark, data_dir).table("company_names"),
            DELIVERY_ORDER,
        )
    stocks_df = warehouse.dim_stock.read_marked("is_new").join(
        warehouse.dim_sector.read(), "sector_id", "left"
    )
    return stocks_df.select("ticker", "stock_id", "company", "sector_name", "is_new")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged prices for known stocks and return the inserted fact rows."""
    warehouse = Dataset(spark, data_dir).branch("dim_stock", "fact_prices")
    with stored(
        validation.validate_rows(_read_raw_prices(spark, data_dir)), "checked"
    ) as validated_df:
        counts = load.load_prices(validated_df, warehouse, DELIVERY_ORDER)
    log.info("%s", counts)
    return warehouse.fact_prices.added.read()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a price load and return a one-row reconciliation of all staged rows."""
    dataset = Dataset(spark, data_dir)
    return facts.load_summary(
        dataset.table("raw_prices"),
        dataset.table("dim_stock"),
        dataset.table("fact_prices"),
    )


def append_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: Database | None = None,
    split: date = date(2026, 1, 1),
) -> DataFrame:
    """Copy the fact table in two appends (rows before ``split``, then the rest) and read it back.

    ``target`` is a folder path or the name of a table in ``database``. It defaults to a new scratch folder.
    """
    prices_df = Dataset(spark, data_dir).table("fact_prices")
    table = open_table(
        spark,
        target or create_scratch_folder(spark, "prices"),
        FACT_PRICES_SCHEMA,
        database,
    )
    table.append(prices_df.filter(F.col("date") < split))
    table.append(prices_df.filter(F.col("date") >= split))
    return table.read()


def run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw rows as CSV, load them, and return all prices in the warehouse."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.branch()
    load.run_load(
        spark,
        _write_staging_files(dataset),
        warehouse,
        dataset.table("company_names"),
        layout="deliveries",
    )
    return star.prices_by_natural_key(warehouse.star())


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw staging files into an empty warehouse and return its prices."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, create_scratch_folder(spark, "warehouse"))
    load.load_rows(
        parse_staging_files(dataset.table("staging_files")),
        warehouse,
        dataset.table("company_names"),
        FILE_ORDER,
    )
    return star.prices_by_natural_key(warehouse.star())


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: run a load that fails before writing its facts, then two complete loads.

    Returns the number of rows added and the resulting row count for each attempt and table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    staging_dir = _write_staging_files(dataset)
    counts = load.count_table_rows(Warehouse.branch(dataset.star(), warehouse_dir))
    attempt_stats = []
    for attempt in (1, 2, 3):
        warehouse = Warehouse.branch(dataset.star(), warehouse_dir)
        if attempt == 1:
            warehouse = replace(
                warehouse, fact_prices=_FailingAppendTable(warehouse.fact_prices)
            )
        with suppress(_SimulatedOutageError):
            load.run_load(
                spark,
                staging_dir,
                warehouse,
                dataset.table("company_names"),
                layout="deliveries",
            )
        previous_counts, counts = counts, load.count_table_rows(warehouse)
        attempt_stats += [
            {
                "attempt": attempt,
                "table_name": name,
                "rows_added": row_count - previous_counts[name],
                "row_count": row_count,
            }
            for name, row_count in counts.items()
        ]
    return spark.createDataFrame(pa.Table.from_pylist(attempt_stats)).withColumn(
        "attempt", F.col("attempt").cast("int")
    )


def daily_refresh(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fetch, stage, load and publish, then return the latest indicators for each stock."""
    dataset = Dataset(spark, data_dir)
    universe_df = symbols.symbol_universe(
        dataset.table("watchlist"), dataset.table("company_names")
    )
    staging_dir = create_scratch_folder(spark, "staging")
    return refresh.daily_refresh(
        universe_df, dataset.provider(), as_of, staging_dir, dataset.branch()
    ).standings


def restate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the facts with the latest staged version of each bar, and return them with each row's outcome."""
    tables = Dataset(spark, data_dir).star("dim_stock", "fact_prices")
    target_path = create_scratch_folder(spark, "restated")
    return restatement.restate_history(
        _read_raw_prices(spark, data_dir), tables, target_path, DELIVERY_ORDER
    ).drop("price_id")


def refresh_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table, refresh it with new staged bars for known stocks, and return the changed rows."""
    tables = Dataset(spark, data_dir).star()
    history_df = star.price_panel(tables)
    indicator_table = IndicatorTable(spark, create_scratch_folder(spark, "indicators"))
    indicator_table.build(history_df)
    bars_df = facts.deduplicate_keep_first(
        validation.coerce_prices(_read_raw_prices(spark, data_dir)), DELIVERY_ORDER
    )
    new_bars_df = star.attach_sector(
        facts.find_new_bars(bars_df, history_df), tables.dim_stock, tables.dim_sector
    )
    return indicator_table.refresh(history_df, new_bars_df)


def sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 sector history from the earlier batches, apply the latest batch, and return all versions."""
    dataset = Dataset(spark, data_dir)
    history = SectorHistory(spark, create_scratch_folder(spark, "sector-history"))
    staged_df = dataset.table("raw_prices")
    is_latest_batch = (
        F.col("batch_date") == staged_df.agg(F.max("batch_date")).first()[0]
    )
    for batches_df in (
        staged_df.filter(~is_latest_batch),
        staged_df.filter(is_latest_batch),
    ):
        history.update(
            batches_df, dataset.table("dim_stock"), dataset.table("dim_sector")
        )
    return history.read()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table."""
    return star.table_counts(Dataset(spark, data_dir).star())


def _read_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("raw_prices")


def _write_staging_files(data: Dataset) -> str:
    staging_dir = create_scratch_folder(data.spark, "staging")
    land_deliveries(data.table("raw_prices"), staging_dir)
    return staging_dir


class _SimulatedOutageError(Exception):
    """Failure injected by ``load_restart`` to exercise recovery."""


@dataclass(frozen=True)
class _FailingAppendTable:
    """Table wrapper that delegates reads and raises on every append."""

    table: Table

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, df: DataFrame) -> int:
        raise _SimulatedOutageError
