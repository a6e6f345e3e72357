"""Queries for ingesting provider data into staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import bars, fetching, symbols
from closebell.plans import ingestion
from closebell.queries import AS_OF
from closebell.schemas import PRICE_COLUMNS, STAGED_BARS_SCHEMA, STAGING_COLUMNS
from closebell.scratch import create_scratch_folder
from closebell.sources import staging, untidy
from closebell.sources.dataset import Dataset
from closebell.sources.exports import parse_exports
from closebell.sources.tables import conform_to_schema


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist symbols with their sector and company name."""
    dataset = Dataset(spark, data_dir)
    return symbols.symbol_universe(
        dataset.table("watchlist"), dataset.table("company_names")
    )


def fetch_bars(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Fetch adjusted bars for the watchlist, with one error row per failed symbol."""
    error_message = F.when(
        F.col("failure").isNotNull(),
        F.coalesce("failure.message", F.lit("request failed")),
    )
    return _fetch_watchlist_bars(spark, data_dir, as_of).select(
        *STAGING_COLUMNS, error_message.alias("error")
    )


def fetch_status(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report whether the fetch for each watchlist symbol returned bars, was empty or failed."""
    return _get_fetch_status(spark, data_dir, as_of).select(
        "ticker", "sector", "status", "bar_count"
    )


def ingestion_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a one-row summary of an ingestion run's requests and results."""
    return fetching.ingestion_summary(_get_fetch_status(spark, data_dir, as_of))


def run_ingestion(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Stage the last two years of watchlist bars as CSV and return the staged rows."""
    dataset = Dataset(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "staging")
    ingestion.run_ingestion(
        dataset.table("watchlist"), dataset.provider(), as_of, staging_dir
    )
    return conform_to_schema(
        staging.read_fetched_csv(spark, staging_dir), STAGED_BARS_SCHEMA
    )


def failed_tickers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Stage the watchlist bars and return the persisted list of failed symbols, each with its last error."""
    dataset = Dataset(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "staging")
    ingestion.run_ingestion(
        dataset.table("watchlist"), dataset.provider(), as_of, staging_dir
    )
    return ingestion.failed_tickers(spark, staging_dir)


def lookback(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the last two years of provider bars for all symbols."""
    return bars.lookback(_read_provider_bars(spark, data_dir), as_of)


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the provider's entire history for splits and dividends, without rounding."""
    return bars.adjust_prices(_read_provider_bars(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unadjusted provider bars with timestamps converted to dates and prices rounded to cents."""
    return bars.clean_bars(_read_provider_bars(spark, data_dir).drop("adj_close"))


def tag_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the watchlist sector to each provider bar."""
    return symbols.tag_bars(
        _read_provider_bars(spark, data_dir),
        Dataset(spark, data_dir).table("watchlist"),
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the provider's text exports into a common schema, regardless of their headers."""
    return parse_exports(Dataset(spark, data_dir).table("provider_files"))


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both provider feeds by column name and tag each row with its feed and sector."""
    bars_df = _read_provider_bars(spark, data_dir).withColumns(
        {"feed": F.lit("bars"), "date": F.col("date").cast("date")}
    )
    exports_df = normalize_columns(spark, data_dir).withColumn("feed", F.lit("files"))
    tagged_df = symbols.tag_bars(
        bars.union_bars(bars_df, exports_df),
        Dataset(spark, data_dir).table("watchlist"),
    )
    return tagged_df.select(
        "feed", "ticker", "sector", "date", *PRICE_COLUMNS, "adj_close", "volume"
    )


def read_raw_csv(
    spark: SparkSession, data_dir: str, faults_folder: str | None = None
) -> DataFrame:
    """Parse the raw staging files, mapping fields to the staging columns by header name.

    Rejected files and malformed rows are quarantined in ``faults_folder``, by default a new folder whose path is logged.
    """
    staged_df = untidy.parse_staging_files(
        Dataset(spark, data_dir).table("staging_files")
    )
    well_formed_df = untidy.quarantine_invalid_rows(
        staged_df, faults_folder or f"{create_scratch_folder(spark, 'staging')}/faults"
    )
    return well_formed_df.select("file_name", *STAGING_COLUMNS)


def staging_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected files and malformed rows that ``read_raw_csv`` quarantines."""
    return untidy.filter_rejected_rows(
        untidy.parse_staging_files(Dataset(spark, data_dir).table("staging_files"))
    )


def _read_provider_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.normalize_columns(Dataset(spark, data_dir).table("provider_bars"))


def _fetch_watchlist_bars(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return ingestion.fetch_bars(dataset.table("watchlist"), dataset.provider(), as_of)


def _get_fetch_status(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return fetching.fetch_status(
        Dataset(spark, data_dir).table("watchlist"),
        _fetch_watchlist_bars(spark, data_dir, as_of),
    )
