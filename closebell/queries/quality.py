"""Data quality queries that audit the warehouse and reconcile it with the feeds and staging data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.parsing import blank_to_null
from closebell.operators import bars, facts, fetching, quality, sketches, splits, star
from closebell.operators.validation import coerce_prices
from closebell.queries import AS_OF
from closebell.scratch import materialize
from closebell.sources.dataset import Dataset
from closebell.sources.exports import parse_exports
from closebell.sources.staging import DELIVERY_ORDER


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and implausible bars."""
    return quality.warehouse_audit(Dataset(spark, data_dir).star())


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that duplicate a unique key."""
    return quality.key_audit(Dataset(spark, data_dir).star())


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's price history."""
    return quality.trading_gaps(Dataset(spark, data_dir).panel())


def false_split_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's stock splits, flagging those that left a false jump in the stored prices."""
    dataset = Dataset(spark, data_dir)
    announced_splits_df = splits.announced_splits(dataset.table("provider_bars"))
    return splits.false_split_jumps(
        announced_splits_df, dataset.table("dim_stock"), dataset.table("fact_prices")
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored prices, corrected for false jumps caused by unadjusted splits."""
    dataset = Dataset(spark, data_dir)
    tables = dataset.table("dim_stock"), dataset.table("fact_prices")
    unadjusted_splits_df = splits.unadjusted_splits(
        splits.announced_splits(dataset.table("provider_bars")), *tables
    )
    return splits.split_adjusted_prices(
        materialize(unadjusted_splits_df, "unadjusted-splits"), *tables
    )


def symbol_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report how stale each watchlist symbol's stored prices are on ``as_of``."""
    dataset = Dataset(spark, data_dir)
    return fetching.symbol_freshness(
        dataset.table("watchlist"),
        dataset.table("dim_stock"),
        dataset.table("fact_prices"),
        as_of,
    )


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's adjusted closes between the provider's table and its text exports."""
    dataset = Dataset(spark, data_dir)
    feeds = bars.adjust_prices(dataset.table("provider_bars")), parse_exports(
        dataset.table("provider_files")
    )
    return fetching.feed_agreement(*map(bars.clean_bars, feeds))


def attach_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged row to its stock's stored sector and flag sector mismatches."""
    dataset = Dataset(spark, data_dir)
    joined_df = star.attach_sector(
        dataset.table("raw_prices"),
        dataset.table("dim_stock"),
        dataset.table("dim_sector"),
    )
    staged_sector = blank_to_null(F.col("sector"))
    sector_differs = F.coalesce(
        staged_sector != F.col("sector_name"), F.lit(False)
    ).alias("sector_differs")
    return joined_df.select(
        "line_id",
        "ticker",
        staged_sector.alias("staged_sector"),
        "sector_name",
        sector_differs,
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars that differ from their latest staged version."""
    dataset = Dataset(spark, data_dir)
    latest_df = facts.deduplicate_keep_latest(
        coerce_prices(dataset.table("raw_prices")), DELIVERY_ORDER
    ).drop("line_id")
    return facts.ignored_corrections(
        latest_df, dataset.table("dim_stock"), dataset.table("fact_prices")
    )


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and bars in each delivery."""
    return sketches.approx_staging_profile(Dataset(spark, data_dir).table("raw_prices"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: tickers that account for at least 1% of the staged rows."""
    return sketches.approx_heavy_tickers(Dataset(spark, data_dir).table("raw_prices"))
