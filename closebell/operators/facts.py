"""Derive inserts and updates for the price fact table from staged rows.

Staged data can contain many duplicates and be heavily skewed toward one ticker. Rows are therefore
deduplicated by ticker and date, starting with a map-side partial aggregation, before any join other
than the lookup of their ticker's already loaded dates.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.arithmetic import total
from closebell.functions.day_sets import day_bitmask, day_block_index, is_day_missing
from closebell.functions.parsing import blank_to_null
from closebell.operators.dimensions import resolve_stock_ids
from closebell.operators.numbering import max_across_tables, with_surrogate_ids
from closebell.operators.validation import validate_rows
from closebell.schemas import BAR_KEY, OHLCV_COLUMNS, FACT_PRICES_SCHEMA

FACT_KEY = ["stock_id", "date"]


class HighestIds(NamedTuple):
    """The maximum ids in the fact table, floored at 0."""

    stock_id: int
    price_id: int

    @classmethod
    def of(cls, fact_prices: DataFrame) -> "HighestIds":
        """Compute both maximum ids in a single scan."""
        return cls(
            *fact_prices.agg(
                *(F.greatest(F.max(name), F.lit(0)) for name in cls._fields)
            ).first()
        )


class FactSummary(NamedTuple):
    """A snapshot of the fact table's loaded dates and maximum ids, taken before a series of loads and reused by each."""

    held_days: DataFrame
    used: HighestIds

    def later_facts(self, fact_prices: DataFrame) -> DataFrame:
        """Return the facts loaded since the snapshot. Their ids are higher, so the scan skips older files."""
        return fact_prices.filter(F.col("price_id") > self.used.price_id)

    def highest_ids(self, fact_prices: DataFrame) -> HighestIds:
        """Return the current ``HighestIds``, including facts loaded since the snapshot."""
        return HighestIds(
            *map(max, self.used, HighestIds.of(self.later_facts(fact_prices)))
        )


def deduplicate_keep_first(
    valid_rows: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str] = OHLCV_COLUMNS,
) -> DataFrame:
    """Keep the first row per ticker and date in arrival order, breaking ties by the smallest ``value_cols``."""
    return _deduplicate_bars(valid_rows, [*order_by, *value_cols], F.min)


def deduplicate_keep_latest(
    valid_rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per ticker and date in arrival order."""
    return _deduplicate_bars(valid_rows, [*order_by, *OHLCV_COLUMNS], F.max)


def get_stored_bars(fact_prices: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Return the facts with their ticker, dropping those of unknown stocks."""
    return fact_prices.join(dim_stock.select("stock_id", "ticker"), "stock_id")


def find_new_bars(bars: DataFrame, existing_bars: DataFrame) -> DataFrame:
    """Return the ``bars`` whose ticker and date are not in ``existing_bars``."""
    return bars.join(existing_bars, list(BAR_KEY), "left_anti")


def held_days(fact_prices: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Build each ticker's loaded-date bitmaps (``held_days``) for ``filter_unloaded_rows``. Tickers must be unique."""
    bitmaps_by_block = F.map_from_entries(
        F.collect_list(F.struct("block", "held_days"))
    )
    return (
        get_stored_bars(_build_date_bitmaps(fact_prices), dim_stock)
        .groupBy("ticker")
        .agg(bitmaps_by_block.alias("held_days"))
    )


def filter_unloaded_rows(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the ``rows`` whose date is not in their ticker's ``held_days``, with the other columns of ``tickers``.

    ``held_days`` maps date blocks to bitmaps. No sort is needed, so this cheaply removes most duplicates.
    The join uses a dedicated join key so that adaptive query execution can split a skewed ticker's partition.
    """
    join_key = F.col("ticker").cast("binary")
    loaded_dates = (
        tickers.withColumn("ticker_key", join_key).drop("ticker").hint("shuffle_hash")
    )
    joined = rows.withColumn("ticker_key", join_key).join(
        loaded_dates, "ticker_key", "left"
    )
    is_unloaded = is_day_missing(
        F.try_element_at("held_days", day_block_index("date")), "date"
    )
    return joined.filter(is_unloaded).drop("ticker_key", "held_days")


def unstored_bars(bars: DataFrame, fact_prices: DataFrame) -> DataFrame:
    """Return the ``bars`` whose ``stock_id`` and date are not in the fact table.

    Facts are aggregated map-side into one bitmap per stock and 64-day block, and only those rows are shuffled, once.
    """
    with_blocks = bars.withColumn("block", day_block_index("date"))
    joined = with_blocks.join(
        _build_date_bitmaps(fact_prices), ["stock_id", "block"], "left"
    )
    return joined.filter(is_day_missing(F.col("held_days"), "date")).select(
        *bars.columns
    )


def build_fact_rows(bars: DataFrame, id_offset: Column) -> DataFrame:
    """Convert bars with a ``stock_id`` to fact rows with ids above ``id_offset``, clustered by stock for data skipping."""
    return (
        with_surrogate_ids(bars, "price_id", id_offset, FACT_KEY)
        .select(*FACT_PRICES_SCHEMA.names)
        .sortWithinPartitions(*FACT_KEY)
    )


def staged_tickers(validated: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Return the row count and date range per ticker and ``bad_field``, with the ``stock_id`` of known tickers."""
    ticker_stats = validated.groupBy("ticker", "bad_field").agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return ticker_stats.join(dim_stock.select("ticker", "stock_id"), "ticker", "left")


def summarize_validation(ticker_stats: DataFrame) -> DataFrame:
    """Aggregate the output of ``staged_tickers`` by ``bad_field`` and by whether the ticker ``is_known``."""
    return ticker_stats.groupBy(
        "bad_field", F.col("stock_id").isNotNull().alias("is_known")
    ).agg(
        F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def load_summary(
    staged: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Dry-run a price load and return a single summary row that accounts for every staged row.

    Rows with unknown or missing tickers are skipped whether or not they are valid. Stored and staged
    bars are unioned and aggregated together, which avoids joining the two largest tables.
    """
    valid_date = F.when(F.col("bad_field").isNull(), F.col("date")).alias("date")
    staged_keys = validate_rows(staged).select(
        "ticker", valid_date, F.lit(False).alias("is_stored")
    )
    stored_keys = get_stored_bars(fact_prices, dim_stock).select(
        *BAR_KEY, F.lit(True).alias("is_stored")
    )
    daily_counts = (
        staged_keys.unionByName(stored_keys)
        .groupBy(*BAR_KEY)
        .agg(
            F.count_if(~F.col("is_stored")).alias("rows"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    is_valid = F.col("date").isNotNull()
    row_count = F.col("rows")
    valid_count = F.col("valid_rows")
    ticker_counts = (
        daily_counts.filter(row_count > 0)
        .groupBy("ticker")
        .agg(
            total(row_count).alias("rows"),
            total(F.when(is_valid, row_count)).alias("valid_rows"),
            F.count_if(is_valid & ~F.col("is_stored")).alias("new_days"),
        )
    )
    is_known = F.col("stock_id").isNotNull()
    summary = ticker_counts.join(dim_stock, "ticker", "left").agg(
        total(row_count).alias("input_rows"),
        F.count("ticker").alias("stocks_seen"),
        total(F.when(is_known, row_count - valid_count)).alias("rejected"),
        total(F.when(~is_known, row_count)).alias("skipped"),
        total(F.when(is_known, valid_count)).alias("attempted"),
        total(F.when(is_known, F.col("new_days"))).alias("inserted"),
    )
    sector_count = staged.agg(F.count_distinct(blank_to_null(F.col("sector")))).scalar()
    return summary.select(
        "input_rows", sector_count.alias("sectors_seen"), *summary.columns[1:]
    )


def ignored_corrections(
    latest_bars: DataFrame, dim_stock: DataFrame, fact_prices: DataFrame
) -> DataFrame:
    """Return the corrections a first-write-wins load ignores: ``deduplicate_keep_latest`` bars that differ from the facts."""
    stored = fact_prices.select(*FACT_KEY, F.struct(*OHLCV_COLUMNS).alias("stored"))
    fields_changed = sum(
        (F.col(name) != F.col("stored")[name]).cast("int") for name in OHLCV_COLUMNS
    )
    joined = resolve_stock_ids(latest_bars, dim_stock).join(stored, FACT_KEY)
    return joined.filter(fields_changed > 0).select(
        *(name for name in latest_bars.columns if name not in OHLCV_COLUMNS),
        fields_changed.alias("fields_changed"),
        F.col("stored.close").alias("stored_close"),
        F.col("close").alias("staged_close"),
        F.col("stored.volume").alias("stored_volume"),
        F.col("volume").alias("staged_volume"),
    )


def upsert_facts(latest_bars: DataFrame, fact_prices: DataFrame) -> DataFrame:
    """Upsert ``latest_bars`` into the facts on ``stock_id`` and date, preserving existing ids.

    ``outcome`` indicates whether a row was ``kept``, ``updated`` or ``inserted``.
    """
    staged = latest_bars.select(*FACT_KEY, F.struct(*OHLCV_COLUMNS).alias("staged"))
    merged = fact_prices.join(staged, FACT_KEY, "left").select(
        "price_id",
        *FACT_KEY,
        *(
            F.coalesce(F.col("staged")[name], name).alias(name)
            for name in OHLCV_COLUMNS
        ),
        F.when(F.col("staged") != F.struct(*OHLCV_COLUMNS), "updated")
        .otherwise("kept")
        .alias("outcome"),
    )
    inserted = build_fact_rows(
        latest_bars.join(fact_prices, FACT_KEY, "left_anti"),
        max_across_tables("price_id", fact_prices),
    )
    return merged.unionByName(inserted.withColumn("outcome", F.lit("inserted")))


def _build_date_bitmaps(fact_prices: DataFrame) -> DataFrame:
    blocks = fact_prices.groupBy("stock_id", day_block_index("date").alias("block"))
    return blocks.agg(F.bit_or(day_bitmask("date")).alias("held_days"))


def _deduplicate_bars(
    valid_rows: DataFrame, columns: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    version = agg_func(F.struct(*columns)).alias("version")
    return valid_rows.groupBy(*BAR_KEY).agg(version).select(*BAR_KEY, "version.*")
