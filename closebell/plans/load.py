"""The load job: load staging CSV into the star schema.

Loads are insert-only: the first write wins and stored rows are never updated. Each step appends only the
rows missing from its table in a single commit, so an interrupted load can be completed by rerunning it.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators import dimensions, facts
from closebell.operators.joins import prune_by_date_ranges
from closebell.operators.star import table_counts
from closebell.operators.validation import validate_rows, rejected_rows, valid_rows
from closebell.schemas import QUARANTINE_SCHEMA
from closebell.scratch import stored
from closebell.sources.staging import (
    DELIVERY_ORDER,
    FILE_ORDER,
    is_raw_csv_output,
    read_deliveries,
    read_fetched_csv,
    read_raw_csv,
)
from closebell.sources.tables import Table, conform_to_schema
from closebell.sources.untidy import read_untidy_csv
from closebell.sources.warehouse import Warehouse, open_warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingLayout:
    """The reader for a staging folder and the columns that define its rows' arrival order."""

    read: Callable[[SparkSession, str], DataFrame]
    order_by: tuple[str, ...]


LAYOUTS = {
    "files": StagingLayout(read_raw_csv, FILE_ORDER),
    "untidy": StagingLayout(read_untidy_csv, FILE_ORDER),
    "deliveries": StagingLayout(read_deliveries, DELIVERY_ORDER),
}
# A parallel fetch writes rows in nondeterministic order, so duplicates are resolved by value.
_FETCHED_LAYOUT = StagingLayout(read_fetched_csv, ())


@dataclass(frozen=True)
class PriceCounts:
    """Row counts for a price load. Each input row is skipped (no known ticker), rejected (invalid) or attempted.

    ``faults`` counts invalid input by cause: an invalid field, a malformed line or a rejected file.
    A malformed line or rejected file counts as one skipped row.
    """

    input_rows: int
    skipped: int
    rejected: int
    attempted: int
    inserted: int
    faults: dict[str, int]


@dataclass(frozen=True)
class InsertCounts:
    """The number of rows a load inserted into each table."""

    new_sectors: int
    new_stocks: int
    prices: PriceCounts


@dataclass(frozen=True)
class LoadReport(InsertCounts):
    """Insert counts, plus the row counts of the three tables after the load."""

    table_counts: dict[str, int]


def resolve_staging_layout(
    spark: SparkSession, staging: str, name: str
) -> StagingLayout:
    """Look up ``name`` in ``LAYOUTS``, unless ingestion wrote the folder: its duplicates are always resolved by value."""
    requested_layout = LAYOUTS[name]
    return _FETCHED_LAYOUT if is_raw_csv_output(spark, staging) else requested_layout


def run_load(
    spark: SparkSession,
    staging: str,
    warehouse: Warehouse | str,
    companies: DataFrame,
    layout: str = "files",
) -> LoadReport:
    """Load a staging folder in one of the ``LAYOUTS`` into a warehouse, given as an instance or a location."""
    staging_layout = resolve_staging_layout(spark, staging, layout)
    return load_rows(
        staging_layout.read(spark, staging),
        open_warehouse(spark, warehouse),
        companies,
        staging_layout.order_by,
    )


def load_rows(
    staged: DataFrame,
    warehouse: Warehouse,
    companies: DataFrame,
    order_by: Sequence[str],
) -> LoadReport:
    """Run ``append_rows`` and report the resulting table row counts for verification."""
    report = LoadReport(
        **vars(append_rows(staged, warehouse, companies, order_by)),
        table_counts=count_table_rows(warehouse)
    )
    log.info("rows stored: %s", report.table_counts)
    return report


def append_rows(
    staged: DataFrame,
    warehouse: Warehouse,
    companies: DataFrame,
    order_by: Sequence[str],
) -> InsertCounts:
    """Validate raw staged rows, append the new sectors, stocks and prices, and quarantine invalid rows."""
    with stored(validate_rows(staged), "checked") as checked:
        return append_validated_rows(checked, warehouse, companies, order_by)


@contextmanager
def summarised_facts(
    checked: DataFrame, warehouse: Warehouse
) -> Iterator[facts.FactSummary | None]:
    """Yield a summary of the stored facts, so that successive batches of ``checked`` load without rescanning them.

    Yields ``None`` if several stocks share a ticker, since a bar may then exist for one and be new for another.
    """
    dim_stock = warehouse.dim_stock.read().dropna(subset="ticker")
    fact_prices = warehouse.fact_prices.read()
    if not dim_stock.groupBy("ticker").count().filter("count > 1").isEmpty():
        yield None
        return
    min_date, max_date = checked.agg(F.min("date"), F.max("date")).first()
    with stored(
        facts.held_days(
            fact_prices.filter(F.col("date").between(min_date, max_date)), dim_stock
        ),
        "held-days",
    ) as loaded_days:
        yield facts.FactSummary(loaded_days, facts.HighestIds.of(fact_prices))


def append_validated_rows(
    checked: DataFrame,
    warehouse: Warehouse,
    companies: DataFrame,
    order_by: Sequence[str],
    summary: facts.FactSummary | None = None,
) -> InsertCounts:
    """Like ``append_rows``, but for the materialized output of ``validate_rows`` and optionally its ``summarised_facts``."""
    with stored(
        dimensions.summarize_symbol_arrivals(checked, order_by), "sightings"
    ) as symbol_arrivals:
        fact_prices = warehouse.fact_prices.read()
        max_ids = (
            summary.highest_ids(fact_prices)
            if summary
            else facts.HighestIds.of(fact_prices)
        )
        new_sectors = seed_sectors(symbol_arrivals, warehouse)
        new_stocks = seed_stocks(
            symbol_arrivals, warehouse, companies, order_by, max_ids
        )
        price_counts = load_prices(checked, warehouse, order_by, max_ids, summary)
        if price_counts.faults:
            quarantine_rejects(checked, warehouse.quarantine, order_by)
    insert_counts = InsertCounts(new_sectors, new_stocks, price_counts)
    log.info("%s", insert_counts)
    return insert_counts


def seed_sectors(symbol_arrivals: DataFrame, warehouse: Warehouse) -> int:
    """Append the new sectors from ``dimensions.summarize_symbol_arrivals`` and return the number inserted."""
    dim_sector = warehouse.dim_sector
    return dim_sector.append(
        dimensions.new_sectors(
            symbol_arrivals, dim_sector.read(), warehouse.dim_stock.read()
        )
    )


def seed_stocks(
    symbol_arrivals: DataFrame,
    warehouse: Warehouse,
    companies: DataFrame,
    order_by: Sequence[str],
    max_ids: facts.HighestIds | None = None,
) -> int:
    """Append the new tickers and return the number inserted. Must run after ``seed_sectors``."""
    star = warehouse.star()
    stocks = dimensions.get_first_sectors(symbol_arrivals, order_by)
    max_ids = max_ids or facts.HighestIds.of(star.fact_prices)
    return warehouse.dim_stock.append(
        dimensions.new_stocks(stocks, companies, star, max_ids.stock_id)
    )


def load_prices(
    checked: DataFrame,
    warehouse: Warehouse,
    order_by: Sequence[str],
    max_ids: facts.HighestIds | None = None,
    summary: facts.FactSummary | None = None,
) -> PriceCounts:
    """Append the first valid row for each known stock and day not yet stored, including late-arriving rows."""
    dim_stock = warehouse.dim_stock.read()
    fact_prices = warehouse.fact_prices.read()
    inserted = 0
    with stored(facts.staged_tickers(checked, dim_stock), "staged-tickers") as tickers:
        validation_stats = facts.summarize_validation(tickers).collect()
        loadable_stats = next(
            (
                stats
                for stats in validation_stats
                if stats.is_known and not stats.bad_field
            ),
            None,
        )
        if loadable_stats:
            # The date bounds let the scan skip files outside the staged date range.
            existing_facts = fact_prices.filter(
                F.col("date").between(
                    loadable_stats.first_date, loadable_stats.last_date
                )
            )
            incoming = valid_rows(checked)
            if summary:
                incoming, existing_facts = facts.filter_unloaded_rows(
                    incoming, summary.held_days
                ), summary.later_facts(existing_facts)
            else:
                existing_facts = prune_by_date_ranges(
                    existing_facts, valid_rows(tickers), "stock_id"
                )
            bars = dimensions.resolve_stock_ids(
                facts.deduplicate_keep_first(incoming, order_by), dim_stock
            )
            max_price_id = F.lit((max_ids or facts.HighestIds.of(fact_prices)).price_id)
            inserted = warehouse.fact_prices.append(
                facts.build_fact_rows(
                    facts.unstored_bars(bars, existing_facts), max_price_id
                )
            )

    fault_counts = Counter()
    for stats in validation_stats:
        if stats.bad_field:
            fault_counts[stats.bad_field] += stats.rows
    return PriceCounts(
        input_rows=sum(stats.rows for stats in validation_stats),
        skipped=sum(stats.rows for stats in validation_stats if not stats.is_known),
        rejected=sum(
            stats.rows
            for stats in validation_stats
            if stats.is_known and stats.bad_field
        ),
        attempted=loadable_stats.rows if loadable_stats else 0,
        inserted=inserted,
        faults=dict(fault_counts),
    )


def quarantine_rejects(
    checked: DataFrame, quarantine: Table, order_by: Sequence[str]
) -> int:
    """Append invalid rows and their origin to the quarantine table, skipping those an earlier run already wrote."""
    origin = F.to_json(F.struct(*order_by)) if order_by else F.lit(None)
    rejects = conform_to_schema(
        rejected_rows(checked).withColumn("origin", origin), QUARANTINE_SCHEMA
    )
    return quarantine.append(rejects.exceptAll(quarantine.read()))


def count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each of the three star schema tables."""
    return dict(table_counts(warehouse.star()).collect())
