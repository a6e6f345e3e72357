"""Compact the small files that daily loads leave in the fact table."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from closebell.schemas import FACT_PRICES_SCHEMA, layout
from closebell.sources.folders import (
    pending_output_folder,
    exists,
    history_folder,
    list_folder,
    publish,
    archive_path,
    swap_in,
)
from closebell.sources.tables import AppendOnlyFolderTable

log = logging.getLogger(__name__)

COMPACTED_FACTS_SCHEMA = StructType([*FACT_PRICES_SCHEMA, *layout(year=IntegerType())])
TARGET_FILE_BYTES = 256 << 20

# Approximate row size in a large Parquet file. Existing file sizes are a poor estimate: small files are mostly footer.
_BYTES_PER_FACT = 28


@dataclass(frozen=True)
class CompactionReport:
    """Data file and row counts before and after compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def compact_facts(
    spark: SparkSession, location: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite the fact table at ``location``, partitioned by year, into files of roughly the target size.

    Within a year, each file holds a distinct range of stocks sorted by stock and date, so a single-stock scan
    skips nearly all files. Rows are unchanged, and later loads append as usual.

    The new files are swapped in only if the row count and checksum match, and the old files are archived in the
    ``history_folder``. If a run is killed between those two renames, the next run recovers from it.
    """
    if target_file_bytes < 1:
        raise ValueError(f"a file needs a positive size, not {target_file_bytes}")
    _finalize_or_rollback_swap(spark, location)
    if not exists(spark, location):
        raise FileNotFoundError(f"there is no table at {location}")
    listing_before = list_folder(spark, location)
    facts = AppendOnlyFolderTable(spark, location, FACT_PRICES_SCHEMA).read()
    stats_before = _compute_fact_stats(facts)
    if stats_before.id_count < stats_before.row_count:
        raise ValueError(
            f"{location} has rows without a price_id, so it is not a fact table"
        )

    with pending_output_folder(spark, history_folder(location)) as temp_path:
        _write_by_year(
            facts,
            temp_path,
            math.ceil(stats_before.row_count * _BYTES_PER_FACT / target_file_bytes),
        )
        compacted = AppendOnlyFolderTable(spark, temp_path, FACT_PRICES_SCHEMA).read()
        stats_after = _compute_fact_stats(compacted)
        if (
            stats_after != stats_before
            or list_folder(spark, location) != listing_before
        ):
            raise RuntimeError(
                f"{location} changed while it was compacted, and is left as it is"
            )
        files_before = len(facts.inputFiles())
        files_after = len(compacted.inputFiles())
        swap_in(spark, temp_path, location, _outgoing_path(location))
    _finalize_or_rollback_swap(spark, location)

    report = CompactionReport(
        files_before, stats_before.row_count, files_after, stats_after.row_count
    )
    log.info("%s", report)
    return report


def _write_by_year(facts: DataFrame, folder: str, file_count: int) -> None:
    partitioned = facts.withColumn("year", F.year("date")).repartitionByRange(
        max(file_count, 1), "year", "stock_id"
    )
    partitioned.sortWithinPartitions(
        "year", "stock_id", "date", "price_id"
    ).write.parquet(folder, partitionBy="year")


def _compute_fact_stats(facts: DataFrame) -> Row:
    checksum = F.sum(F.xxhash64(*FACT_PRICES_SCHEMA.names).cast("decimal(38,0)"))
    return facts.agg(
        F.count("*").alias("row_count"), F.count("price_id").alias("id_count"), checksum
    ).first()


def _outgoing_path(location: str) -> str:
    return f"{history_folder(location)}/outgoing"


def _finalize_or_rollback_swap(spark: SparkSession, location: str) -> None:
    """Archive the old table if its replacement is in place; otherwise restore it."""
    if exists(spark, _outgoing_path(location)):
        publish(
            spark,
            _outgoing_path(location),
            archive_path(location) if exists(spark, location) else location,
        )
