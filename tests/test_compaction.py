"""Tests for fact table compaction."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell.plans import compaction
from closebell.plans.compaction import CompactionReport, compact_facts
from closebell.plans.load import load_rows
from closebell.schemas import (
    COMPANY_NAMES_SCHEMA,
    FACT_PRICES_SCHEMA,
    RAW_PRICES_SCHEMA,
)
from closebell.sources.folders import publish
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    day,
    make_delivery_rows,
    make_df,
    history,
    make_staged_row,
    make_star,
    collect_tuples,
)

# Six days spanning a year boundary, with one duplicate (ticker, date) key.
BARS = [
    bar for ticker in "ABCDEFGH" for bar in history(ticker, range(6), start=-3)
] + history("A", [9])


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose fact table is partitioned by date."""
    warehouse = Warehouse.at(spark, str(tmp_path))
    star_schema = make_star(spark, BARS)
    warehouse.dim_sector.append(star_schema.dim_sector)
    warehouse.dim_stock.append(star_schema.dim_stock)
    star_schema.fact_prices.coalesce(1).write.parquet(
        warehouse.fact_prices.path, partitionBy="date"
    )
    return warehouse


def read_sorted_facts(warehouse):
    return sorted(collect_tuples(warehouse.fact_prices.read()))


def test_files_are_sorted_range_partitioned_by_stock_and_follow_target_size(
    spark, warehouse
):
    table_path = warehouse.fact_prices.path
    rows_before = read_sorted_facts(warehouse)
    report = compact_facts(spark, table_path, target_file_bytes=300)
    assert (report.files_before, report.rows_before, report.rows_after) == (6, 49, 49)
    partition_dirs = sorted(
        path for path in Path(table_path).iterdir() if path.is_dir()
    )
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        "year=2024",
        "year=2025",
    ]
    for partition_dir in partition_dirs:
        file_rows = (
            pq.read_table(path).to_pylist() for path in partition_dir.glob("*.parquet")
        )
        file_keys = sorted(
            [(row["stock_id"], row["date"]) for row in rows] for rows in file_rows
        )
        assert len(file_keys) > 1 and all(keys == sorted(keys) for keys in file_keys)
        assert all(
            prev[-1][0] < curr[0][0] for prev, curr in zip(file_keys, file_keys[1:])
        )
    assert compact_facts(spark, table_path) == CompactionReport(
        report.files_after, 49, 2, 49
    )
    assert read_sorted_facts(warehouse) == rows_before


def test_load_after_compaction_inserts_only_new_rows(spark, warehouse):
    rows_before = read_sorted_facts(warehouse)
    compact_facts(spark, warehouse.fact_prices.path)
    staged_df = make_df(
        spark,
        RAW_PRICES_SCHEMA,
        make_delivery_rows(
            [make_staged_row(day(2), "B", 70), make_staged_row(day(3), "B", 80)]
        ),
    )
    load_rows(
        staged_df, warehouse, make_df(spark, COMPANY_NAMES_SCHEMA, []), DELIVERY_ORDER
    )
    assert compact_facts(spark, warehouse.fact_prices.path).files_after == 2
    *existing_rows, new_row = read_sorted_facts(warehouse)
    assert existing_rows == rows_before and new_row[1:4] == (2, day(3), 80)


def test_failed_write_leaves_table_unchanged(spark, warehouse, monkeypatch):
    def fail_after_partial_write(facts_df, output_dir, file_count):
        facts_df.limit(20).write.parquet(output_dir)
        raise OSError("disk full")

    rows_before = read_sorted_facts(warehouse)
    monkeypatch.setattr(compaction, "_write_by_year", fail_after_partial_write)
    with pytest.raises(OSError, match="disk full"):
        compact_facts(spark, warehouse.fact_prices.path)
    assert read_sorted_facts(warehouse) == rows_before


def test_concurrently_appended_rows_are_not_lost(spark, warehouse, monkeypatch):
    write_by_year = compaction._write_by_year
    new_row = (99, *read_sorted_facts(warehouse)[0][1:])

    def write_with_concurrent_append(*args):
        warehouse.fact_prices.append(make_df(spark, FACT_PRICES_SCHEMA, [new_row]))
        write_by_year(*args)

    monkeypatch.setattr(compaction, "_write_by_year", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="changed while"):
        compact_facts(spark, warehouse.fact_prices.path)
    assert read_sorted_facts(warehouse)[49:] == [new_row]


def test_next_run_recovers_from_crash_between_renames(spark, warehouse, monkeypatch):
    def crash_mid_swap(spark, draft, target, keep_as):
        publish(spark, target, keep_as)
        raise SystemExit

    rows_before = read_sorted_facts(warehouse)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(compaction, "swap_in", crash_mid_swap)
        compact_facts(spark, warehouse.fact_prices.path)
    compact_facts(spark, warehouse.fact_prices.path)
    assert read_sorted_facts(warehouse) == rows_before


def test_rejects_non_fact_table_and_missing_paths(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="not a fact table"):
        compact_facts(spark, warehouse.dim_stock.path)
    with pytest.raises(FileNotFoundError):
        compact_facts(spark, str(tmp_path / "missing"))
