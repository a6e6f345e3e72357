"""Tests for star schema loads, history restatement and incremental indicator refresh."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from closebell.operators.numbering import with_surrogate_ids
from closebell.operators.quality import key_audit
from closebell.operators.star import prices_by_natural_key
from closebell.operators.validation import validate_rows
from closebell.plans.indicator_table import IndicatorTable
from closebell.plans.load import PriceCounts, load_prices, run_load
from closebell.plans.restatement import restate_history
from closebell.queries import expected_sql, loading
from closebell.schemas import COMPANY_NAMES_SCHEMA, RAW_PRICES_SCHEMA, STAGING_COLUMNS
from closebell.sources.dataset import Dataset
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.warehouse import Warehouse
from tests.awkward import HEADER
from tests.builders import (
    day,
    make_delivery_rows,
    make_df,
    history,
    make_panel,
    make_staged_row,
    make_star,
    collect_tuples,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb


def write_staging_files(staging_dir, *files):
    staging_dir.mkdir()
    for index, rows in enumerate(files):
        (staging_dir / f"{index}.csv").write_text(
            "\n".join([HEADER, *(",".join(row) for row in rows)])
        )
    return str(staging_dir)


def read_warehouse_tables(warehouse):
    tables = {**warehouse.star().tables(), "quarantine": warehouse.quarantine.read()}
    return {
        name: sorted(collect_tuples(table), key=repr) for name, table in tables.items()
    }


def assert_ids_above_existing(new_ids, existing_ids):
    assert len(set(new_ids)) == len(new_ids) > 0
    assert min(new_ids) > max(existing_ids)


def test_load_keeps_first_valid_record_and_is_idempotent(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    companies_df = make_df(spark, COMPANY_NAMES_SCHEMA, [("AAA", "Alpha")])
    run_load(
        spark,
        write_staging_files(
            tmp_path / "monday", [make_staged_row(day(5), "AAA", 108.9)]
        ),
        warehouse_dir,
        companies_df,
    )
    first_file = [
        make_staged_row(day(5), "AAA", 999, sector="Auto"),
        make_staged_row(day(1), "AAA", ""),
        make_staged_row(day(1), "AAA", 55, "100.9"),
        make_staged_row(day(1), "AAA", 1),
        make_staged_row("2025-02-30", "DDD", sector="Bank"),
    ]
    second_file = [
        make_staged_row(day(1), "AAA", 2),
        make_staged_row(day(1), "DDD", 3),
        make_staged_row(day(1), ""),
        ("cut", "off"),
    ]
    staging_dir = write_staging_files(tmp_path / "tuesday", first_file, second_file)

    report = run_load(spark, staging_dir, warehouse_dir, companies_df)

    warehouse = Warehouse.at(spark, warehouse_dir)
    prices = collect_tuples(
        prices_by_natural_key(warehouse.star()),
        "ticker",
        "date",
        "company",
        "sector_name",
        "close",
        "volume",
    )
    assert [(*row[:4], float(row[4]), row[5]) for row in sorted(prices)] == [
        ("AAA", day(1), "Alpha", "Tech", 55, 100),
        ("AAA", day(5), "Alpha", "Tech", 108.9, 100),
        ("DDD", day(1), "DDD", "Bank", 3, 100),
    ]
    error_counts = {"open": 1, "date": 1, "ticker": 1, "malformed_line": 1}
    assert report.prices == PriceCounts(
        input_rows=9,
        skipped=2,
        rejected=2,
        attempted=5,
        inserted=2,
        faults=error_counts,
    )
    assert (report.new_sectors, report.new_stocks) == (2, 1)
    assert report.table_counts == {"dim_sector": 3, "dim_stock": 2, "fact_prices": 3}
    invalid_date_df = warehouse.quarantine.read().filter("bad_field = 'date'")
    assert collect_tuples(invalid_date_df, "bad_value", *STAGING_COLUMNS) == [
        ("2025-02-30", *first_file[-1])
    ]

    tables_before = read_warehouse_tables(warehouse)
    rerun_report = run_load(spark, staging_dir, warehouse_dir, companies_df)
    assert rerun_report == replace(
        report, new_sectors=0, new_stocks=0, prices=replace(report.prices, inserted=0)
    )
    assert read_warehouse_tables(warehouse) == tables_before


def test_reload_inserts_late_arriving_bar_without_duplicating_quarantined_rows(
    spark, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    companies_df = make_df(spark, COMPANY_NAMES_SCHEMA, [])
    staging_dir = write_staging_files(
        tmp_path / "staging",
        [make_staged_row(day(0), "AAA"), make_staged_row("soon", "AAA")],
    )
    run_load(spark, staging_dir, warehouse_dir, companies_df)
    (tmp_path / "staging" / "+.csv").write_text(
        "\n".join([HEADER, *[",".join(make_staged_row(day(-730), "AAA"))] * 9])
    )
    assert (
        run_load(spark, staging_dir, warehouse_dir, companies_df).prices.inserted == 1
    )
    assert collect_tuples(
        Warehouse.at(spark, warehouse_dir).quarantine.read(), "origin"
    ) == [('{"file_name":"0.csv","line_id":2}',)]


def test_prices_of_unseeded_tickers_are_skipped(spark, tmp_path):
    warehouse = Warehouse.branch(make_star(spark, history("AAA", [1])), str(tmp_path))
    validated_df = validate_rows(
        make_df(
            spark,
            RAW_PRICES_SCHEMA,
            make_delivery_rows([make_staged_row(day(1), "ZZZ")]),
        )
    )
    assert load_prices(validated_df, warehouse, DELIVERY_ORDER) == PriceCounts(
        1, 1, 0, 0, 0, {}
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_seed_sectors(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    conn = connect_duckdb(data_dir)
    existing_ids = dict(
        conn.sql("SELECT sector_name, sector_id FROM dim_sector").fetchall()
    )
    staged_names = {
        name for (name,) in conn.sql("SELECT sector FROM raw_prices").fetchall() if name
    }
    sectors = loading.seed_sectors(spark, data_dir).collect()
    assert sorted(row.sector_name for row in sectors) == sorted(
        staged_names | existing_ids.keys()
    )
    assert {
        row.sector_name: row.sector_id for row in sectors if not row.is_new
    } == existing_ids
    assert_ids_above_existing(
        [row.sector_id for row in sectors if row.is_new], existing_ids.values()
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_seed_stocks(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    conn = connect_duckdb(data_dir)
    existing_stocks = conn.sql(
        "SELECT ticker, stock_id, company, sector_name FROM dim_stock NATURAL LEFT JOIN dim_sector"
    )
    expected = {ticker: (*rest, False) for ticker, *rest in existing_stocks.fetchall()}
    company_names = dict(conn.sql("FROM company_names").fetchall())
    for ticker, sector in conn.sql(
        "SELECT ticker, sector FROM raw_prices ORDER BY batch_date, line_id"
    ).fetchall():
        if ticker:
            expected.setdefault(
                ticker, (None, company_names.get(ticker, ticker), sector or None, True)
            )

    stocks = loading.seed_stocks(spark, data_dir).collect()
    without_new_ids = [
        (row.ticker, None if row.is_new else row.stock_id, *row[2:]) for row in stocks
    ]
    assert_same_rows(
        without_new_ids, [(ticker, *rest) for ticker, rest in expected.items()]
    )
    assert_ids_above_existing(
        *(
            [row.stock_id for row in stocks if row.is_new == is_new]
            for is_new in (True, False)
        )
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_load_prices(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    star = Dataset(spark, data_dir).star()
    inserted_df = loading.load_prices(spark, data_dir)
    known_stocks_sql = (
        f"FROM ({expected_sql('incremental_load')}) SEMI JOIN dim_stock USING (ticker)"
    )
    assert_matches_sql(
        prices_by_natural_key(replace(star, fact_prices=inserted_df)),
        data_dir,
        known_stocks_sql,
    )
    assert_ids_above_existing(
        collect_tuples(inserted_df, "price_id"),
        collect_tuples(star.fact_prices.select("price_id")),
    )


def test_new_ids_exceed_orphaned_foreign_keys(spark, tmp_path):
    star = make_star(spark, history("AAA", [1]))
    orphaned_id = F.lit(10**12)
    star_with_orphans = replace(
        star,
        dim_stock=star.dim_stock.withColumn("sector_id", orphaned_id),
        fact_prices=star.fact_prices.withColumn("stock_id", orphaned_id),
    )
    warehouse = Warehouse.branch(star_with_orphans, str(tmp_path / "warehouse"))
    staging_dir = write_staging_files(
        tmp_path / "staging", [make_staged_row(day(1), "NEW", sector="Fresh")]
    )
    run_load(spark, staging_dir, warehouse, make_df(spark, COMPANY_NAMES_SCHEMA, []))
    (stock,) = warehouse.dim_stock.added.read().collect()
    assert min(stock.stock_id, stock.sector_id) > 10**12


def test_key_audit_detects_duplicate_keys_from_concurrent_writes(spark):
    star = make_star(spark, history("AAA", [1, 2]))
    duplicated_df = star.fact_prices.union(
        star.fact_prices.withColumn("price_id", F.lit(99))
    )
    violations_df = key_audit(replace(star, fact_prices=duplicated_df)).filter(
        "violations > 0"
    )
    assert sorted(collect_tuples(violations_df)) == [
        ("fact_prices(price_id)", 4, 1),
        ("fact_prices(stock_id, date)", 4, 2),
    ]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    def summarize_ids(num_partitions):
        df = (
            spark.range(200_000)
            .repartition(num_partitions)
            .withColumn("lead", F.col("id") % 70_000)
        )
        with_ids_df = with_surrogate_ids(df, "new_id", F.lit(5), ["lead", "id"])
        return with_ids_df.agg(
            F.count_distinct("new_id"), F.min("new_id") > 5, F.bit_xor(F.xxhash64("*"))
        ).first()

    assert summarize_ids(3) == summarize_ids(7)
    assert summarize_ids(3)[:2] == (200_000, True)


def test_restatement_is_idempotent_and_never_overwrites_a_table(spark, tmp_path):
    star = make_star(spark, history("AAA", [10, 20]))
    rows = make_delivery_rows(
        [make_staged_row(day(n), "AAA", 1) for n in (0, 1, 2)],
        [make_staged_row(day(0), "AAA", 10)],
    )
    staged_df = make_df(spark, RAW_PRICES_SCHEMA, rows)
    first_df, rerun_df, other_path_df = (
        restate_history(staged_df, star, str(tmp_path / name), DELIVERY_ORDER)
        for name in "aab"
    )
    assert (
        sorted(collect_tuples(first_df))
        == sorted(collect_tuples(rerun_df))
        == sorted(collect_tuples(other_path_df))
    )
    restated = collect_tuples(first_df.orderBy("date"), "price_id", "close", "outcome")
    assert restated == [
        (2, 10, "kept"),
        (1, 1, "updated"),
        (restated[2][0], 1, "inserted"),
    ]
    assert restated[2][0] > 2
    with pytest.raises(FileExistsError):
        restate_history(
            make_df(spark, RAW_PRICES_SCHEMA, rows[:1]),
            star,
            str(tmp_path / "a"),
            DELIVERY_ORDER,
        )


def test_incremental_indicator_refresh_matches_full_recomputation(spark, tmp_path):
    bars = (
        history("AAA", (100 + n * n % 37 for n in range(300)))
        + history("BBB", range(1, 9))
        + history("CCC", [4])
    )
    late_bars = [bars[n] for n in (0, 120, 130, 299, -1)]
    existing_df = make_panel(spark, [bar for bar in bars if bar not in late_bars])
    late_df = make_panel(spark, late_bars)
    table, recomputed_table = (
        IndicatorTable(spark, str(tmp_path / name)) for name in "ab"
    )
    recomputed_table.build(make_panel(spark, bars))
    table.build(existing_df)

    changes = table.catch_up(make_panel(spark, bars)).collect()

    assert_same_rows(table.read().collect(), recomputed_table.read().collect())
    assert sum(row.outcome == "inserted" for row in changes) == len(late_bars)
    assert not [
        row for row in changes if row.ticker == "BBB" or day(50) <= row.date < day(120)
    ]
    assert table.refresh(existing_df, late_df).isEmpty()


def test_refresh_with_new_dates_does_not_scan_price_history(spark, tmp_path):
    bars = history("AAA", range(1, 201))
    table = IndicatorTable(spark, str(tmp_path))
    table.build(make_panel(spark, bars[:-1]))
    fail_on_read_df = make_panel(spark, bars[:-1]).filter(
        F.raise_error("the history was read").isNull()
    )
    changes_df = table.refresh(
        fail_on_read_df, make_panel(spark, bars[-1:] + history("NEW", [7]))
    )
    assert sorted(collect_tuples(changes_df, "ticker", "ma_20", "ma_50")) == [
        ("AAA", 190.5, 175.5),
        ("NEW", 7, 7),
    ]
