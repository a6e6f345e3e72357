"""End-to-end CLI tests, from watchlist ingestion to reports."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from closebell.cli import main
from closebell.plans.indicator_table import IndicatorTable
from closebell.plans.ingestion import get_fetch_log
from closebell.schemas import (
    PROVIDER_BARS_SCHEMA,
    PROVIDER_ERRORS_SCHEMA,
    RAW_PRICES_SCHEMA,
)
from closebell.sources.staging import land_deliveries
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    make_arrow_table,
    day,
    make_delivery_rows,
    make_df,
    make_staged_row,
    collect_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@name`` to a path under ``tmp_path``."""

    def run_command(command, *extra_args):
        return main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )

    return run_command


@pytest.fixture
def output(spark, tmp_path):
    return lambda name, *columns: sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / name)), *columns)
    )


@pytest.fixture
def fetch_options(tmp_path):
    (tmp_path / "watchlist.csv").write_text('ticker,sector\nA,"Oil, Gas"\nB,Tech\n')
    bars = [
        ("A", datetime(2025, 1, n), *[10.0 * n] * 5, 100, 0.0, 0.0) for n in (1, 2, 3)
    ]
    pq.write_table(
        make_arrow_table(PROVIDER_BARS_SCHEMA, bars), tmp_path / "bars.parquet"
    )
    return "--watchlist @watchlist.csv --bars @bars.parquet --staging @staging"


def test_ingest_load_and_report(run, output, fetch_options, tmp_path, capsys):
    (tmp_path / "names.csv").write_text("ticker,company\nA,Alpha\n")
    assert run(f"ingest {fetch_options} --as-of 2025-01-03") == 0
    assert (
        run("load --staging @staging --warehouse @warehouse --companies @names.csv")
        == 0
    )

    run("page overview --warehouse @warehouse --output @overview")
    assert output("overview/stocks") == [("A", "Oil, Gas", 10.0, 20.0, 100.0, 100.0)]
    statement = "SELECT company_name, max(ma_20) FROM vw_moving_averages WHERE ticker = :t GROUP BY ALL"
    run("sql --warehouse @warehouse --param t A --output @sql", statement)
    assert output("sql/result") == [("Alpha", 15.0)]
    run("query stock_directory --data @warehouse")
    assert "A — Alpha" in capsys.readouterr().out
    run("query stock_ma_series --data @warehouse --ticker A --output @query")
    assert output("query/stock_ma_series", "ma_20") == [(10,), (15,)]


def test_query_accepts_as_of_date_and_enforces_required_ticker(run, output, sample_dir):
    run(
        f"query symbol_freshness --data {sample_dir} --as-of 2026-05-26 --output @query"
    )
    assert (date(2026, 5, 25), 1) in [
        row[2:] for row in output("query/symbol_freshness")
    ]
    with pytest.raises(SystemExit, match="name it with --ticker"):
        run(f"query stock_ma_series --data {sample_dir}")


def test_ingest_then_load_matches_refresh_and_both_report_all_failures(
    spark, run, output, tmp_path, capsys
):
    failed_tickers = sorted(f"F{i}" for i in range(40))
    (tmp_path / "watchlist.csv").write_text(
        "ticker,sector\n"
        + "".join(f"{ticker},Tech\n" for ticker in ["A", *failed_tickers])
    )
    bar_versions = [
        ("A", datetime(2025, 1, 2, hour), *[close] * 5, 100, 0.0, 0.0)
        for hour, close in ((0, 9.0), (5, 8.0))
    ]
    pq.write_table(
        make_arrow_table(PROVIDER_BARS_SCHEMA, bar_versions), tmp_path / "bars"
    )
    pq.write_table(
        make_arrow_table(
            PROVIDER_ERRORS_SCHEMA,
            [(ticker, None, "timeout") for ticker in failed_tickers],
        ),
        tmp_path / "errors",
    )
    options = "--watchlist @watchlist.csv --bars @bars --errors @errors --staging @staging --as-of 2025-01-03"

    run(f"ingest {options}")
    assert capsys.readouterr().out.splitlines() == [
        f"failed: {ticker}: timeout" for ticker in failed_tickers
    ]
    run("load --staging @staging --warehouse @stepwise")
    run(f"refresh {options} --warehouse @at_once --output @out")
    for warehouse_name in ("stepwise", "at_once"):
        assert collect_tuples(
            Warehouse.at(spark, str(tmp_path / warehouse_name)).fact_prices.read(),
            "close",
        ) == [(8,)]
    assert output("out/failed_tickers", "ticker") == [
        (ticker,) for ticker in failed_tickers
    ]
    run("failures --staging @staging --output @later")
    assert output("later/failed_tickers", "ticker", "message") == [
        (ticker, "timeout") for ticker in failed_tickers
    ]
    assert (
        get_fetch_log(spark, str(tmp_path / "staging"))
        .read()
        .filter("status = 'failed'")
        .count()
        == 80
    )


def test_refresh_is_idempotent(spark, run, output, fetch_options, tmp_path):
    for output_name in ("first", "second"):
        assert (
            run(
                f"refresh {fetch_options} --as-of 2025-01-04 --warehouse @warehouse --output @{output_name}"
            )
            == 0
        )
        assert output(f"{output_name}/standings") == [
            ("A", "A", "Oil, Gas", 3, day(2), 30.0, 20.0, 20.0)
        ]
    assert Warehouse.at(spark, str(tmp_path / "warehouse")).fact_prices.commits() == [0]
    assert spark.table("vw_daily_returns").count() == 3


def test_refresh_fails_when_no_rows_are_fetched(run, fetch_options):
    assert (
        run(f"refresh {fetch_options} --as-of 2020-01-01 --warehouse @warehouse") == 1
    )


def test_commands_process_landed_deliveries(spark, run, output, tmp_path):
    rows = make_delivery_rows(
        [make_staged_row(day(1), "A", 10)],
        [make_staged_row(day(1), "A", 11), make_staged_row(day(2), "A", 12)],
    )
    land_deliveries(make_df(spark, RAW_PRICES_SCHEMA, rows), str(tmp_path / "landing"))
    run("follow --landing @landing --warehouse @warehouse --checkpoint @checkpoint")
    run(
        "watch load-audit --landing @landing --state @audit --history @warehouse --output @out"
    )
    assert output("out/load-audit", "input_rows", "conflicts") == [(1, 1), (2, 2)]
    run("compact --warehouse @warehouse")
    assert output("warehouse/fact_prices", "year", "close") == [(2025, 10), (2025, 12)]
    run(
        "sectors --landing @landing --warehouse @warehouse --table @sectors --output @out"
    )
    assert output("out/sector_history") == [("A", 1, "Tech", None, None, True)]
    run("indicators --warehouse @warehouse --table @indicators")
    assert sorted(
        collect_tuples(
            IndicatorTable(spark, str(tmp_path / "indicators")).read(), "ma_20"
        )
    ) == [(10,), (11,)]
    run(
        "restate --staging @landing --layout deliveries --warehouse @warehouse --target @restated"
    )
    assert output("restated", "close", "outcome") == [(11, "updated"), (12, "kept")]


def test_page_rejects_unsupported_options(run):
    with pytest.raises(SystemExit, match="no choice of ticker"):
        run("page overview --warehouse @warehouse --ticker A")
