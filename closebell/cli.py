"""Ingest, load and report on daily share prices."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.operators.facts import get_stored_bars
from closebell.operators.star import Star, price_panel
from closebell.operators.symbols import symbol_universe
from closebell.plans.compaction import TARGET_FILE_BYTES, compact_facts
from closebell.plans.indicator_table import IndicatorTable
from closebell.plans.ingestion import IngestionReport, failed_tickers, run_ingestion
from closebell.plans.load import LAYOUTS, run_load, resolve_staging_layout
from closebell.plans.pages import PAGES, build_page
from closebell.plans.refresh import daily_refresh
from closebell.plans.restatement import restate_history
from closebell.plans.sector_history import SectorHistory
from closebell.plans.views import register_views, run_query
from closebell.queries.catalog import all_queries
from closebell.scratch import scratch_space
from closebell.session import build_session
from closebell.sources.database import Database
from closebell.sources.providers import (
    ClientProvider,
    ExportProvider,
    Provider,
    TableProvider,
)
from closebell.sources.tables import create_empty_df
from closebell.sources.warehouse import Warehouse
from closebell.streaming.alerts import SpikeAlerts
from closebell.streaming.boards import LatestBars, LiveIndicators, SectorCloses
from closebell.streaming.load import IncrementalLoad, LoadAudit

_DASHBOARDS = {
    "latest-bars": LatestBars,
    "sector-closes": SectorCloses,
    "indicators": LiveIndicators,
}
_MONITORS = {"load-audit": LoadAudit, "spike-alerts": SpikeAlerts}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_space(spark):
        return args.run(spark, args) or 0


def ingest(spark: SparkSession, args: Arguments) -> int:
    """Fetch the watchlist's last two years of bars and stage them as CSV."""
    watchlist = _read_input(spark, args.watchlist, schemas.WATCHLIST_SCHEMA)
    return _report_ingestion_status(
        run_ingestion(
            watchlist, _create_provider(spark, args), args.as_of, args.staging
        ),
        args.output,
    )


def failures(spark: SparkSession, args: Arguments) -> None:
    """List every symbol that failed in the latest ingestion."""
    _report_failures(failed_tickers(spark, args.staging), args.output)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load a staging folder into the warehouse."""
    run_load(
        spark,
        args.staging,
        _open_warehouse(spark, args),
        _read_companies(spark, args),
        args.layout,
    )


def refresh(spark: SparkSession, args: Arguments) -> int:
    """Ingest, load, and report where each stock stands."""
    universe = symbol_universe(
        _read_input(spark, args.watchlist, schemas.WATCHLIST_SCHEMA),
        _read_companies(spark, args),
    )
    report = daily_refresh(
        universe,
        _create_provider(spark, args),
        args.as_of,
        args.staging,
        _open_warehouse(spark, args),
    )
    _write_or_show({"standings": report.standings}, args.output)
    return _report_ingestion_status(report.ingestion, args.output)


def restate(spark: SparkSession, args: Arguments) -> None:
    """Write the price history to a new folder with the newest staged version of each bar."""
    layout = resolve_staging_layout(spark, args.staging, args.layout)
    staged = layout.read(spark, args.staging)
    restated = restate_history(
        staged,
        _load_star_schema(_open_warehouse(spark, args)),
        args.target,
        layout.order_by,
    )
    restated.groupBy("outcome").count().show()


def indicators(spark: SparkSession, args: Arguments) -> None:
    """Bring a stored table of moving averages and returns up to date with the warehouse."""
    changes = IndicatorTable(spark, args.table).catch_up(
        price_panel(_load_star_schema(_open_warehouse(spark, args)))
    )
    changes.groupBy("outcome").count().show()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the fact table into few files, arranged by year and stock."""
    compact_facts(spark, f"{args.warehouse}/fact_prices", args.file_mb << 20)


def sectors(spark: SparkSession, args: Arguments) -> None:
    """Record the sector moves in a folder of deliveries, and show each ticker's dated sectors."""
    star = _open_warehouse(spark, args).star()
    history = SectorHistory(spark, args.table)
    history.update(
        LAYOUTS["deliveries"].read(spark, args.landing), star.dim_stock, star.dim_sector
    )
    _write_or_show({"sector_history": history.read()}, args.output)


def page(spark: SparkSession, args: Arguments) -> None:
    """Produce all tables of a report page."""
    choices = _collect_options(
        args,
        ("ticker", "spikes_only"),
        (field.name for field in fields(PAGES[args.name])),
    )
    _write_or_show(
        build_page(
            args.name, _load_star_schema(_open_warehouse(spark, args)), **choices
        ).sections(),
        args.output,
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the warehouse's tables and views."""
    register_views(_load_star_schema(_open_warehouse(spark, args)))
    _write_or_show(
        {"result": run_query(spark, args.statement, dict(args.param), args.ticker)},
        args.output,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the ready-made queries on a warehouse or dataset folder."""
    function = all_queries()[args.name]
    offered = inspect.signature(function).parameters
    today = {"as_of": date.today()} if "as_of" in offered else {}
    choices = today | _collect_options(args, ("ticker", "as_of"), offered)
    if (
        "ticker" in offered
        and offered["ticker"].default is not None
        and args.ticker is None
    ):
        raise SystemExit(f"{args.name} is about one stock; name it with --ticker")
    _write_or_show({args.name: function(spark, args.data, **choices)}, args.output)


def follow(spark: SparkSession, args: Arguments) -> None:
    """Load deliveries into the warehouse as they land."""
    job = IncrementalLoad(
        _open_warehouse(spark, args), args.checkpoint, _read_companies(spark, args)
    )
    job.start(args.landing, args.every).awaitTermination()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current as deliveries land."""
    if args.history and args.table not in _MONITORS:
        raise SystemExit(
            f"{args.table} is built from the deliveries alone and takes no --history"
        )
    options = {}
    if args.history:
        history = _load_star_schema(Warehouse.at(spark, args.history))
        options["opening"] = get_stored_bars(history.fact_prices, history.dim_stock)
    job = {**_DASHBOARDS, **_MONITORS}[args.table](spark, args.state, **options)
    job.start(args.landing, args.every).awaitTermination()
    _write_or_show({args.table: job.read()}, args.output)


def _collect_options(
    args: Arguments, names: Iterable[str], offered: Iterable[str]
) -> dict[str, object]:
    chosen = {name: vars(args)[name] for name in names if vars(args)[name] is not None}
    if unsupported := chosen.keys() - set(offered):
        raise SystemExit(
            f"{args.name} offers no choice of {' or '.join(sorted(unsupported))}"
        )
    return chosen


def _read_input(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    if path is None:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, escape='"')
    return reader.parquet(path)


def _read_companies(spark: SparkSession, args: Arguments) -> DataFrame:
    return _read_input(spark, args.companies, schemas.COMPANY_NAMES_SCHEMA)


def _create_provider(spark: SparkSession, args: Arguments) -> Provider:
    if args.client:
        return ClientProvider(pkgutil.resolve_name(args.client))
    if args.exports:
        return ExportProvider(
            _read_input(spark, args.exports, schemas.PROVIDER_FILES_SCHEMA)
        )
    return TableProvider(
        spark.read.parquet(args.bars),
        _read_input(spark, args.errors, schemas.PROVIDER_ERRORS_SCHEMA),
    )


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    database = (
        Database(**json.loads(args.database.read_text())) if args.database else None
    )
    return Warehouse.at(spark, args.warehouse, database)


def _load_star_schema(warehouse: Warehouse) -> Star:
    star = warehouse.star()
    if star.dim_stock.isEmpty():
        raise SystemExit("nothing has been loaded into that warehouse")
    return star


def _report_ingestion_status(report: IngestionReport, output: str | None) -> int:
    _report_failures(report.failed_tickers(), output)
    return 0 if report.row_count else 1


def _report_failures(failed: DataFrame, output: str | None) -> None:
    if output:
        _write_or_show({"failed_tickers": failed}, output)
    else:
        for row in failed.toLocalIterator():
            print(f"failed: {row.ticker}: {row.message or 'request failed'}")


def _write_or_show(tables: Mapping[str, DataFrame], output: str | None) -> None:
    for name, table in tables.items():
        if output:
            table.write.parquet(f"{output}/{name}")
        else:
            print(name)
            table.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebell", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    command(ingest, _fetch_options, _output_options)
    command(load, _staging_options, _warehouse_options, _company_options)
    command(
        refresh, _fetch_options, _warehouse_options, _company_options, _output_options
    )

    options = command(failures, _output_options)
    options.add_argument(
        "--staging", required=True, help="folder that the ingestion staged into"
    )

    options = command(restate, _staging_options, _warehouse_options)
    options.add_argument(
        "--target", required=True, help="new folder for the restated fact table"
    )

    options = command(indicators, _warehouse_options)
    options.add_argument(
        "--table", required=True, help="folder of the indicator table, which may be new"
    )

    options = command(compact)
    options.add_argument("--warehouse", required=True, help="folder of the warehouse")
    options.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )

    options = command(sectors, _warehouse_options, _output_options)
    options.add_argument(
        "--landing", required=True, help="folder in which the deliveries land"
    )
    options.add_argument(
        "--table", required=True, help="folder of the sector history, which may be new"
    )

    options = command(page, _warehouse_options, _output_options)
    options.add_argument("name", choices=PAGES)
    options.add_argument("--ticker", help="one stock instead of all")
    options.add_argument(
        "--all-days",
        dest="spikes_only",
        action="store_false",
        default=None,
        help="not just spikes",
    )

    options = command(sql, _warehouse_options, _output_options)
    options.add_argument("statement", help="SQL, with :name for each parameter")
    options.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    options.add_argument(
        "--ticker",
        help="limit the per-stock views to this stock, so that only its bars are read",
    )

    options = command(query, _output_options)
    options.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    options.add_argument("--data", required=True, help="folder that holds the tables")
    options.add_argument("--ticker", help="the stock, for a query that takes one")
    options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day, for a query that takes one; default: today",
    )

    options = command(follow, _stream_options, _warehouse_options, _company_options)
    options.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )

    options = command(watch, _stream_options, _output_options)
    options.add_argument("table", choices=[*_DASHBOARDS, *_MONITORS])
    options.add_argument(
        "--state", required=True, help="folder for the live table and its checkpoint"
    )
    options.add_argument(
        "--history",
        help="warehouse whose bars count as held; watch a delivery before loading it",
    )
    return parser


def _fetch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--watchlist", required=True, help="Parquet or .csv with ticker and sector"
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--bars", help="Parquet table of as-traded bars with an adjusted close"
    )
    source.add_argument(
        "--exports", help="Parquet table of text exports: file_name, ticker, body"
    )
    source.add_argument(
        "--client", metavar="MODULE:FUNCTION", help="function of (ticker, start, end)"
    )
    parser.add_argument(
        "--errors",
        help="failed requests that go with --bars: ticker, failed_at, message",
    )
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    parser.add_argument("--staging", required=True, help="folder whose CSV is replaced")


def _staging_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--staging", required=True, help="folder of staging CSV")
    parser.add_argument("--layout", choices=LAYOUTS, default="files")


def _warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--database",
        type=Path,
        help="JSON with a JDBC url and properties, to keep the tables there",
    )


def _company_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--companies", help="Parquet or .csv with ticker and company")


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder in which the deliveries land"
    )
    parser.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the results here as Parquet instead of printing their first rows",
    )
