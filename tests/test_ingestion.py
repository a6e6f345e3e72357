"""Tests for ingesting provider data into staging."""

import math
from datetime import date, datetime

import pandas as pd
import pytest

from closebell.operators import bars
from closebell.operators.symbols import universe_from_mappings
from closebell.plans.ingestion import failed_tickers, run_ingestion
from closebell.schemas import (
    DOUBLE,
    PROVIDER_BARS_SCHEMA,
    PROVIDER_ERRORS_SCHEMA,
    PROVIDER_FILES_SCHEMA,
    STAGING_COLUMNS,
    STRING,
    layout,
)
from closebell.sources.providers import ClientProvider, ExportProvider, TableProvider
from closebell.sources.staging import read_raw_csv
from tests.awkward import HEADER
from tests.builders import make_df, collect_tuples
from tests.comparison import assert_same_rows

AS_OF = date(2026, 6, 10)


def client(responses, call_log_path=None):
    def download(ticker, start, end):
        if call_log_path:
            with open(call_log_path, "a") as log:
                log.write(f"{ticker} {start} {end}\n")
        if isinstance(responses[ticker], Exception):
            raise responses[ticker]
        return responses[ticker]

    return ClientProvider(download, connections=3)


def ingest(spark, tickers, provider, staging_dir):
    universe = universe_from_mappings(spark, dict.fromkeys(tickers, "Tech"), {})
    return run_ingestion(universe, provider, AS_OF, str(staging_dir))


def test_universe_defaults_company_name_to_ticker(spark):
    universe = universe_from_mappings(
        spark, {"A": "Tech", "B": "Bank"}, {"A": "Alpha", "b": "Wrong", "C": "Unused"}
    )
    assert sorted(collect_tuples(universe)) == [
        ("A", "Tech", "Alpha"),
        ("B", "Bank", "B"),
    ]


def test_client_responses_are_normalized_and_failures_isolated(spark, tmp_path):
    multi_index_pdf = pd.DataFrame(
        [[0.125, 1.015, 2.675, math.nan, 2**60 + 1, 0.5]],
        index=pd.DatetimeIndex(["2025-06-03"], tz="Asia/Kolkata", name="Date"),
        columns=pd.MultiIndex.from_product(
            [["Open", "High", "Low", "Close", "Volume", "Dividends"], ["LEVELS"]]
        ),
    )
    boundary_dates = ["2024-06-09", "2024-06-10", "2026-06-09", "2026-06-10"]
    responses = {
        "LEVELS": multi_index_pdf,
        "TRADED": pd.DataFrame(
            {"Date": boundary_dates, "Open": 98, "Close": 100.0, "Adj Close": 50.0}
        ),
        "EMPTY": pd.DataFrame(),
        "NOTHING": None,
        "BROKEN": TimeoutError("no answer"),
    }
    staging_dir = tmp_path / "staging"
    call_log_path = tmp_path / "calls.txt"
    started_at = datetime.now()
    report = ingest(spark, responses, client(responses, call_log_path), staging_dir)

    assert_same_rows(
        collect_tuples(read_raw_csv(spark, str(staging_dir)), *STAGING_COLUMNS),
        [
            (
                "2025-06-03",
                "LEVELS",
                "Tech",
                "0.12",
                "1.01",
                "2.68",
                None,
                str(2**60 + 1),
            ),
            ("2024-06-10", "TRADED", "Tech", "49.0", None, None, "50.0", None),
            ("2026-06-09", "TRADED", "Tech", "49.0", None, None, "50.0", None),
        ],
    )
    assert all(
        path.read_text().startswith(f"{HEADER}\n") for path in staging_dir.glob("*.csv")
    )
    status = dict(collect_tuples(report.status, "ticker", "status"))
    assert status == {
        "LEVELS": "ok",
        "TRADED": "ok",
        "EMPTY": "empty",
        "NOTHING": "empty",
        "BROKEN": "failed",
    }
    [(ticker, sector, failed_at, message)] = collect_tuples(report.failed_tickers())
    assert (ticker, sector, message) == ("BROKEN", "Tech", "TimeoutError: no answer")
    assert started_at <= failed_at <= datetime.now()
    assert (report.configured_stocks, report.row_count, report.stocks_saved) == (
        5,
        3,
        2,
    )
    assert (report.first_date, report.last_date) == (
        date(2024, 6, 10),
        date(2026, 6, 9),
    )
    assert sorted(call_log_path.read_text().splitlines()) == [
        f"{ticker} 2024-06-10 2026-06-10" for ticker in sorted(responses)
    ]


def test_staging_is_overwritten_unless_no_rows_are_fetched(spark, tmp_path):
    provider = ExportProvider(
        make_df(
            spark,
            PROVIDER_FILES_SCHEMA,
            [(t, t, "Date,Close\n2025-01-02,1.239") for t in "AB"],
        )
    )
    row_counts = [
        ingest(spark, [ticker], provider, tmp_path).row_count for ticker in "ABC"
    ]
    assert row_counts == [1, 1, 0]
    assert collect_tuples(read_raw_csv(spark, str(tmp_path)), "ticker", "close") == [
        ("B", "1.24")
    ]


def test_failed_tickers_returns_latest_error_per_ticker_from_last_run(spark, tmp_path):
    early = datetime(2026, 6, 10, 6)
    late = datetime(2026, 6, 10, 7)
    special_chars_message = 'Zeit "aus"\nspäter'
    errors = [
        ("A", early, "Early"),
        ("A", late, None),
        ("A", late, "again"),
        *[("A", late, special_chars_message)] * 2,
    ]
    errors += [
        ("B", early, "timeout"),
        ("B", late, None),
        ("UNWATCHED", late, "timeout"),
    ]
    provider = TableProvider(
        make_df(spark, PROVIDER_BARS_SCHEMA, []),
        make_df(spark, PROVIDER_ERRORS_SCHEMA, errors),
    )
    failure_a = ("A", "Tech", late, special_chars_message)
    failure_b = ("B", "Tech", late, None)
    for tickers, expected in [
        ("ABC", [failure_a, failure_b]),
        ("C", []),
        ("B", [failure_b]),
        ("", []),
    ]:
        ingest(spark, tickers, provider, tmp_path / "staging")
        assert (
            collect_tuples(failed_tickers(spark, str(tmp_path / "staging"))) == expected
        )


def test_normalize_columns_renames_fills_and_drops(spark):
    schema = layout(
        **{
            "Ticker": STRING,
            "Date": STRING,
            "Adj Close": DOUBLE,
            "CLOSE": STRING,
            "Div. Yield": DOUBLE,
        }
    )
    df = make_df(spark, schema, [("A", "2024-06-03 00:00:00+05:30", 1.0, "2", 3.0)])
    assert collect_tuples(bars.normalize_columns(df)) == [
        ("A", datetime(2024, 6, 3), None, None, None, 2.0, 1.0, None)
    ]


@pytest.mark.parametrize("feeds", [1, 3])
def test_union_bars_preserves_duplicates(spark, feeds):
    close_df, open_df = (
        make_df(spark, layout(**{name: DOUBLE}), [(1.0,)]) for name in ("close", "open")
    )
    assert (
        collect_tuples(bars.union_bars(open_df, *[close_df] * feeds))
        == [(1.0, None)] + [(None, 1.0)] * feeds
    )
