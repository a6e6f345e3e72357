"""Tests that run queries on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from closebell.operators.fetching import feed_agreement
from closebell.operators.indicators import moving_averages
from closebell.plans.pages import build_page
from closebell.queries.catalog import all_queries
from closebell.schemas import DATE, DOUBLE, STRING, layout
from closebell.sources.dataset import Dataset
from tests.builders import (
    day,
    make_delivery_rows,
    make_df,
    history,
    money,
    make_staged_row,
    make_star,
    build_star_rows,
    collect_tuples,
    write_dataset,
)
from tests.comparison import assert_same_rows

# Daily returns in percent: A 10 and -10, B 30 and 0, C 0 and 20.
MARKET_BARS = [
    *history("A", [100, 110, 99], [100, 100, 1000]),
    *history("B", [20, 26, 26]),
    *history("C", [10, 10, 12], sector="Bank"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on a warehouse built from bars, plus any extra tables."""

    def run_query(name, bars, **tables):
        return all_queries()[name](
            spark, write_dataset(tmp_path, build_star_rows(bars) | tables)
        )

    return run_query


def split(ticker, day_offset, ratio):
    return ticker, datetime(2025, 1, 1 + day_offset), *[1.0] * 5, 1, 0.0, ratio


def test_feed_agreement_matches_identical_feeds_and_detects_mismatch(spark):
    def make_feed(*closes):
        rows = [("A", day(day_offset), close) for day_offset, close in closes]
        return make_df(spark, layout(ticker=STRING, date=DATE, close=DOUBLE), rows)

    left_df = make_feed((0, 10.0), (0, 12.0), (1, 20.0), (2, 30.0), (3, 40.0))
    right_df = make_feed((0, 12.0), (1, 20.5), (2, 30.01), (4, 50.0))
    assert collect_tuples(feed_agreement(left_df, left_df)) == [
        ("A", 4, 0, None, 0.0, 1)
    ]
    assert collect_tuples(feed_agreement(left_df, right_df)) == [
        ("A", 3, 1, day(1), 0.5, 1)
    ]


def test_splits_in_same_date_gap_are_matched_against_one_price_jump(run):
    closes = {"HALVED": [100, 50], "QUARTERED": [100, 25], "ADJUSTED": [100, 98]}
    bars = [
        bar
        for ticker, (before, after) in closes.items()
        for bar in history(ticker, [before, None, None, after])
    ]
    split_events = [
        split(ticker, day_offset, 2.0)
        for ticker in [*closes, "TWICE"]
        for day_offset in (1, 2)
    ]
    adjusted_df = run(
        "split_adjusted_prices",
        bars + history("TWICE", [100, 50, 25]),
        provider_bars=split_events,
    )
    assert sorted(collect_tuples(adjusted_df, "ticker", "split_factor", "close")) == [
        ("ADJUSTED", 1, 98),
        ("ADJUSTED", 1, 100),
        ("HALVED", 1, 50),
        ("HALVED", 2, 50),
        ("QUARTERED", 1, 25),
        ("QUARTERED", 4, 25),
        ("TWICE", 1, 25),
        ("TWICE", 2, 25),
        ("TWICE", 4, 25),
    ]


def test_false_split_jumps(run):
    bars = (
        history("DOWN", [100, 70])
        + history("LEVEL", [100, 71])
        + history("UP", [1, 0, 9])
    )
    split_events = [
        split("DOWN", 1, 2.0),
        split("LEVEL", 1, 2.0),
        split("UP", 1, 0.1),
        split("UP", 9, 2.0),
    ]
    assert sorted(
        collect_tuples(run("false_split_jumps", bars, provider_bars=split_events))
    ) == [
        ("DOWN", day(1), 2, 100, 70, True),
        ("LEVEL", day(1), 2, 100, 71, False),
        ("UP", day(1), 0.1, 1, 9, True),
    ]


def test_symbol_freshness(run):
    bars = (
        history("FRESH", [1, 1], start=523)
        + history("STALE", [1], start=495)
        + history("UNWATCHED", [1])
    )
    watchlist = [(ticker, "Tech") for ticker in ("FRESH", "STALE", "NEVER")]
    days_behind = collect_tuples(
        run("symbol_freshness", bars, watchlist=watchlist), "ticker", "days_behind"
    )
    assert days_behind == [("NEVER", None), ("STALE", 30), ("FRESH", 1)]


def test_ignored_corrections_and_load_summary(run):
    rows = make_delivery_rows(
        [
            make_staged_row(day(0), "A", 99),
            make_staged_row(day(1), "A", 20),
            make_staged_row(day(2), "A"),
            make_staged_row("bad", "A"),
        ],
        [
            make_staged_row(day(0), "A", 10),
            make_staged_row(day(1), "A", 21),
            make_staged_row(day(2), "A"),
            make_staged_row(day(0), "Z"),
        ],
    )
    corrections_df = run("ignored_corrections", history("A", [10, 20]), raw_prices=rows)
    assert collect_tuples(
        corrections_df, "date", "fields_changed", "stored_close", "staged_close"
    ) == [(day(1), 4, 20, 21)]
    assert run(
        "load_summary", history("A", [10, 20]), raw_prices=rows
    ).first().asDict() == dict(
        input_rows=8,
        sectors_seen=1,
        stocks_seen=2,
        rejected=1,
        skipped=1,
        attempted=6,
        inserted=1,
    )


def test_warehouse_audit(run):
    inverted_range_bar = history("B", [5], sector=None)[0]._replace(reach=money(-1))
    bars = [*history("A", [0, 1], [5, 0]), inverted_range_bar, *history("ORPHAN", [1])]
    stocks = [(1, "A", "", 1), (2, "B", "", None), (9, "IDLE", "", 1)]
    sectors = [(1, "Tech"), (2, "Void")]
    assert sorted(
        collect_tuples(
            run("warehouse_audit", bars, dim_stock=stocks, dim_sector=sectors)
        )
    ) == [
        ("inconsistent_range", 4, 1),
        ("nonpositive_price", 4, 1),
        ("nonpositive_volume", 4, 1),
        ("orphan_fact", 4, 1),
        ("sector_without_stocks", 2, 1),
        ("stock_without_facts", 3, 1),
        ("stock_without_sector", 3, 1),
    ]


def test_stock_screener(run):
    assert sorted(collect_tuples(run("stock_screener", MARKET_BARS))) == [
        ("A", "Tech", day(2), 99, 103, 103, 14.1421, 2.5, -1, 2),
        ("B", "Tech", day(2), 26, 24, 24, 21.2132, 1, 30, 1),
        ("C", "Bank", day(2), 12, 10.67, 10.67, 14.1421, 1, 20, 1),
    ]


def test_monthly_bars(run):
    monthly_df = run(
        "monthly_bars",
        history("A", [10, 14, 8, 9, 12], start=28) + history("A", [6], start=100),
    )
    assert sorted(collect_tuples(monthly_df)) == [
        ("A", day(0), 10, 14, 8, 8, 300, 3, None),
        ("A", day(31), 9, 12, 9, 12, 200, 2, 50),
        ("A", day(90), 6, 6, 6, 6, 100, 1, -50),
    ]


def test_market_breadth(run):
    assert sorted(
        collect_tuples(run("market_breadth", MARKET_BARS).filter("sector_name IS NULL"))
    ) == [
        (day(0), None, 3, 0, 0, 0, 0),
        (day(1), None, 3, 2, 0, 2, 0),
        (day(2), None, 3, 1, 1, 2, 1),
    ]


def test_sector_head_to_head_and_chained_index(run):
    assert_same_rows(
        run("sector_head_to_head", MARKET_BARS).collect(),
        [("Bank", "Tech", 2, 1, 1, -1.0)],
    )
    index_df = (
        run("chained_sector_index", MARKET_BARS)
        .filter("sector_name = 'Tech'")
        .drop("sector_name")
    )
    assert_same_rows(
        index_df.collect(),
        [(day(0), None, 100.0), (day(1), 20.0, 120.0), (day(2), -5.0, 114.0)],
    )


def test_volume_page_matches_individually_computed_sections(spark):
    page = build_page("volume_anomaly", make_star(spark, MARKET_BARS), ticker="A")
    sections = {name: collect_tuples(df) for name, df in page.sections().items()}
    assert sections == {
        name: collect_tuples(getattr(page, name)()) for name in page.SECTIONS
    }
    assert sections["detail"] == [(day(2), "A", "Tech", 1000, 400, 2.5)]


def test_spike_follow_through(run):
    follow_through_df = run(
        "spike_follow_through", history("A", [100, 110, 99, 198], [100, 100, 1000, 100])
    )
    assert_same_rows(
        follow_through_df.collect(),
        [("Tech", False, 1, 2, 0.0, 10.0), ("Tech", True, 1, 1, 100.0, 100.0)],
    )


def test_moving_averages_support_date_partitioned_facts(spark, tmp_path):
    star = make_star(spark, history("A", [10, 20, 60]))
    for name, df in star.tables().items():
        df.write.parquet(
            str(tmp_path / name), partitionBy="date" if name == "fact_prices" else None
        )
    averages_df = moving_averages(Dataset(spark, str(tmp_path)).panel())
    assert sorted(collect_tuples(averages_df, "date", "ma_20")) == [
        (day(0), 10),
        (day(1), 15),
        (day(2), 30),
    ]
