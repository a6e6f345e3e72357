"""Tests for views and report pages, using a small price panel with hand-calculated results."""

from datetime import date

import pytest

from closebell.operators import indicators, market_reports, sector_reports
from closebell.operators.star import price_panel, table_counts
from closebell.plans.pages import build_page
from closebell.plans.views import VIEWS, register_views, run_query
from tests.builders import Bar, history, money, make_panel, make_star, collect_tuples

THURSDAY, FRIDAY, MONDAY, TUESDAY = (
    date(2024, 6, day_of_month) for day_of_month in (6, 7, 10, 11)
)

# Inputs: ticker, date, close, volume.
# Expected: moving average, daily return, volatility, average volume, volume ratio, spike flag.
EXPECTED_INDICATORS = [
    ("AAA", THURSDAY, 100.00, 100, 100.00, None, None, 100, 1.00, False),
    ("AAA", FRIDAY, 110.00, 100, 105.00, 10.0, None, 100, 1.00, False),
    ("AAA", MONDAY, 99.00, 1000, 103.00, -10.0, 14.1421, 400, 2.50, True),
    ("AAA", TUESDAY, 108.90, 100, 104.48, 10.0, 11.5470, 325, 0.31, False),
    ("BBB", THURSDAY, 50.00, 0, 50.00, None, None, 0, None, False),
    ("BBB", FRIDAY, 50.01, 0, 50.01, 0.02, None, 0, None, False),
    ("BBB", TUESDAY, 60.00, 5, 53.34, 19.976, 14.1110, 2, 3.00, True),
    ("CCC", THURSDAY, 200.00, 100, 200.00, None, None, 100, 1.00, False),
    ("CCC", FRIDAY, 190.00, 100, 195.00, -5.0, None, 100, 1.00, False),
    ("CCC", MONDAY, 190.00, 400, 193.33, 0.0, 3.5355, 200, 2.00, False),
    ("CCC", TUESDAY, 209.00, 50, 197.25, 10.0, 7.6376, 163, 0.31, False),
]


@pytest.fixture(scope="module")
def star(spark):
    sectors = {"AAA": "Tech", "BBB": "Tech", "CCC": "Bank"}
    return make_star(
        spark,
        [
            Bar(row[0], sectors[row[0]], row[1], money(row[2]), row[3])
            for row in EXPECTED_INDICATORS
        ],
    )


def collect_sorted_bars(df, *columns):
    return collect_tuples(df.orderBy("ticker", "date"), *columns)


def collect_page_sections(name, star, **options):
    return {
        section: collect_tuples(df)
        for section, df in build_page(name, star, **options).sections().items()
    }


def test_per_bar_views(star):
    panel = price_panel(star)
    assert collect_sorted_bars(indicators.moving_averages(panel), "ma_20", "ma_50") == [
        (row[4], row[4]) for row in EXPECTED_INDICATORS
    ]
    assert collect_sorted_bars(indicators.daily_returns(panel), "daily_return_pct") == [
        row[5:6] for row in EXPECTED_INDICATORS
    ]
    assert collect_sorted_bars(
        indicators.rolling_volatility(panel), "volatility_30d"
    ) == [row[6:7] for row in EXPECTED_INDICATORS]
    volumes = collect_sorted_bars(
        indicators.volume_anomaly(panel),
        "avg_volume_20d",
        "volume_ratio",
        "is_volume_spike",
    )
    assert volumes == [row[7:] for row in EXPECTED_INDICATORS]


def test_sector_performance(star):
    tech_df = (
        indicators.sector_performance(price_panel(star))
        .filter("sector_name = 'Tech'")
        .drop("sector_name")
    )
    assert collect_tuples(tech_df) == [
        (THURSDAY, 2, None, 75.00),
        (FRIDAY, 2, 5.01, 80.01),
        (MONDAY, 1, -10.0, 99.00),
        (TUESDAY, 2, 14.988, 84.45),
    ]


def test_table_counts(star):
    assert dict(table_counts(star).collect()) == {
        "dim_sector": 2,
        "dim_stock": 3,
        "fact_prices": 11,
    }


def test_overview_page(star):
    sections = collect_page_sections("overview", star)
    assert sections["headline"] == [
        (3, 2, THURSDAY, TUESDAY, "2024-06-06 → 2024-06-11")
    ]
    assert [row[:2] for row in sections["sector_returns"]] == [
        ("Tech", pytest.approx(14.45)),
        ("Bank", 4.5),
    ]
    assert [(row[0], row[4]) for row in sections["stocks"]] == [
        ("BBB", 20.0),
        ("AAA", 8.9),
        ("CCC", 4.5),
    ]


def test_stock_detail_page_for_one_ticker(star):
    sections = collect_page_sections("stock_detail", star, ticker="AAA")
    assert [row[2] for row in sections["directory"]] == [
        "AAA — AAA Ltd",
        "BBB — BBB Ltd",
        "CCC — CCC Ltd",
    ]
    assert sorted(sections["indicators"]) == [
        (*row[:3], row[4], *row[4:7]) for row in EXPECTED_INDICATORS[:4]
    ]
    assert sorted((row[1], row[4]) for row in sections["histogram"]) == [
        (1, 1),
        (60, 2),
    ]
    assert build_page("stock_detail", star, ticker="aaa").indicators().isEmpty()


def test_sector_compare_page(star):
    sections = collect_page_sections("sector_compare", star)
    assert [round(row[3], 4) for row in sections["index"][4:]] == [
        100.0,
        106.6733,
        132.0,
        112.6,
    ]
    assert sections["volatility"] == [("Tech", 210.6023), ("Bank", 88.6837)]


def test_volume_anomaly_page_for_spikes(star):
    sections = collect_page_sections("volume_anomaly", star, ticker="AAA")
    assert sections["headline"] == [(2, 2, 2.75, "2.75x")]
    assert sections["counts"] == [("AAA", "Tech", 1), ("BBB", "Tech", 1)]
    assert sections["timeline"] == [
        (TUESDAY, "BBB", "Tech", 5, 2, 3.0),
        (MONDAY, "AAA", "Tech", 1000, 400, 2.5),
    ]
    assert sections["tickers"] == [("AAA",), ("BBB",)]
    assert sections["detail"] == sections["timeline"][1:]


def test_volume_anomaly_page_for_all_days(star):
    sections = collect_page_sections("volume_anomaly", star, spikes_only=False)
    assert sections["headline"] == [(11, 3, 1.35, "1.35x")]
    assert sections["counts"] == [
        ("AAA", "Tech", 4),
        ("CCC", "Bank", 4),
        ("BBB", "Tech", 3),
    ]
    assert len(sections["detail"]) == 11


def test_unknown_page_raises(star):
    with pytest.raises(ValueError, match="choose from overview"):
        build_page("portfolio", star)


def test_views_support_parameterized_sql(spark, star):
    register_views(make_star(spark, history("OLD", [1])))
    register_views(star)
    assert {table.name for table in spark.catalog.listTables()} >= {
        *VIEWS,
        *star.tables(),
    }
    query_template = "SELECT volatility_30d FROM vw_volatility WHERE ticker = {} ORDER BY date DESC LIMIT 1"
    assert collect_tuples(
        run_query(spark, query_template.format(":ticker"), {"ticker": "AAA"})
    ) == [(11.547,)]
    assert collect_tuples(run_query(spark, query_template.format("?"), ("CCC",))) == [
        (7.6376,)
    ]
    assert (
        collect_tuples(run_query(spark, query_template.format("?"), ["x' OR '1' = '1"]))
        == []
    )
    assert collect_tuples(
        run_query(
            spark, "SELECT count(*) FROM fact_prices JOIN dim_stock USING (stock_id)"
        )
    ) == [(11,)]


def test_rolling_windows_slide_once_full(spark):
    averages = collect_sorted_bars(
        indicators.moving_averages(make_panel(spark, history("A", range(1, 61)))),
        "ma_20",
        "ma_50",
    )
    assert [averages[19][0], averages[20][0], averages[49][1], averages[50][1]] == [
        10.5,
        11.5,
        25.5,
        26.5,
    ]
    volatility_df = indicators.rolling_volatility(
        make_panel(spark, history("A", [100] + [200] * 39))
    )
    assert collect_sorted_bars(volatility_df, "volatility_30d")[29:32] == [
        (18.5695,),
        (18.2574,),
        (0.0,),
    ]


def test_window_sizes_and_spike_threshold_are_configurable(spark):
    panel = make_panel(spark, history("A", [10, 20, 60, 30], [10, 10, 40, 10]))
    assert collect_sorted_bars(
        indicators.moving_averages(panel, [1, 2]), "ma_1", "ma_2"
    )[2:] == [(60, 40), (30, 45)]
    assert collect_sorted_bars(
        indicators.rolling_volatility(panel, 2), "volatility_2d"
    )[-1] == (176.7767,)
    assert collect_sorted_bars(
        indicators.volume_anomaly(panel, 2, 1.5), "avg_volume_2d", "is_volume_spike"
    )[2] == (25, True)
    with pytest.raises(ValueError, match="at least one bar"):
        indicators.moving_averages(panel, [0])


def test_returns_from_zero_close_are_null(spark):
    panel = make_panel(spark, history("A", [10, 0, 5]))
    assert collect_sorted_bars(indicators.daily_returns(panel), "daily_return_pct") == [
        (None,),
        (-100.0,),
        (None,),
    ]
    zero_start_star = make_star(spark, history("A", [0, 5]))
    assert collect_tuples(
        market_reports.total_returns(zero_start_star), "total_return_pct"
    ) == [(None,)]
    assert collect_tuples(
        sector_reports.sector_index(price_panel(zero_start_star)), "sector_index"
    ) == [(None,), (None,)]


def test_spike_detection_uses_unrounded_mean(spark):
    bars = history("A", [1] * 3, [1000, 1000, 4001]) + history(
        "B", [1] * 20, [0] * 19 + [7]
    )
    rows = collect_sorted_bars(
        indicators.volume_anomaly(make_panel(spark, bars)),
        "avg_volume_20d",
        "volume_ratio",
        "is_volume_spike",
    )
    assert [rows[2], rows[-1]] == [(2000, 2.0, True), (0, 20.0, True)]


def test_pages_handle_empty_warehouse(spark):
    empty_star = make_star(spark, [])
    assert collect_page_sections("overview", empty_star) == {
        "headline": [(0, 0, None, None, None)],
        "sector_returns": [],
        "stocks": [],
    }
    assert collect_page_sections("volume_anomaly", empty_star)["headline"] == [
        (0, 0, None, None)
    ]
