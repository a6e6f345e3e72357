"""Tests for the moving-average crossover backtest, checked against hand-computed results."""

from closebell.operators.signals import crossover_backtest, ma_crossovers
from tests.builders import day, history, make_panel, collect_tuples
from tests.comparison import assert_same_rows

# After 50 flat bars, a dip puts the short moving average below the long one.
DIP_CLOSES = [100] * 50 + [90]


def test_orders_fill_at_next_positive_close(spark):
    closes_by_ticker = {
        "ROUND_TRIP": [*DIP_CLOSES, 120, 125, 50, 75, 80],
        "LEFT_OPEN": [*DIP_CLOSES, 120, 125, 150],
        "TWICE": [*DIP_CLOSES, 120, 125, 50, 75, 200, 160, 200],
        "SAME_FILL": [*DIP_CLOSES, 120, 0, 80],
        "TOO_LATE": [*DIP_CLOSES, 120],
        "STARTS_UP": [*[100] * 50, 110, 80, 70],
        "ONE_PRICE": [0, 5, 0],
        "WORTHLESS": [0, 0],
    }
    panel_df = make_panel(
        spark,
        [
            bar
            for ticker, closes in closes_by_ticker.items()
            for bar in history(ticker, closes)
        ],
    )
    crossovers = collect_tuples(
        ma_crossovers(panel_df).filter("ticker = 'TWICE'"), "date", "direction"
    )
    assert sorted(crossovers) == [(day(51), "up"), (day(53), "down"), (day(55), "up")]
    assert_same_rows(
        collect_tuples(crossover_backtest(panel_df).drop("sector_name")),
        [
            ("ROUND_TRIP", 1, 0, -40.0, -20.0),
            ("LEFT_OPEN", 1, 1, 20.0, 50.0),
            ("TWICE", 2, 1, -25.0, 100.0),
            ("SAME_FILL", 1, 0, 0.0, -20.0),
            ("TOO_LATE", 0, 0, 0.0, 20.0),
            ("STARTS_UP", 0, 0, 0.0, -30.0),
            ("ONE_PRICE", 0, 0, 0.0, 0.0),
        ],
    )
