"""Tests for forward-filling the last known price over calendar days."""

from closebell.operators.valuation import prices_as_of
from tests.builders import day, history, make_star, collect_tuples


def test_close_is_forward_filled_up_to_exclusive_end_date(spark):
    star = make_star(
        spark,
        history("A", [10, None, None, 0, None, 12])
        + history("UNASSIGNED", [1], sector=None),
    )
    assert sorted(collect_tuples(prices_as_of(star, day(5)))) == [
        ("A", day(0), day(0), 10, 0),
        ("A", day(1), day(0), 10, 1),
        ("A", day(2), day(0), 10, 2),
        ("A", day(3), day(3), 0, 0),
        ("A", day(4), day(3), 0, 1),
    ]


def test_duplicate_dates_keep_lowest_price_id(spark):
    star = make_star(
        spark, history("A", [10]) + history("A", [30]) + history("A", [20])
    )
    assert collect_tuples(star.fact_prices.filter("price_id = 1"), "close") == [(20,)]
    assert collect_tuples(prices_as_of(star, day(1)), "close") == [(20,)]


def test_ticker_filter_and_earlier_end_date_return_subset_of_rows(spark):
    star = make_star(
        spark, history("A", [10, None, None, 11]) + history("B", [5], start=1)
    )
    expected = [
        row
        for row in sorted(collect_tuples(prices_as_of(star, day(9))))
        if row[0] == "A" and row[1] < day(2)
    ]
    assert sorted(collect_tuples(prices_as_of(star.only("A"), day(2)))) == expected
    assert prices_as_of(star.only("a"), day(9)).isEmpty()
