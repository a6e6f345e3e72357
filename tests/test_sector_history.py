"""Tests for the type 2 slowly changing dimension that tracks each ticker's sector."""

from datetime import date

import pytest

from closebell.plans.sector_history import SectorHistory
from closebell.schemas import RAW_PRICES_SCHEMA
from tests.builders import (
    make_delivery_rows,
    make_df,
    history,
    make_staged_row,
    make_star,
    collect_tuples,
)


def june_date(day_of_month):
    return date(2026, 6, day_of_month)


def make_sector_rows(*ticker_sectors):
    return [
        make_staged_row("no date", ticker, sector=sector)
        for ticker, sector in ticker_sectors
    ]


STORED_BARS = [
    *history("A", [1]),
    *history("QUIET", [1]),
    *history("UNASSIGNED", [1], sector=None),
]
ROWS = make_delivery_rows(
    make_sector_rows(
        ("A", "Tech"), ("NEW", ""), ("NEW", "Oil"), ("NEW", "Bank"), (None, "Oil")
    ),
    make_sector_rows(("A", "Bank"), ("A", "Tech"), ("UNASSIGNED", "Oil")),
    make_sector_rows(("A", "Bank"), ("NEW", "oil")),
    make_sector_rows(("A", "Tech"), ("NEW", None)),
)
EXPECTED_VERSIONS = [
    ("A", 1, "Tech", None, june_date(2), False),
    ("A", 2, "Bank", june_date(2), june_date(4), False),
    ("A", 3, "Tech", june_date(4), None, True),
    ("NEW", 1, "Oil", june_date(1), june_date(3), False),
    ("NEW", 2, "oil", june_date(3), None, True),
    ("QUIET", 1, "Tech", None, None, True),
    ("UNASSIGNED", 1, "Oil", june_date(2), None, True),
]


@pytest.mark.parametrize(
    "steps", [[(1, 2, 3, 4)], [(1,), (2,), (3,), (4,)], [(1, 2), (1, 2, 3, 4)]]
)
def test_update_is_idempotent_and_independent_of_batching(spark, tmp_path, steps):
    star = make_star(spark, STORED_BARS)
    table = SectorHistory(spark, str(tmp_path))

    def update(days):
        deliveries_df = make_df(
            spark, RAW_PRICES_SCHEMA, [row for row in ROWS if row[1].day in days]
        )
        return table.update(deliveries_df, star.dim_stock, star.dim_sector)

    for days in steps:
        update(days)
    assert [update(days) for days in [(2,), (1, 2, 3, 4)]] == [0, 0]
    assert sorted(collect_tuples(table.read())) == EXPECTED_VERSIONS
