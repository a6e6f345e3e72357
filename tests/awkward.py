"""A small edge-case dataset. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from closebell.queries import DEFAULT_TICKER
from tests.builders import (
    day,
    make_delivery_rows,
    history,
    money,
    make_staged_row,
    build_star_rows,
)

MAX_PRICE = "9999999999999999.99"
MAX_VOLUME = 2**63 - 1
HEADER = "date,ticker,sector,open,high,low,close,volume"

_SPECIAL_CHAR_SECTOR = ' "Quoted", over\ntwo lines '
_INVALID_NUMBERS = [
    "",
    None,
    "nan",
    "inf",
    "1,204.50",
    "1e30",
    "1d",
    "0x10",
    "١٢",
    "5\t",
    ".",
    "-",
    "1e",
    "1 2",
]
_EDGE_CASE_NUMBERS = [
    " 7.5 ",
    "+3",
    "-2.25",
    "0",
    "1.25e2",
    ".5",
    "5.",
    "100.9",
    "-0.9",
    "007",
]
_INVALID_DATES = [
    "",
    None,
    "2025-02-30",
    "31/12/2025",
    "2025-1-5",
    " 2025-01-05",
    "NaT",
    "date",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of all ten tables, keyed by table name."""
    return {
        **_build_warehouse_tables(),
        **_build_feed_tables(),
        "raw_prices": _build_raw_prices(),
        "staging_files": _build_staging_files(),
    }


def _build_warehouse_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)

    def random_closes(count: int, missing_rate: float = 0.0) -> list[float | None]:
        closes = (50 + 20 * math.sin(n / 9) + rng.uniform(-2, 2) for n in range(count))
        return [None if rng.random() < missing_rate else close for close in closes]

    def random_volumes(count: int) -> list[int]:
        return [rng.choice([0, 100, 100, 110, 120, 450, 2000]) for _ in range(count)]

    bars = [
        *history(DEFAULT_TICKER, random_closes(140), random_volumes(140), start=290),
        *history(
            "GAPPY.QV",
            random_closes(140, missing_rate=0.3),
            random_volumes(140),
            start=290,
        ),
        *history(
            "é&-.QV",
            random_closes(90),
            random_volumes(90),
            sector=_SPECIAL_CHAR_SECTOR,
            start=320,
        ),
        *history("FLAT.QV", [5] * 70, [0] * 69 + [7], sector="Still", start=300),
        *history(
            "ZERO.QV",
            [0, 5, 10, 0, 0, 5, 5.01, 5],
            [1000, 1000, 4001, 0, 0, 0, 0, 1],
            "Zeroed",
            300,
        ),
        *history(
            "MINUS.QV",
            [-4, -2, 3, -0.01, -0.02, 1],
            [-5, 5, -7, 100, -1000, 3],
            "Signed",
            300,
        ),
        *history(
            "TIES.QV",
            [50, 50.01, 32, 32.01, 16, 32, 16, 50.01],
            [100, 100, 400, 50, 1, 1, 1, 1],
            start=300,
        ),
        *history(
            "VAST.QV",
            [MAX_PRICE] * 25,
            [MAX_VOLUME - n for n in range(25)],
            "Vast",
            300,
        ),
        *history("ONCE.QV", [10], sector="Lonely", start=500),
        *history("STRAY.QV", random_closes(70), sector=None, start=300),
    ]
    tables = build_star_rows(bars)
    tables["dim_sector"].append((40, "Unused"))
    tables["dim_stock"] += [
        (2**40, "DANGLING.QV", "Dangling", 41),
        (20, "UNPRICED.QV", "Unpriced ", 1),
    ]
    tables["fact_prices"] += [
        (2**41, 2**40 + 1, day(300), *map(money, (1, 2, 0.5, 1)), 1),
        (2**41 + 1, 2**40, day(600), *map(money, (5, 4, 6, 5)), 1),
    ]
    return tables


def _build_feed_tables() -> dict[str, list[tuple]]:
    def make_bar(
        ticker,
        timestamp,
        price=100.0,
        close=100.0,
        adj_close=50.0,
        volume=10,
        split_ratio=0.0,
    ):
        return (
            ticker,
            timestamp,
            price,
            price,
            price,
            close,
            adj_close,
            volume,
            0.0,
            split_ratio,
        )

    def midnight(day_offset: int) -> datetime:
        return datetime(2025, 1, 1) + timedelta(days=day_offset)

    boundary_times = [
        datetime(2024, 6, 9, 23, 59),
        datetime(2024, 6, 10),
        datetime(2026, 6, 9, 23, 59),
        datetime(2026, 6, 10),
    ]
    prices = [0.125, 1.015, 2.675, None, math.nan, math.inf, -3.0, 1e17, 12345678.9]
    split_ratios = [2.0, 0.5, 1.0, -2.0, math.nan, math.inf, None]
    bars = [
        *(
            make_bar(DEFAULT_TICKER, timestamp)
            for timestamp in [*boundary_times, None, boundary_times[1]]
        ),
        *(
            make_bar("NEW.QV", midnight(n), price, adj_close=100.0)
            for n, price in enumerate(prices)
        ),
        *(
            make_bar("NEW.QV", midnight(20 + n), close=close)
            for n, close in enumerate([0.0, None, math.nan])
        ),
        make_bar("NEW.QV", midnight(30) + timedelta(hours=15), price=90.0),
        make_bar("NEW.QV", midnight(30)),
        make_bar("NOVOLUME.QV", midnight(1), volume=None),
        make_bar("BROKEN.QV", midnight(1)),
        *(
            make_bar("TIES.QV", midnight(301 + n), split_ratio=ratio)
            for n, ratio in enumerate(split_ratios)
        ),
        *(
            make_bar("TIES.QV", timestamp, split_ratio=2.0)
            for timestamp in [
                midnight(304),
                midnight(304),
                midnight(1),
                midnight(900),
                None,
            ]
        ),
        make_bar("ZERO.QV", midnight(303), split_ratio=2.0),
    ]
    file_contents = [
        "Price,Close,High,Low,Open,Volume\r\nTicker,A,A,A,A,A\r\nDate,,,,,\r\n"
        + "2025-01-02 00:00:00+05:30,4,2,3,1,5.9\r\n",
        "when,VOLUME,close,Close,Adj Close\n2025-01-03,1e3,7,8,9\n2025-01-03,1e3,7,8,9\n\n"
        + "2025-02-30,1,1,1,1\n2025-01-04",
        "Date,Open,High,Low,Close,Volume\n2025-01-05,null,NaN,-,1e999,99999999999999999999\n2025-01-06, 1 ,2,3,4,5,6",
        "2025-01-07,1,2,3,4,5\n2025-01-08,1,2,3,4,5",
        "Date\n2025-01-09,Open",
        "<html>busy</html>",
        "",
        None,
    ]
    watchlist_tickers = [
        DEFAULT_TICKER,
        "NEW.QV",
        "NOVOLUME.QV",
        "BROKEN.QV",
        "SILENT.QV",
    ]
    return {
        "watchlist": [
            (ticker, _SPECIAL_CHAR_SECTOR if ticker == "NEW.QV" else "Fresh")
            for ticker in watchlist_tickers
        ],
        "company_names": [
            ("NEW.QV", 'New, "Improved"'),
            ("late.qv", "Wrong Case"),
            (DEFAULT_TICKER, "Renamed"),
        ],
        "provider_bars": bars,
        "provider_errors": [("BROKEN.QV", boundary_times[3], None)] * 2
        + [("UNWATCHED.QV", boundary_times[3], "timed out")],
        "provider_files": [
            (f"export_{n}.csv", watchlist_tickers[n % 2], content)
            for n, content in enumerate(file_contents)
        ],
    }


def _build_raw_prices() -> list[tuple]:
    rng = random.Random(2)

    def random_staged_rows(ticker: str, start_day: int, end_day: int) -> list[tuple]:
        days = rng.choices(range(start_day, end_day), k=25)
        return [
            make_staged_row(
                day(n),
                ticker,
                money(rng.uniform(30, 70)),
                rng.choice([90, 100, 110, 900]),
            )
            for n in days
        ]

    deliveries = [
        random_staged_rows("GAPPY.QV", 280, 440) + random_staged_rows("LATE.QV", 0, 150)
        for _ in range(7)
    ]
    deliveries[0] += [
        make_staged_row("", "NOSECTOR.QV", sector=""),
        make_staged_row(day(1), "NOSECTOR.QV"),
        *(
            make_staged_row(invalid_date, "NEW.QV", sector=_SPECIAL_CHAR_SECTOR)
            for invalid_date in _INVALID_DATES
        ),
        *(
            make_staged_row(day(n), "NEW.QV", close=text)
            for n, text in enumerate(_INVALID_NUMBERS)
        ),
        *(
            make_staged_row(day(n), DEFAULT_TICKER, volume=text)
            for n, text in enumerate(_INVALID_NUMBERS)
        ),
        *(make_staged_row(day(1), ticker, sector="Only Here") for ticker in ("", None)),
    ]
    deliveries[1] += [
        make_staged_row(f"{day(n)}T23:00-09:00", "NEW.QV", text, text)
        for n, text in enumerate(_EDGE_CASE_NUMBERS)
    ]
    deliveries[2] += [
        make_staged_row(day(300), ticker, 999)
        for ticker in ("TIES.QV", "FLAT.QV", "ties.qv", "TIES.QV ")
    ]
    deliveries[5] += [
        make_staged_row(day(300), "TIES.QV", 50),
        make_staged_row(day(2), "DANGLING.QV"),
        HEADER.split(","),
    ]
    deliveries[6] += [
        make_staged_row(day(n), "VAST.QV", MAX_PRICE, MAX_VOLUME, "Vast")
        for n in range(400, 404)
    ]
    return make_delivery_rows(
        *deliveries, [make_staged_row(None, None, None, None, None)]
    )


def _build_staging_files() -> list[tuple]:
    file_contents = [
        f'\ufeff{HEADER}\r\n2025-01-02,A,"Oil, Gas",1,2,3,4,5\r\n\r\n2025-01-02,A,Other,9,9,9,9,9\r\n{HEADER}\r\n',
        'note,volume,close,low,high,open,sector,"ticker",date,close\nx,5,4,3,2,1,"""Green""",B,2025-01-02,99\n,,,',
        f'\n\n{HEADER}\n2025-01-03,C,"two\nlines", 1 ,1,1,1,1\n2025-01-04,C\n2025-01-05,C,,1,1,1,1,1,2025-01-06,C\n \n',
        f'{HEADER}\n,D,"",1,1,1,1,1\n2025-01-02,D,Later,1,1,1,1,1\n2025-01-02,A,X,7,7,7,7,7\n2025-01-03,A,X,1,1,1,1,1,',
        "date,ticker,sector,open,high,low,close\n2025-01-02,REFUSED,X,1,1,1,1",
        f"{HEADER.upper()}\n2025-01-02,REFUSED,X,1,1,1,1,1",
        "2025-01-02,REFUSED,X,1,1,1,1,1",
        HEADER,
        "",
        None,
    ]
    return [(f"desk {n}+.csv", content) for n, content in enumerate(file_contents)]
