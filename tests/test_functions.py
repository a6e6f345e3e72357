"""Tests for column expressions, using exact arithmetic and hand-picked parsing cases."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.functions import arithmetic, labels, parsing
from closebell.functions.csv_text import csv_fields, parse_csv_records
from closebell.schemas import DOUBLE, MONEY, STRING, layout
from tests.builders import make_df, settings


def apply(spark, function, data_type, values):
    df = make_df(spark, layout(value=data_type), [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_parses(spark, parser, cases):
    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert dict(zip(cases, apply(spark, parser, STRING, cases))) == cases


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_is_exact_at_and_near_ties(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(2000):
        unit = rng.choice([-1, 1]) * rng.randint(1, 10 ** rng.randint(0, 6))
        tie_numerator = (2 * rng.randint(-(10**5), 10**5) + 1) * unit
        pairs.append(
            (
                Decimal(tie_numerator + rng.choice([-1, 0, 0, 1, 7])) / 100,
                Decimal(2 * 10**places * unit) / 100,
            )
        )
    ratio = arithmetic.rounded_ratio(F.col("a"), F.col("b"), places)
    actual = [
        row[0]
        for row in make_df(spark, layout(a=MONEY, b=MONEY), pairs)
        .select(ratio)
        .collect()
    ]
    expected = (
        Context(prec=60).divide(a, b).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        for a, b in pairs
    )
    assert actual == [float(value) for value in expected]


def test_division_by_zero_is_null(spark):
    for change_fn in (
        arithmetic.percent_change,
        lambda new, old: arithmetic.rounded_percent_change(new, old, 4),
    ):
        assert apply(
            spark, lambda old: change_fn(old + 1, old), MONEY, [Decimal(0), None]
        ) == [None, None]


def test_round_half_even_matches_numpy(spark):
    values = [n / 1000 for n in range(-3000, 3000, 5)]
    rounded = apply(
        spark, lambda value: arithmetic.round_half_even(value, 2), DOUBLE, values
    )
    assert rounded == np.round(values, 2).tolist()


def test_round_half_away(spark):
    values = [0.125, -0.125, 0.375, 0.1249999, -0.001, 0.0, None]
    rounded = apply(
        spark, lambda value: arithmetic.round_half_away(value, 2), DOUBLE, values
    )
    assert list(map(repr, rounded)) == [
        "0.13",
        "-0.13",
        "0.38",
        "0.12",
        "0.0",
        "0.0",
        "None",
    ]


def test_parse_price(spark):
    valid = {
        " 7.5 ": "7.50",
        "+3": "3",
        "-.126": "-0.13",
        "5.": "5",
        "1.25E2": "125",
        "0e99": "0",
        "1e-999999999": "0",
    }
    valid["9999999999999999.994"] = "9999999999999999.99"
    valid["0" * 60 + "1." + "0" * 60] = "1"
    invalid = [
        "",
        " ",
        None,
        "nan",
        "Infinity",
        "1,204.50",
        "$5",
        "1d",
        "1f",
        "١٢",
        "5\n",
        "\t5",
        ".",
        "1e",
        "--1",
    ]
    invalid += ["9999999999999999.995", "1e16", "1e999999999999", "9" * 500]
    cases = {
        **{text: Decimal(value) for text, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert_parses(spark, parsing.parse_price, cases)


def test_parse_volume(spark):
    valid = {
        "100.0": 100,
        "100.9": 100,
        "-100.9": -100,
        " +7 ": 7,
        "1.250e+04": 12500,
        ".9": 0,
        "0." + "9" * 40: 0,
    }
    valid |= {
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
    }
    invalid = ["", None, "nan", "1.4M", "12,500", "9223372036854775808", "1e19", "1L"]
    assert_parses(spark, parsing.parse_volume, {**valid, **dict.fromkeys(invalid)})


def test_parse_day(spark):
    valid = {
        "2024-06-03 00:00:00+05:30": date(2024, 6, 3),
        "2024-02-29": date(2024, 2, 29),
    }
    valid["2024-06-031"] = date(2024, 6, 3)
    invalid = [
        "",
        None,
        "2025-02-29",
        "2024-6-3",
        "03/06/2024",
        " 2024-06-03",
        "2024-06",
        "0000-01-01",
        "+2024-06-03",
    ]
    assert_parses(spark, parsing.parse_day, {**valid, **dict.fromkeys(invalid)})


def split_csv(body):
    return F.transform(parse_csv_records(body), csv_fields)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_round_trips_csv_writer_output(spark, line_end):
    rng = random.Random(3)
    rows = [
        ["".join(rng.choices('ab ,"\n\ré', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(400)
    ]
    rows.append(['"' * 50_000, "x" * 50_000, "", ""])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    assert apply(spark, split_csv, STRING, [buffer.getvalue()]) == [rows]


def test_unterminated_quote_does_not_corrupt_next_record(spark):
    assert apply(spark, split_csv, STRING, ['a,"Oil, G\nb,"Oil, Gas",1'])[0][1] == [
        "b",
        "Oil, Gas",
        "1",
    ]


def test_labels(spark):
    assert apply(spark, labels.percent_label, DOUBLE, [14.46, -3.0, None]) == [
        "14.5%",
        "-3.0%",
        None,
    ]
    assert apply(spark, labels.ratio_label, DOUBLE, [2.75, None]) == ["2.75x", None]
