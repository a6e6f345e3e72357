"""Parse a quote provider's per-symbol text exports, whose headers vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.csv_text import find_header_position
from closebell.functions.parsing import parse_day, parse_double, parse_volume
from closebell.schemas import OHLCV_COLUMNS, PRICE_COLUMNS


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse typed bars from rows of ``file_name``, ``ticker`` and an unquoted comma-separated ``body``.

    The first column is the date, regardless of its name. The others are matched by name, ignoring case
    and order; missing or unparseable values become null. Lines that don't start with a date, such as
    the rest of a two-level header or an error page, are skipped.
    """
    header_text = F.regexp_extract("body", r"\A[^,\n]*,([^\n]*?)(?:\r?\n|\z)", 1)
    with_header_df = files_df.withColumn("header", F.split(F.lower(header_text), ","))
    with_positions_df = with_header_df.withColumns(
        {
            f"{name}_at": find_header_position(name, F.col("header"))
            for name in OHLCV_COLUMNS
        }
    )
    lines_df = with_positions_df.select(
        "*", F.posexplode(F.split("body", r"\r?\n")).alias("line_id", "line")
    )
    parsed_df = lines_df.withColumns(
        {"date": parse_day(F.col("line")), "cells": F.split("line", ",")}
    )
    return parsed_df.filter((F.col("line_id") > 0) & F.col("date").isNotNull()).select(
        "file_name",
        "ticker",
        "date",
        *(parse_double(_get_field(name)).alias(name) for name in PRICE_COLUMNS),
        parse_volume(_get_field("volume")).alias("volume"),
    )


def _get_field(name: str) -> Column:
    return F.get("cells", F.col(f"{name}_at"))
