"""Display labels for report headlines and selection lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stock_label(ticker: Column, company: Column) -> Column:
    """Format a ticker and company name, e.g. ``ACME.QV — Acme Works``."""
    return F.concat(ticker, F.lit(" — "), company)


def date_range_label(start_date: Column, end_date: Column) -> Column:
    """Format a date range, e.g. ``2024-06-10 → 2026-06-09``."""
    return F.concat(start_date.cast("string"), F.lit(" → "), end_date.cast("string"))


def percent_label(value: Column) -> Column:
    """Format a percentage, e.g. ``14.5%``."""
    return F.when(value.isNotNull(), F.format_string("%.1f%%", value))


def ratio_label(value: Column) -> Column:
    """Format a ratio, e.g. ``2.75x``."""
    return F.when(value.isNotNull(), F.format_string("%.2fx", value))
