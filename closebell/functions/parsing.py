"""Strict parsing of raw string columns. Invalid values become null.

Spark's casts alone are too lenient: they accept ``NaN``, ``1d`` and ``2026-1-5``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from closebell.functions.arithmetic import finite_or_null
from closebell.schemas import MONEY

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
# Common case: a number with an integer part and no exponent, which can be cast directly.
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?+[0-9]++\.?+[0-9]*+ *+\z"
_WIDE_DECIMAL_TYPE = DecimalType(38, 19)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def parse_day(text: Column) -> Column:
    """Parse the leading yyyy-MM-dd date, ignoring any trailing time or UTC offset."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_price(text: Column) -> Column:
    """Parse a price rounded to cents, returning null if it overflows the warehouse's price type."""
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MONEY)).otherwise(
        _parse_decimal(text, MONEY)
    )


def parse_volume(text: Column) -> Column:
    """Parse a volume truncated toward zero, returning null if it overflows a long."""
    integer_part = F.substring_index(text, ".", 1).try_cast("long")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), integer_part).otherwise(
        _parse_decimal(text, _WIDE_DECIMAL_TYPE).try_cast("long")
    )


def parse_double(text: Column) -> Column:
    """Parse a finite double at full precision."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def _parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    # Check the magnitude first so that extreme exponents such as 1e-999999999 never reach decimal arithmetic.
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 1e-20, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e20, text.try_cast(decimal_type)
    )
    return F.when(text.rlike(_NUMBER_PATTERN), value)
