"""Date bitsets that pack 64 days of one stock into a single long."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_block_index(day: Column | str) -> Column:
    """Return the index of the 64-day block containing ``day``."""
    return F.shiftright(F.unix_date(day), 6)


def day_bitmask(day: Column | str) -> Column:
    """Return the single-bit mask for ``day`` within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.unix_date(day).bitwiseAND(63)
    )


def is_day_missing(bitset: Column, day: Column | str) -> Column:
    """Return whether ``day`` is absent from its block's bitset. A null bitset is treated as empty."""
    return F.zeroifnull(bitset).bitwiseAND(day_bitmask(day)) == 0
