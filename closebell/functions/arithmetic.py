"""Price arithmetic whose rounding matches a database's exact decimal semantics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Conservative upper bound on the relative error of one double-precision division and scaling.
_FLOAT_ERROR = 1e-14
# Increases a double's magnitude just enough to break a rounding tie.
_TIE_BREAK_FACTOR = 1 + 2**-51


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double half to even, exactly matching NumPy and pandas."""
    return F.rint(value * 10**decimals) / 10**decimals


def round_half_away(value: Column, decimals: int) -> Column:
    """Round a double half away from zero, avoiding the slow string conversion in Spark's ``round``."""
    return F.rint(value * (10**decimals * _TIE_BREAK_FACTOR)) / 10**decimals + 0.0


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide a decimal by a number and round the exact quotient half away from zero.

    About 5% of 20-price averages fall exactly on a half cent, where floating point may round either
    way. Decimal division is exact but slow, so it is only used for quotients near a tie. Returns a
    double, or a long if ``decimals`` is 0. Division by zero returns null.
    """
    result_type = "double" if decimals else "long"
    scaled = (
        F.try_divide(numerator.cast("double"), denominator.cast("double"))
        * 10**decimals
    )
    rounded = F.rint(scaled)
    is_unambiguous = F.abs(scaled - rounded) + F.abs(scaled) * _FLOAT_ERROR < 0.5
    # Adding 0.0 normalizes -0.0 to 0.0.
    fast_result = (rounded / 10**decimals + 0.0).cast(result_type)
    exact_result = F.round(F.try_divide(numerator, denominator), decimals).cast(
        result_type
    )
    return F.when(is_unambiguous, fast_result).otherwise(exact_result)


def to_cents(price: Column) -> Column:
    """Convert a price to a whole number of cents, as a double."""
    return F.rint(price.cast("double") * 100)


def percent_change(new: Column, old: Column) -> Column:
    """Return the unrounded percent change between two prices, or null if ``old`` is null or zero.

    Computing in whole cents ensures that equal changes produce identical doubles.
    """
    return F.try_divide((to_cents(new) - to_cents(old)) * 100, to_cents(old))


def rounded_percent_change(new: Column, old: Column, decimals: int) -> Column:
    """Return the percent change between two decimal prices, rounding the exact value half away from zero."""
    return rounded_ratio((new - old) * 100, old, decimals)


def total(value: Column) -> Column:
    """Sum ``value`` over a group, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def correlation(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Return the Pearson correlation of two non-null columns over a group or ``window``; null if either is constant."""
    moments = [F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)]
    covariance, x_variance, y_variance = (
        moment.over(window) if window else moment for moment in moments
    )
    return F.try_divide(covariance, F.sqrt(x_variance * y_variance))
