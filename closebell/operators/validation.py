"""Validate staged string columns and cast them to the warehouse types. Invalid values never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.parsing import (
    blank_to_null,
    parse_day,
    parse_price,
    parse_volume,
)
from closebell.schemas import PRICE_COLUMNS, STAGING_COLUMNS

# Parsers for the required fields. Order matters: the first invalid field is the one reported.
_PARSERS = {
    "date": parse_day,
    "ticker": blank_to_null,
    **dict.fromkeys(PRICE_COLUMNS, parse_price),
    "volume": parse_volume,
}
_VALIDATION_COLUMNS = ("bad_field", "bad_value", "original")


def validate_rows(staged: DataFrame) -> DataFrame:
    """Cast the fields of every staged row, setting invalid values to null. Other columns pass through.

    An invalid row has the failing field's name in ``bad_field``, its raw value in ``bad_value`` and all raw
    fields in ``original``. A ``fault`` reported by the reader takes precedence over a field name.
    """
    # The explode blocks predicate pushdown, which would otherwise reparse the fields for every filter.
    typed_fields = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in _PARSERS.items())
    )
    parsed = staged.withColumn("typed", F.explode(F.array(typed_fields)))

    checks = [
        (F.col("typed")[name].isNull(), F.lit(name), F.col(name)) for name in _PARSERS
    ]
    if "fault" in staged.columns:
        checks.insert(
            0, (F.col("fault").isNotNull(), F.col("fault"), F.col("fault_text"))
        )
    bad_field = bad_value = F.lit(None).cast("string")
    for is_invalid, name, raw_value in reversed(checks):
        bad_field = F.when(is_invalid, name).otherwise(bad_field)
        bad_value = F.when(is_invalid, raw_value).otherwise(bad_value)

    return parsed.select(
        *(
            name
            for name in staged.columns
            if name not in (*STAGING_COLUMNS, "fault", "fault_text")
        ),
        "typed.*",
        blank_to_null(F.col("sector")).alias("sector"),
        bad_field.alias("bad_field"),
        bad_value.alias("bad_value"),
        F.when(bad_field.isNotNull(), F.struct(*STAGING_COLUMNS)).alias("original"),
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed ``validate_rows``."""
    return validated.filter(F.col("bad_field").isNull()).drop(*_VALIDATION_COLUMNS)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_rows``, with their raw values, ``bad_field`` and ``bad_value``."""
    rejected = validated.filter(F.col("bad_field").isNotNull()).drop(*STAGING_COLUMNS)
    return rejected.select("*", "original.*").drop("original")


def coerce_prices(staged: DataFrame) -> DataFrame:
    """Return the valid staged rows, cast to the fact table's types."""
    return valid_rows(validate_rows(staged))
