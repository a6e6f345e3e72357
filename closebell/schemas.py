"""Explicit schemas for the feeds, the staging files and the warehouse. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "date")
STAGING_COLUMNS = ("date", "ticker", "sector", *OHLCV_COLUMNS)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WATCHLIST_SCHEMA = layout(ticker=STRING, sector=STRING)
COMPANY_NAMES_SCHEMA = layout(ticker=STRING, company=STRING)

PROVIDER_BARS_SCHEMA = layout(
    ticker=STRING,
    date=TIMESTAMP_NTZ,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    adj_close=DOUBLE,
    volume=LONG,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)
PROVIDER_ERRORS_SCHEMA = layout(ticker=STRING, failed_at=TIMESTAMP_NTZ, message=STRING)
PROVIDER_FILES_SCHEMA = layout(file_name=STRING, ticker=STRING, body=STRING)

STAGED_BARS_SCHEMA = layout(
    date=DATE,
    ticker=STRING,
    sector=STRING,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    volume=LONG,
)
STAGED_TEXT_SCHEMA = layout(**dict.fromkeys(STAGING_COLUMNS, STRING))
STAGING_FILES_SCHEMA = layout(file_name=STRING, body=STRING)
RAW_PRICES_SCHEMA = layout(
    line_id=LONG, batch_date=DATE, **dict.fromkeys(STAGING_COLUMNS, STRING)
)

DIM_SECTOR_SCHEMA = layout(sector_id=LONG, sector_name=STRING)
DIM_STOCK_SCHEMA = layout(stock_id=LONG, ticker=STRING, company=STRING, sector_id=LONG)
FACT_PRICES_SCHEMA = layout(
    price_id=LONG,
    stock_id=LONG,
    date=DATE,
    **dict.fromkeys(PRICE_COLUMNS, MONEY),
    volume=LONG,
)
STAR_TABLE_SCHEMAS = {
    "dim_sector": DIM_SECTOR_SCHEMA,
    "dim_stock": DIM_STOCK_SCHEMA,
    "fact_prices": FACT_PRICES_SCHEMA,
}
QUARANTINE_SCHEMA = layout(
    origin=STRING,
    bad_field=STRING,
    bad_value=STRING,
    **dict.fromkeys(STAGING_COLUMNS, STRING),
)
