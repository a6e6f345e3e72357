"""Helpers for building small, inline test inputs."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.operators.star import Star, price_panel
from closebell.sources.dataset import TABLE_SCHEMAS


class Bar(NamedTuple):
    """An OHLCV bar with open equal to close, high at ``close + reach`` and low at ``close - reach``."""

    ticker: str
    sector: str | None
    date: date
    close: Decimal
    volume: int
    reach: Decimal = Decimal(0)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def money(value: object) -> Decimal:
    """Convert a number to a Decimal price with two decimal places."""
    return Decimal(str(value)).quantize(Decimal("0.01"))


def history(
    ticker: str,
    closes: Iterable,
    volumes: Iterable[int] | None = None,
    sector: str | None = "Tech",
    start: int = 0,
) -> list[Bar]:
    """Build one stock's bars on consecutive days, skipping days whose close is None."""
    daily_values = enumerate(
        zip(closes, repeat(100) if volumes is None else volumes), start
    )
    return [
        Bar(ticker, sector, day(n), money(close), int(volume))
        for n, (close, volume) in daily_values
        if close is not None
    ]


def build_star_rows(bars: Sequence[Bar]) -> dict[str, list[tuple]]:
    """Build the rows of the three star schema tables from ``bars``, with fact rows in reverse order (newest first)."""
    sector_ids = {
        name: n
        for n, name in enumerate(sorted({bar.sector for bar in bars} - {None}), 1)
    }
    sector_by_ticker = {bar.ticker: bar.sector for bar in bars}
    stock_ids = {ticker: n for n, ticker in enumerate(sector_by_ticker, 1)}
    return {
        "dim_sector": [(n, name) for name, n in sector_ids.items()],
        "dim_stock": [
            (n, ticker, f"{ticker} Ltd", sector_ids.get(sector_by_ticker[ticker]))
            for ticker, n in stock_ids.items()
        ],
        "fact_prices": [
            (
                n,
                stock_ids[ticker],
                trade_date,
                close,
                close + half_range,
                close - half_range,
                close,
                volume,
            )
            for n, (ticker, _, trade_date, close, volume, half_range) in enumerate(
                reversed(bars), 1
            )
        ],
    }


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples and a schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_star(spark: SparkSession, bars: Sequence[Bar]) -> Star:
    """Build a star schema containing only ``bars``."""
    return Star(
        **{
            name: make_df(spark, TABLE_SCHEMAS[name], rows)
            for name, rows in build_star_rows(bars).items()
        }
    )


def make_panel(spark: SparkSession, bars: Sequence[Bar]) -> DataFrame:
    """Build the price panel for ``bars``."""
    return price_panel(make_star(spark, bars), keep_unassigned=True)


def make_staged_row(
    trade_date: object,
    ticker: str | None,
    close: object = 10,
    volume: object = 100,
    sector: str | None = "Tech",
):
    """Build a staging row of eight string fields, with all four OHLC prices set to ``close``."""
    fields = (trade_date, ticker, sector, close, close, close, close, volume)
    return tuple(None if field is None else str(field) for field in fields)


def make_delivery_rows(*deliveries: Iterable[tuple]) -> list[tuple]:
    """Flatten batches of staged rows into deliveries on consecutive days. Later deliveries get lower line IDs."""
    return [
        (line_index - 10_000 * delivery_index, date(2026, 6, 1 + delivery_index), *row)
        for delivery_index, rows in enumerate(deliveries)
        for line_index, row in enumerate(rows)
    ]


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and optionally selecting only ``columns``."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def watching_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the task count of the first stage run inside the block."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex

    def count_first_stage_tasks() -> int:
        first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
        return tracker.getStageInfo(min(first_job.stageIds)).numTasks

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield count_first_stage_tasks
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
