"""Quote providers that supply daily bars for ingestion."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from closebell.functions.parsing import parse_day, parse_volume
from closebell.operators.bars import (
    adjust_prices,
    filter_date_range,
    normalize_columns,
    normalize_column_name,
    union_bars,
)
from closebell.operators.joins import join_lookup
from closebell.schemas import (
    DOUBLE,
    TIMESTAMP_NTZ,
    PRICE_COLUMNS,
    STAGING_COLUMNS,
    STRING,
    layout,
)
from closebell.scratch import materialize
from closebell.sources.exports import parse_exports

FETCHED_COLUMNS = (*STAGING_COLUMNS, "failure")
FAILURE_SCHEMA = layout(failed_at=TIMESTAMP_NTZ, message=STRING)

_RESPONSE_SCHEMA = layout(
    ticker=STRING,
    sector=STRING,
    as_traded=BooleanType(),
    date=STRING,
    **dict.fromkeys((*PRICE_COLUMNS, "adj_close"), DOUBLE),
    volume=STRING,
    failed_at=STRING,
    message=STRING,
)


class Provider(Protocol):
    """A source of daily bars."""

    def fetch(self, symbols_df: DataFrame, start: date, end: date) -> DataFrame:
        """Fetch adjusted bars for the given symbols from ``start`` (inclusive) to ``end`` (exclusive).

        ``symbols_df`` has ``ticker`` and ``sector`` columns, and the result has the ``FETCHED_COLUMNS``.
        A failed symbol produces no bars, only one row with a ``failure`` struct matching ``FAILURE_SCHEMA``.
        """


@dataclass(frozen=True)
class TableProvider:
    """A provider backed by a bulk table of unadjusted bars with ``adj_close`` and a log of failed requests."""

    bars: DataFrame
    errors: DataFrame

    def fetch(self, symbols_df: DataFrame, start: date, end: date) -> DataFrame:
        """Fetch adjusted bars, excluding symbols with a logged failure since their history may be truncated.

        Each failed symbol's latest failure is reported, breaking ties by the lexicographically smallest message.
        """
        deduplicated_errors_df = self.errors.groupBy("ticker", "failed_at").agg(
            F.min("message").alias("message")
        )
        latest_failure = F.max(F.struct(*FAILURE_SCHEMA.names)).alias("failure")
        failures_df = (
            deduplicated_errors_df.groupBy("ticker")
            .agg(latest_failure)
            .join(symbols_df, "ticker")
        )
        successful_symbols_df = symbols_df.join(
            self.errors.select("ticker").distinct(), "ticker", "left_anti"
        )
        bars_df = adjust_prices(
            filter_date_range(normalize_columns(self.bars), start, end)
        )
        return union_bars(
            join_lookup(bars_df, successful_symbols_df, "ticker"), failures_df
        ).select(*FETCHED_COLUMNS)


@dataclass(frozen=True)
class ExportProvider:
    """A provider backed by text exports of adjusted bars, as rows of ``file_name``, ``ticker`` and ``body``."""

    files: DataFrame

    def fetch(self, symbols_df: DataFrame, start: date, end: date) -> DataFrame:
        """Fetch bars from the exports, treating an unparseable export as an empty response."""
        bars_df = join_lookup(
            filter_date_range(parse_exports(self.files), start, end),
            symbols_df,
            "ticker",
        )
        return bars_df.select(
            *STAGING_COLUMNS, F.lit(None).cast(FAILURE_SCHEMA).alias("failure")
        )


@dataclass(frozen=True)
class ClientProvider:
    """A provider that calls a per-symbol client from ``connections`` parallel tasks.

    ``download(ticker, start, end)`` returns a pandas DataFrame with the date as its index or as a
    column. Headers may have two levels, any case and any order. If a response includes an adjusted
    close, it is used to adjust the prices; otherwise they are assumed to be adjusted already.
    """

    download: Callable[[str, date, date], pd.DataFrame | None]
    connections: int = 64

    def fetch(self, symbols_df: DataFrame, start: date, end: date) -> DataFrame:
        """Download bars, materializing the responses eagerly so that downstream actions never repeat a request."""

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for ticker, sector in zip(batch["ticker"], batch["sector"]):
                    try:
                        response = _normalize_response(
                            self.download(ticker, start, end)
                        )
                    except Exception as error:
                        message = f"{type(error).__name__}: {error}"
                        response = pd.DataFrame(
                            {
                                "failed_at": [datetime.now().isoformat()],
                                "message": [message],
                            }
                        )
                    if len(response):
                        missing_columns = dict.fromkeys(
                            set(_RESPONSE_SCHEMA.names) - set(response)
                        )
                        yield response.assign(
                            **{**missing_columns, "ticker": ticker, "sector": sector}
                        )[_RESPONSE_SCHEMA.names]

        responses_df = materialize(
            symbols_df.repartition(self.connections, "ticker").mapInPandas(
                fetch_partition, _RESPONSE_SCHEMA
            ),
            "replies",
        )
        typed_df = responses_df.withColumns(
            {"date": parse_day(F.col("date")), "volume": parse_volume(F.col("volume"))}
        )
        bars_df = filter_date_range(typed_df, start, end)
        adjusted_df = union_bars(
            adjust_prices(bars_df.where("as_traded")),
            bars_df.where(~F.col("as_traded")),
        )
        failures_df = typed_df.dropna(subset="failed_at").withColumn(
            "failure", F.struct(*FAILURE_SCHEMA.names).cast(FAILURE_SCHEMA)
        )
        return union_bars(adjusted_df, failures_df).select(*FETCHED_COLUMNS)


def _normalize_response(response: pd.DataFrame | None) -> pd.DataFrame:
    if response is None or response.empty:
        return pd.DataFrame()
    response = response.set_axis(
        [
            normalize_column_name(str(name))
            for name in response.columns.get_level_values(0)
        ],
        axis="columns",
    )
    response = response.loc[:, ~response.columns.duplicated()]
    response = (
        response.reset_index(drop=True)
        if "date" in response
        else response.reset_index(names="date")
    )
    # Serialize dates as strings to preserve the exchange's local date regardless of its time zone.
    string_columns = response.filter(["date", "volume"]).astype(str)
    price_columns = (
        response.filter([*PRICE_COLUMNS, "adj_close"])
        .apply(pd.to_numeric, errors="coerce")
        .astype(float)
    )
    return string_columns.join(price_columns).assign(as_traded="adj_close" in response)
