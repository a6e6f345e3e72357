"""The ingestion job: fetch bars from a quote provider and write them to staging CSV."""

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import LOOKBACK_DAYS, clean_bars, lookback_range
from closebell.operators.fetching import fetch_status, ingestion_summary
from closebell.schemas import DATE, TIMESTAMP_NTZ, LONG, STRING, layout
from closebell.scratch import stored
from closebell.sources.folders import history_folder
from closebell.sources.providers import Provider
from closebell.sources.staging import write_raw_csv
from closebell.sources.tables import AppendOnlyFolderTable

log = logging.getLogger(__name__)

_FETCH_LOG_SCHEMA = layout(
    as_of=DATE,
    ticker=STRING,
    sector=STRING,
    status=STRING,
    bar_count=LONG,
    first_date=DATE,
    last_date=DATE,
    failed_at=TIMESTAMP_NTZ,
    message=STRING,
)


@dataclass(frozen=True)
class IngestionReport:
    """Summary of the symbols requested and the rows staged by a run. ``status`` has one row per symbol."""

    configured_stocks: int
    configured_sectors: int
    failed_stocks: int
    row_count: int
    stocks_saved: int
    first_date: date | None
    last_date: date | None
    status: DataFrame = field(repr=False, compare=False)

    def failed_tickers(self) -> DataFrame:
        """Return the symbols whose request failed, each with the time and message of its last error."""
        return _get_failures(self.status)


def fetch_bars(
    symbols: DataFrame, provider: Provider, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Fetch adjusted bars for the ``days`` days before ``as_of``, with one ``failure`` row per failed symbol."""
    return provider.fetch(
        symbols.select("ticker", "sector"), *lookback_range(as_of, days)
    )


def get_fetch_log(spark: SparkSession, staging: str) -> AppendOnlyFolderTable:
    """Return the table of per-symbol fetch statuses for ``staging``, which has one commit per run."""
    return AppendOnlyFolderTable(
        spark, f"{history_folder(staging)}/fetch_status", _FETCH_LOG_SCHEMA
    )


def failed_tickers(spark: SparkSession, staging: str) -> DataFrame:
    """Return the symbols that failed in the latest run for ``staging``, each with its last error's time and message."""
    fetch_log = get_fetch_log(spark, staging)
    return _get_failures(fetch_log.read_commits(fetch_log.commits()[-1:]))


def run_ingestion(
    symbols: DataFrame,
    provider: Provider,
    as_of: date,
    staging: str,
    days: int = LOOKBACK_DAYS,
) -> IngestionReport:
    """Fetch every symbol's recent bars, round prices to cents and overwrite the staging CSV.

    Symbols that fail or return no bars don't affect the others, and every status is recorded in the fetch log
    (see ``get_fetch_log``). If no symbol returns any bars, the existing staging data is left unchanged.
    """
    fetch_log = get_fetch_log(symbols.sparkSession, staging)
    commit_id = max(fetch_log.commits(), default=-1) + 1
    with stored(fetch_bars(symbols, provider, as_of, days), "fetched") as fetched:
        fetch_log.append(
            fetch_status(symbols, fetched).withColumn("as_of", F.lit(as_of)),
            commit_id,
            even_if_empty=True,
        )
        write_raw_csv(clean_bars(fetched.filter(F.col("failure").isNull())), staging)
    status = fetch_log.read_commits([commit_id]).drop("as_of")
    report = IngestionReport(
        **ingestion_summary(status).first().asDict(), status=status
    )
    log.info("%s", report)
    if report.failed_stocks:
        log.warning(
            "%d symbols failed; commit %d of %s lists them",
            report.failed_stocks,
            commit_id,
            fetch_log.path,
        )
    return report


def _get_failures(status: DataFrame) -> DataFrame:
    failed = status.filter(F.col("status") == "failed")
    return failed.select("ticker", "sector", "failed_at", "message").orderBy("ticker")
