"""End-to-end daily pipeline: fetch, stage, load and publish."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from closebell.operators.signals import get_latest_indicators
from closebell.operators.star import price_panel
from closebell.plans.ingestion import IngestionReport, run_ingestion
from closebell.plans.load import LoadReport, run_load
from closebell.plans.views import register_views
from closebell.sources.providers import Provider
from closebell.sources.warehouse import Warehouse, open_warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Ingestion and load reports, plus each stock's latest indicators. ``load`` is None if nothing was fetched."""

    ingestion: IngestionReport
    load: LoadReport | None
    standings: DataFrame


def daily_refresh(
    universe_df: DataFrame,
    provider: Provider,
    as_of: date,
    staging_dir: str,
    warehouse: Warehouse | str,
) -> RefreshReport:
    """Stage and load the bars for a ``symbol_universe``, then register the views. Reruns are idempotent."""
    spark = universe_df.sparkSession
    target = open_warehouse(spark, warehouse)
    ingestion_report = run_ingestion(universe_df, provider, as_of, staging_dir)
    load_report = (
        run_load(spark, staging_dir, target, universe_df)
        if ingestion_report.row_count
        else None
    )
    star = target.star()
    register_views(star)
    latest_indicators_df = get_latest_indicators(price_panel(star)).select(
        "ticker",
        "company_name",
        "sector_name",
        "bar_count",
        "last_date",
        "close",
        "ma_20",
        "ma_50",
    )
    return RefreshReport(ingestion_report, load_report, latest_indicators_df)
