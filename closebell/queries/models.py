"""Queries that fit a model to the price panel."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.models import clipping, clustering, comoving_pairs, unusual_bars
from closebell.models.linear import Forecast
from closebell.models.sector_inference import infer_sectors
from closebell.models.spike_forecast import forecast_spikes
from closebell.models.volatility_forecast import forecast_volatility
from closebell.operators.star import price_panel
from closebell.queries import HOLDOUT_START
from closebell.sources.dataset import Dataset

log = logging.getLogger(__name__)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast volatility 30 bars ahead for each holdout bar, and log the forecast error."""
    return _log_and_get_predictions(
        forecast_volatility(Dataset(spark, data_dir).panel(), cutoff)
    )


def spike_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a volume spike on the next bar for each holdout bar, and log evaluation metrics."""
    return _log_and_get_predictions(
        forecast_spikes(Dataset(spark, data_dir).panel(), cutoff)
    )


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by return, volatility and spike frequency."""
    return clustering.risk_clusters(Dataset(spark, data_dir).panel())


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's sector from its price moves and return it alongside the assigned sector."""
    return infer_sectors(
        price_panel(Dataset(spark, data_dir).star(), keep_unassigned=True)
    )


def unusual_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar relative to its stock's history."""
    return unusual_bars.unusual_bar_scores(Dataset(spark, data_dir).panel())


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's volatility after removing outlier returns."""
    return clipping.clipped_volatility(Dataset(spark, data_dir).panel())


def comoving_stock_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of highly correlated stocks."""
    return comoving_pairs.comoving_stock_pairs(Dataset(spark, data_dir).panel())


def _log_and_get_predictions(forecast: Forecast) -> DataFrame:
    log.info(
        "%s on the held-out period: %s",
        forecast.model,
        forecast.quality.first().asDict(),
    )
    return forecast.predictions
