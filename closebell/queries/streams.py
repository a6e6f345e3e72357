"""Queries that replay the staged deliveries through a streaming job and return its output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from closebell.operators.facts import get_stored_bars
from closebell.operators.star import prices_by_natural_key
from closebell.scratch import create_scratch_folder
from closebell.sources.dataset import Dataset
from closebell.streaming.alerts import SpikeAlerts
from closebell.streaming.boards import LatestBars, LiveIndicators, SectorCloses
from closebell.streaming.job import DeliveryJob
from closebell.streaming.load import IncrementalLoad, LoadAudit
from closebell.streaming.replay import replay_deliveries


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries incrementally and return the inserted prices."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.branch()
    _replay(
        IncrementalLoad(
            warehouse,
            create_scratch_folder(spark, "checkpoint"),
            dataset.table("company_names"),
        ),
        data_dir,
    )
    return prices_by_natural_key(
        replace(warehouse.star(), fact_prices=warehouse.fact_prices.added.read())
    )


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected, inserted, conflicting and late rows of each delivery."""
    job = LoadAudit(
        spark,
        create_scratch_folder(spark, "load-audit"),
        _read_initial_bars(spark, data_dir),
    )
    _replay(job, data_dir)
    return job.read()


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar with its return."""
    job = LatestBars(spark, create_scratch_folder(spark, "latest-bars"))
    _replay(job, data_dir)
    return job.read()


def stream_sector_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock count and average close per sector and date."""
    job = SectorCloses(spark, create_scratch_folder(spark, "sector-closes"))
    _replay(job, data_dir)
    return job.read()


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving averages and volatility for every delivered bar."""
    job = LiveIndicators(spark, create_scratch_folder(spark, "live-indicators"))
    _replay(job, data_dir)
    return job.read()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per volume spike, evaluated at the time its bar arrived."""
    job = SpikeAlerts(
        spark,
        create_scratch_folder(spark, "spike-alerts"),
        _read_initial_bars(spark, data_dir),
    )
    _replay(job, data_dir)
    return job.read()


def _read_initial_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return get_stored_bars(dataset.table("fact_prices"), dataset.table("dim_stock"))


def _replay(job: DeliveryJob, data_dir: str) -> None:
    replay_deliveries(
        job,
        Dataset(job.spark, data_dir).table("raw_prices"),
        create_scratch_folder(job.spark, "landing"),
    )
