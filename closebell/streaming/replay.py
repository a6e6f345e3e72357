"""Backfill a streaming job from a table of historical deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.sources.staging import land_deliveries
from closebell.streaming.job import DeliveryJob


def replay_deliveries(
    job: DeliveryJob, archive_df: DataFrame, landing: str, deliveries_per_run: int = 5
) -> None:
    """Replay archived deliveries through ``job`` in date order, by default one trading week per run.

    The job processes each delivery separately, stops after each run and resumes from its checkpoint.
    """
    dates = sorted(
        row.batch_date for row in archive_df.select("batch_date").distinct().collect()
    )
    for start in range(0, len(dates), deliveries_per_run):
        land_deliveries(
            archive_df.filter(
                F.col("batch_date").isin(dates[start : start + deliveries_per_run])
            ),
            landing,
        )
        job.catch_up(landing)
