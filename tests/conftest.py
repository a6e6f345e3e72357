"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebell.scratch import CHECKPOINT_DIR_KEY
from closebell.session import build_session
from tests.awkward import build_edge_case_tables
from tests.builders import write_dataset

_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # These two settings only reduce planning time for the many small queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Use a time zone far from UTC so that any time zone dependency shows up as a shifted date.
    "spark.sql.session.timeZone": "Pacific/Honolulu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session that retries a failed task once, to mimic a cluster."""
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = build_session("local[*,2]", _SPARK_CONF | catalog_conf)
    session.sparkContext.setLogLevel("FATAL")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    """Return the path to a dataset of about 70 stocks."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    """Return the path to a dataset of about 700 stocks, large enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset and return its path."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())
