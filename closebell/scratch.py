"""Scratch storage for intermediate results, kept in a shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.folders import make_folder, temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A partition may be written as a single file. Small row groups still let all cores read it in parallel.
_PARTITION_OPTIONS = {"parquet.block.size": 2 << 20}

_active_scratch_roots: list[str] = []


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared scratch storage and return its path."""
    folder = _unique_path(spark, purpose)
    make_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a join broadcasts
    the result only if it is actually small.
    """
    return _write_and_read(rows, _unique_path(rows.sparkSession, purpose))


@contextmanager
def stored(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the actions inside a ``with`` block and delete the copy on exit."""
    with temporary_folder(
        rows.sparkSession, _current_scratch_root(rows.sparkSession), purpose
    ) as path:
        yield _write_and_read(rows, path, partition_by)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this process created inside the ``with`` block.

    Lazily evaluated DataFrames may depend on those folders, so consume them inside the block.
    Scratch folders created outside any such block are retained.
    """
    with temporary_folder(
        spark, _get_checkpoint_dir(spark), "closebell"
    ) as scratch_root:
        _active_scratch_roots.append(scratch_root)
        try:
            yield
        finally:
            _active_scratch_roots.remove(scratch_root)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.options(**(_PARTITION_OPTIONS if partition_by else {})).parquet(
        path, partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{_current_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def _current_scratch_root(spark: SparkSession) -> str:
    return (
        _active_scratch_roots[-1]
        if _active_scratch_roots
        else f"{_get_checkpoint_dir(spark)}/closebell"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(_local_temp_dir().name).as_uri()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="closebell-", ignore_cleanup_errors=True)
