"""Folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(
    spark: SparkSession, folder: str, only_folders: bool = False
) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(
        entry.getPath().getName()
        for entry in entries
        if not only_folders or entry.isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete anything left there on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def pending_output_folder(
    spark: SparkSession, parent: str
) -> AbstractContextManager[str]:
    """Return a ``temporary_folder``, hidden from readers of ``parent``, for output awaiting ``publish``."""
    return temporary_folder(spark, parent, "_draft")


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Publish all files in ``source`` at once by renaming it to ``target``, which must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was already published")
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def history_folder(folder: str) -> str:
    """Return the sibling of ``folder`` that stores the output and reports of previous runs."""
    return f"{folder.rstrip('/')}.history"


def archive_path(folder: str) -> str:
    """Return a timestamped path for archiving the contents of ``folder`` when it is replaced."""
    return f"{history_folder(folder)}/replaced-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def swap_in(spark: SparkSession, source: str, target: str, backup_path: str) -> None:
    """Replace ``target`` with ``source``, moving existing contents to ``backup_path`` and rolling back on failure."""
    if not exists(spark, target):
        publish(spark, source, target)
        return
    publish(spark, target, backup_path)
    try:
        publish(spark, source, target)
    except Exception:
        publish(spark, backup_path, target)
        raise


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
