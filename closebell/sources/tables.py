"""Parquet tables with atomic appends. Concurrent writers to the same table are not supported."""

from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from closebell.schemas import LONG
from closebell.sources.folders import pending_output_folder, list_folder, publish


class Table(Protocol):
    """The table interface required by the load, independent of the storage backend."""

    def read(self) -> DataFrame:
        """Return all stored rows."""

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically and return the number of rows written."""


class AppendOnlyFolderTable:
    """An append-only table with one ``commit=<n>`` subfolder per append.

    Rows are written to a hidden temporary folder that is then renamed, so readers never see partial
    output from a failed job. Pre-existing Parquet files in the folder are treated as part of the
    table, with partition values taken from their paths.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the rows stored at the time of the call. Later appends don't change the result."""
        names = [
            name
            for name in list_folder(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]
        external = {name for name in names if not name.startswith("commit=")}
        folders = (
            sorted(
                external.intersection(
                    list_folder(self.spark, self.path, only_folders=True)
                )
            )
            if external
            else []
        )
        dfs = [
            self._scan([f"{self.path}/{name}" for name in names if name not in folders])
        ]
        non_partition_paths = (
            f"{self.path}/{name}" for name in folders if "=" not in name
        )
        dfs += [
            AppendOnlyFolderTable(self.spark, folder, self.schema).read()
            for folder in non_partition_paths
        ]
        if partition_paths := [
            f"{self.path}/{name}" for name in folders if "=" in name
        ]:
            dfs.append(
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*partition_paths)
            )
        return reduce(DataFrame.union, (df.select(*self.schema.names) for df in dfs))

    def commits(self, before: int | None = None) -> list[int]:
        """Return the stored commit IDs in ascending order, optionally only those below ``before``."""
        names = list_folder(self.spark, self.path)
        commit_ids = sorted(
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        )
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def read_commits(self, commit_ids: list[int]) -> DataFrame:
        """Read the given commits. IDs with no stored commit, such as those of empty appends, are ignored."""
        return self._scan(
            [
                self._commit_path(commit_id)
                for commit_id in self.commits()
                if commit_id in commit_ids
            ]
        )

    def append(
        self, df: DataFrame, commit: int | None = None, even_if_empty: bool = False
    ) -> int:
        """Append ``df`` as the next commit and return the number of rows written.

        Streams pass their batch ID as ``commit`` for idempotency: repeating a stored commit is a no-op.
        Empty input creates no commit unless ``even_if_empty`` is set.
        """
        existing_commits = self.commits()
        if commit in existing_commits:
            return 0
        commit_id = max(existing_commits, default=-1) + 1 if commit is None else commit
        with pending_output_folder(self.spark, self.path) as temp_path:
            data_path = f"{temp_path}/rows"
            conform_to_schema(df, self.schema).write.parquet(data_path)
            row_count = self._scan([data_path]).count()
            if row_count or even_if_empty:
                publish(self.spark, data_path, self._commit_path(commit_id))
        return row_count

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commit={number}"

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class BranchTable:
    """A zero-copy branch of another table. Appends leave the base table unchanged."""

    def __init__(self, base_df: DataFrame, added_table: AppendOnlyFolderTable):
        self.base = conform_to_schema(base_df, added_table.schema)
        self.added = added_table

    def read(self) -> DataFrame:
        """Return the union of the base rows and the appended rows."""
        return self.base.unionByName(self.added.read())

    def read_marked(self, flag_col: str) -> DataFrame:
        """Return all rows with a boolean ``flag_col`` column that is true for the appended rows."""
        return self.base.withColumn(flag_col, F.lit(False)).unionByName(
            self.added.read().withColumn(flag_col, F.lit(True))
        )

    def append(self, df: DataFrame) -> int:
        """Append rows to the branch only."""
        return self.added.append(df)


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert appends only the changed rows and a read selects the latest row per key, so small
    updates to a large table stay cheap. Every ``snapshot_every`` upserts the table is compacted
    into a full snapshot, after which reads skip all older commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: tuple[str, ...],
        snapshot_every: int = 20,
    ):
        versioned_schema = StructType([*schema, StructField("revision", LONG)])
        self.schema = schema
        self.key = key
        self.snapshot_every = snapshot_every
        self.changes = AppendOnlyFolderTable(spark, f"{path}/changes", versioned_schema)
        self.snapshots = AppendOnlyFolderTable(
            spark, f"{path}/snapshots", versioned_schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before the given revision."""
        snapshot_ids, change_ids = self._live_commits(before)
        if snapshot_ids:
            base_df = self.snapshots.read_commits(snapshot_ids)
        else:
            base_df = self.changes.read_commits(change_ids[:1])
            change_ids = change_ids[1:]
        updates_df = self.changes.read_commits(change_ids)
        # While the updates are small, Spark broadcasts their keys and avoids shuffling the base rows.
        unchanged_df = base_df.join(updates_df, list(self.key), "left_anti")
        if len(change_ids) > 1:
            value_cols = [name for name in updates_df.columns if name not in self.key]
            latest_values = F.max_by(F.struct(*value_cols), "revision").alias("newest")
            updates_df = (
                updates_df.groupBy(*self.key)
                .agg(latest_values)
                .select(*self.key, "newest.*")
            )
        return unchanged_df.unionByName(updates_df).select(*self.schema.names)

    def upsert(self, df: DataFrame, revision: int | None = None) -> int:
        """Upsert ``df``, which must have one row per key. Repeating a stored ``revision`` is a no-op."""
        if revision is None:
            revision = self.next_revision()
        row_count = self.changes.append(
            df.withColumn("revision", F.lit(revision)), revision
        )
        _, change_ids = self._live_commits()
        if len(change_ids) >= self.snapshot_every:
            self.snapshots.append(
                self.read().withColumn("revision", F.lit(change_ids[-1])),
                change_ids[-1],
            )
        return row_count

    def replace(self, df: DataFrame, revision: int | None = None) -> int:
        """Overwrite the table with ``df``. Prefer this when most keys change, as later reads avoid a merge."""
        if revision is None:
            revision = self.next_revision()
        return self.snapshots.append(
            df.withColumn("revision", F.lit(revision)), revision, even_if_empty=True
        )

    def next_revision(self) -> int:
        """Return the latest stored revision plus one, or 0 if there is none."""
        return max(self.snapshots.commits() + self.changes.commits(), default=-1) + 1

    def _live_commits(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_ids = self.snapshots.commits(before)[-1:]
        snapshot_revision = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            commit_id
            for commit_id in self.changes.commits(before)
            if commit_id > snapshot_revision
        ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)
