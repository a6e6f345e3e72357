"""Tests for table storage: atomic appends, last-write-wins upserts and shared scratch space."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from closebell.operators.star import prices_by_natural_key
from closebell.plans.load import load_rows
from closebell.schemas import COMPANY_NAMES_SCHEMA, LONG, RAW_PRICES_SCHEMA, layout
from closebell.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_folder,
    scratch_space,
)
from closebell.sources.database import Database, DatabaseTable
from closebell.sources.folders import exists
from closebell.sources.staging import DELIVERY_ORDER
from closebell.sources.tables import (
    BranchTable,
    AppendOnlyFolderTable,
    KeyedTable,
    create_empty_df,
)
from closebell.sources.warehouse import Warehouse
from tests.builders import (
    day,
    make_delivery_rows,
    make_df,
    make_staged_row,
    collect_tuples,
)

ID_VALUE_SCHEMA = layout(id=LONG, value=LONG)


@pytest.fixture
def database(spark, tmp_path):
    """Return an in-memory Derby database embedded in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=3,
        text_type="VARCHAR(2000)",
    )


@pytest.fixture(params=["folder", "database"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return AppendOnlyFolderTable(spark, str(tmp_path / "pairs"), ID_VALUE_SCHEMA)
    return DatabaseTable(
        spark, request.getfixturevalue("database"), "pairs", ID_VALUE_SCHEMA
    )


def pairs(spark, start, end):
    return spark.range(start, end, numPartitions=4).withColumn("value", F.col("id") * 2)


def test_appends_accumulate_rows(spark, table):
    assert table.read().dtypes == [("id", "bigint"), ("value", "bigint")]
    counts = [
        table.append(df)
        for df in (
            pairs(spark, 0, 10),
            create_empty_df(spark, ID_VALUE_SCHEMA),
            pairs(spark, 10, 1200),
        )
    ]
    assert counts == [10, 0, 1190]
    assert sorted(collect_tuples(table.read())) == [(n, 2 * n) for n in range(1200)]


def test_failed_append_commits_no_rows(spark, table):
    table.append(pairs(spark, 0, 1))
    failing_df = pairs(spark, 1, 100).withColumn(
        "value", F.when(F.col("id") < 99, 1).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    assert collect_tuples(table.read()) == [(0, 0)]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    assert (
        table.append(
            pairs(spark, 0, 100).mapInArrow(fail_first_attempt, ID_VALUE_SCHEMA)
        )
        == 100
    )
    assert sorted(collect_tuples(table.read())) == [(n, 2 * n) for n in range(100)]


def test_database_append_rolls_back_on_constraint_violation(spark, database):
    table = DatabaseTable(spark, database, "pairs", ID_VALUE_SCHEMA)
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute('CREATE UNIQUE INDEX by_id ON pairs ("id")')
    table.append(pairs(spark, 99, 100))
    with pytest.raises(Exception, match="duplicate key"):
        table.append(pairs(spark, 0, 100))
    assert collect_tuples(table.read()) == [(99, 198)]
    assert not connection.getMetaData().getTables(None, None, "%DRAFT%", None).next()


def test_load_supports_database_backed_warehouse(spark, database, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path), database)
    for rows in (
        [make_staged_row(day(1), "A", 5)],
        [make_staged_row(day(1), "A", 6), make_staged_row(day(2), "A", 7)],
    ):
        load_rows(
            make_df(spark, RAW_PRICES_SCHEMA, make_delivery_rows(rows)),
            warehouse,
            create_empty_df(spark, COMPANY_NAMES_SCHEMA),
            DELIVERY_ORDER,
        )
    prices = collect_tuples(
        prices_by_natural_key(warehouse.star()),
        "ticker",
        "sector_name",
        "date",
        "close",
    )
    assert sorted(prices) == [("A", "Tech", day(1), 5), ("A", "Tech", day(2), 7)]


def test_folder_table_reads_existing_parquet_and_skips_duplicate_commit(
    spark, tmp_path
):
    path = str(tmp_path / "pairs")
    pairs(spark, 0, 2).write.parquet(path)
    table = AppendOnlyFolderTable(spark, path, ID_VALUE_SCHEMA)
    before_append_df = table.read()
    assert [table.append(pairs(spark, 2, 5), commit=7) for _ in range(2)] == [3, 0]
    assert (before_append_df.count(), table.read().count(), table.commits()) == (
        2,
        5,
        [7],
    )


def test_branch_append_does_not_modify_base(spark, tmp_path):
    branch = BranchTable(
        pairs(spark, 0, 2), AppendOnlyFolderTable(spark, str(tmp_path), ID_VALUE_SCHEMA)
    )
    branch.append(pairs(spark, 2, 3))
    assert sorted(collect_tuples(branch.read_marked("is_new"))) == [
        (0, 0, False),
        (1, 2, False),
        (2, 4, True),
    ]
    assert collect_tuples(branch.added.read()) == [(2, 4)]


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ("id",), snapshot_every=2)
    expected_states = [{}]
    for changes in [{1: 10, 2: 20}, {2: None}, {3: 30}, {1: 11}, {3: 31}]:
        table.upsert(make_df(spark, ID_VALUE_SCHEMA, changes.items()))
        expected_states.append(expected_states[-1] | changes)
    assert table.upsert(make_df(spark, ID_VALUE_SCHEMA, [(1, 99)]), revision=4) == 0
    assert [
        dict(table.read(before=revision).collect()) for revision in range(6)
    ] == expected_states
    assert not [
        path
        for path in table.read().inputFiles()
        if "changes" in path and "commit=4" not in path
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(pairs(spark, 0, 4), "test").inputFiles()
    )


def test_scratch_space_deletes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark, "test")
    with scratch_space(spark):
        inner_dir = create_scratch_folder(spark, "test")
        assert exists(spark, inner_dir)
    assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )
