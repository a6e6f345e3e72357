"""Tests for writing and reading staging CSV files. The malformed files used here are synthetic."""

import csv
import io
import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.queries import expected_sql, ingestion, loading
from closebell.schemas import (
    RAW_PRICES_SCHEMA,
    STAGED_TEXT_SCHEMA,
    STAGING_COLUMNS,
    STAGING_FILES_SCHEMA,
)
from closebell.sources import staging, untidy
from tests.awkward import HEADER, build_edge_case_tables
from tests.builders import (
    make_delivery_rows,
    make_df,
    settings,
    make_staged_row,
    collect_tuples,
    watching_jobs,
    write_dataset,
)
from tests.comparison import assert_matches_sql, assert_same_rows


def read_stored_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def parse_with_csv_module(files):
    for name, content in sorted(files):
        buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        header, *records = [fields for fields in csv.reader(buffer) if fields] or [[]]
        if set(STAGING_COLUMNS) <= set(header):
            for fields in records:
                if len(fields) <= len(header):
                    padded = fields + [""] * len(header)
                    yield name, *(
                        padded[header.index(column)] or None
                        for column in STAGING_COLUMNS
                    )


def make_adversarial_rows():
    rng = random.Random(4)
    tokens = [
        "a",
        "1",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "'",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "é",
        "🙂",
        "\ufeff",
        "\0",
        "null",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(8))
        for _ in range(3000)
    ]
    return [*rows, (None,) * 8, ("",) * 8, STAGING_COLUMNS, ("x" * 100_000,) * 8]


@pytest.mark.parametrize("read", [staging.read_raw_csv, staging.read_fetched_csv])
def test_arbitrary_text_round_trips_through_staging(spark, tmp_path, read):
    rows = make_adversarial_rows()
    assert staging.write_raw_csv(
        make_df(spark, STAGED_TEXT_SCHEMA, rows), str(tmp_path)
    )
    actual = collect_tuples(read(spark, str(tmp_path)), *STAGING_COLUMNS)
    assert_same_rows(actual, [tuple(value or None for value in row) for row in rows])


def test_write_overwrites_previous_data_unless_input_is_empty(spark, tmp_path):
    batches = [[make_staged_row("old", "A")] * 20, [make_staged_row("new", "A")], []]
    write_results = [
        staging.write_raw_csv(make_df(spark, STAGED_TEXT_SCHEMA, rows), str(tmp_path))
        for rows in batches
    ]
    assert write_results == [True, True, False]
    assert collect_tuples(staging.read_raw_csv(spark, str(tmp_path)), "date") == [
        ("new",)
    ]


def test_failed_write_preserves_previous_data(spark, tmp_path):
    staging_dir = str(tmp_path / "staging")
    staging.write_raw_csv(
        make_df(spark, STAGED_TEXT_SCHEMA, [make_staged_row("old", "A")]), staging_dir
    )
    failing_col = F.when(F.col("id") == 99, F.raise_error("disk on fire")).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="disk on fire"):
        staging.write_raw_csv(
            spark.range(100).withColumns(dict.fromkeys(STAGING_COLUMNS, failing_col)),
            staging_dir,
        )
    assert collect_tuples(staging.read_fetched_csv(spark, staging_dir), "date") == [
        ("old",)
    ]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        staging.write_raw_csv(
            make_df(spark, STAGED_TEXT_SCHEMA, [make_staged_row("x", "A")]),
            str(tmp_path),
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_strict_reader_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "date,ticker,sector,close,high,low,open,volume\n2025-01-02,A,X,1,2,3,4,5\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        staging.read_raw_csv(spark, str(tmp_path)).collect()


def test_strict_reader_flags_lines_with_wrong_field_count(spark, tmp_path):
    lines = [
        HEADER,
        "2025-01-02,A,X,1,2,3,4,5",
        "2025-01-03,A,X,1,2,3,4,52025-01-04,A",
        "2025-01-05,A",
        "",
    ]
    (tmp_path / "desk.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    df = staging.read_raw_csv(spark, str(tmp_path))
    assert collect_tuples(
        df.orderBy(*staging.FILE_ORDER), "volume", "fault", "fault_text"
    ) == [
        ("5", None, None),
        (None, "malformed_line", lines[2]),
        (None, "malformed_line", lines[3]),
    ]
    assert collect_tuples(df.select("ticker").dropna()) == [("A",)]


def test_large_file_is_split_across_tasks_and_preserves_line_order(spark, tmp_path):
    lines = [f"2025-01-02,A,X,1,1,1,1,{i}" for i in range(5000)]
    (tmp_path / "all.csv").write_text("\n".join([HEADER, *lines, "cut,off"]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}), watching_jobs(
        spark
    ) as count_first_stage_tasks:
        df = staging.read_raw_csv(spark, str(tmp_path))
        assert count_first_stage_tasks() > 10
        actual = collect_tuples(df.orderBy(*staging.FILE_ORDER), "volume", "fault")
    assert actual == [(str(i), None) for i in range(5000)] + [(None, "malformed_line")]


def test_land_deliveries_preserves_order_and_rejects_existing_partition(
    spark, tmp_path
):
    rows = make_delivery_rows(
        [make_staged_row("a", "A"), make_staged_row("b", "B")],
        [make_staged_row("c", "C")],
    )
    staging.land_deliveries(make_df(spark, RAW_PRICES_SCHEMA, rows), str(tmp_path))
    with pytest.raises(FileExistsError):
        staging.land_deliveries(
            make_df(spark, RAW_PRICES_SCHEMA, rows[-1:]), str(tmp_path)
        )
    assert_same_rows(
        collect_tuples(
            staging.read_deliveries(spark, str(tmp_path)), *RAW_PRICES_SCHEMA.names
        ),
        rows,
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch_date=2026-06-01",
        "batch_date=2026-06-02",
    ]


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir"])
def test_permissive_reader_matches_csv_module(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = parse_with_csv_module(read_stored_rows(data_dir, "staging_files"))
    assert_same_rows(ingestion.read_raw_csv(spark, data_dir).collect(), expected)


def test_rejected_files_and_malformed_lines_are_reported(spark, awkward_dir):
    faults = sorted(
        collect_tuples(
            ingestion.staging_faults(spark, awkward_dir),
            "file_name",
            "fault",
            "fault_text",
        )
    )
    expected_faults = [(n, "malformed_line") for n in (2, 3)] + [
        (n, "refused_file") for n in (4, 5, 6, 8, 9)
    ]
    assert [fault[:2] for fault in faults] == [
        (f"desk {n}+.csv", fault_type) for n, fault_type in expected_faults
    ]
    assert faults[0][2] == "2025-01-05,C,,1,1,1,1,1,2025-01-06,C"
    assert faults[2][2] == "date,ticker,sector,open,high,low,close"


def test_permissive_reader_reads_folder_and_rejected_files_are_quarantined(
    spark, tmp_path
):
    files = build_edge_case_tables()["staging_files"]
    for name, content in files:
        (tmp_path / name).write_bytes((content or "").encode())
    staged_df = untidy.read_untidy_csv(spark, str(tmp_path))
    valid_df = untidy.quarantine_invalid_rows(staged_df, str(tmp_path / "faults"))
    rejected_df = spark.read.parquet(str(tmp_path / "faults")).filter(
        "fault = 'refused_file'"
    )
    assert sorted(collect_tuples(rejected_df, "file_name")) == [
        (f"desk {n}+.csv",) for n in (4, 5, 6, 8, 9)
    ]
    assert any(not content for _, content in files)
    assert collect_tuples(
        valid_df.orderBy(*staging.FILE_ORDER), "file_name", *STAGING_COLUMNS
    ) == list(parse_with_csv_module(files))


def test_permissive_reader_matches_whole_file_parse_when_files_are_split(
    spark, sample_dir, tmp_path
):
    files = [
        (name, (content + "\n") * 5)
        for name, content in read_stored_rows(sample_dir, "staging_files")
        if content
    ]
    rng = random.Random(5)
    tokens = ["a", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n", "\r"]
    files += [
        (f"noise{n}.csv", HEADER + "\n" + "".join(rng.choices(tokens, k=12_000)))
        for n in range(3)
    ]
    multiline_records = (
        '\n2025-01-02,A,"Food\nDrink",1,2,3,4,5' * 999 + '\nx,"' + "long\n" * 5000 + '"'
    )
    files.append(("breaks.csv", HEADER + multiline_records))
    for name, content in files:
        (tmp_path / name).write_bytes(content.encode())
    expected_df = untidy.parse_staging_files(
        make_df(spark, STAGING_FILES_SCHEMA, files)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = untidy.read_untidy_csv(spark, str(tmp_path))
    actual = actual.orderBy(*staging.FILE_ORDER).collect()
    columns = ("file_name", *STAGING_COLUMNS, "fault", "fault_text")
    assert [tuple(row[name] for name in columns) for row in actual] == collect_tuples(
        expected_df.sort(*staging.FILE_ORDER), *columns
    )
    assert [row.line_id for row in actual if row.file_name == "breaks.csv"] == list(
        range(1, 2000, 2)
    )
    assert {row.fault for row in actual} == {None, "malformed_line", "refused_file"}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_initial_load_matches_loading_records_in_file_order(
    spark, request, tmp_path, dataset
):
    data_dir = request.getfixturevalue(dataset)
    records = parse_with_csv_module(read_stored_rows(data_dir, "staging_files"))
    tables = {
        "raw_prices": [
            (i, date(2026, 6, 1), *record[1:]) for i, record in enumerate(records)
        ],
        "company_names": read_stored_rows(data_dir, "company_names"),
    }
    assert_matches_sql(
        loading.initial_load(spark, data_dir),
        write_dataset(tmp_path, tables),
        expected_sql("run_load"),
    )
