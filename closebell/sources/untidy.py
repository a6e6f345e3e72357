"""Read third-party staging CSV whose headers vary from file to file.

Spark's CSV source applies one column order to all files in a folder, so these files are read as
text and their columns are mapped by header name per file. Short lines are padded with nulls and
empty lines are ignored. Invalid input produces a row with null fields, a ``fault`` and the offending
``fault_text``: one per file whose header lacks a staging column, and one per line with more fields
than its header.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.csv_text import (
    csv_fields,
    parse_csv_records,
    find_header_position,
)
from closebell.functions.parsing import blank_to_null
from closebell.operators.joins import join_lookup
from closebell.schemas import STAGING_COLUMNS
from closebell.sources.records import read_records
from closebell.sources.staging import FILE_ORDER, MALFORMED_LINE

log = logging.getLogger(__name__)

REJECTED_FILE = "refused_file"


def read_untidy_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as staged rows with the ``FILE_ORDER`` columns. Large files are read in parallel."""
    headers_df, lines_df = read_records(spark, folder)
    headers_df = _add_header_metadata(
        headers_df.withColumn("header_text", F.col("line"))
    )
    accepted_df = join_lookup(
        lines_df, headers_df.filter("accepted").drop("line_id", "line"), "file_name"
    )
    return _map_fields_to_columns(
        accepted_df.unionByName(headers_df.filter(~F.col("accepted")))
    )


def parse_staging_files(files_df: DataFrame) -> DataFrame:
    """Parse files given as ``file_name`` and ``body`` columns into staged rows with the ``FILE_ORDER`` columns."""
    records_df = files_df.select(
        "file_name",
        F.array_remove(parse_csv_records(F.col("body")), "").alias("records"),
    )
    with_header_df = _add_header_metadata(
        records_df.withColumn("header_text", F.get("records", 0))
    )
    exploded_lines = F.posexplode_outer(
        F.when(F.col("accepted"), F.col("records"))
    ).alias("line_id", "line")
    lines_df = with_header_df.select("*", exploded_lines).filter(
        ~F.col("accepted") | (F.col("line_id") > 0)
    )
    return _map_fields_to_columns(
        lines_df.withColumn("line_id", F.col("line_id").cast("long"))
    )


def filter_valid_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully against their file's header."""
    return staged_df.filter(F.col("fault").isNull()).drop("fault", "fault_text")


def filter_rejected_rows(staged_df: DataFrame) -> DataFrame:
    """Return one row per rejected file or malformed line."""
    return staged_df.filter(F.col("fault").isNotNull()).select(
        "file_name", "line_id", "fault", "fault_text"
    )


def quarantine_invalid_rows(staged_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write the rejected rows to a new folder as Parquet and return the valid rows."""
    filter_rejected_rows(staged_df).write.parquet(quarantine_folder)
    fault_counts = dict(
        staged_df.sparkSession.read.parquet(quarantine_folder)
        .groupBy("fault")
        .count()
        .collect()
    )
    if fault_counts:
        log.warning("set aside in %s: %s", quarantine_folder, fault_counts)
    return filter_valid_rows(staged_df)


def _add_header_metadata(files_df: DataFrame) -> DataFrame:
    """Parse ``header_text`` into its ``width``, the staging column ``positions``, and ``accepted`` if all exist."""
    header = F.col("header")
    return (
        files_df.withColumn("header", csv_fields(F.col("header_text")))
        .withColumn(
            "positions",
            F.array(*(find_header_position(name, header) for name in STAGING_COLUMNS)),
        )
        .withColumns(
            {
                "width": F.size(header),
                "accepted": F.forall("positions", lambda pos: pos.isNotNull()),
            }
        )
    )


def _map_fields_to_columns(lines_df: DataFrame) -> DataFrame:
    is_rejected_file = ~F.col("accepted")
    is_valid = F.col("accepted") & (F.size("fields") <= F.col("width"))
    return lines_df.withColumn("fields", csv_fields(F.col("line"))).select(
        *FILE_ORDER,
        *(
            F.when(
                is_valid,
                blank_to_null(F.try_element_at("fields", F.col("positions")[index])),
            ).alias(name)
            for index, name in enumerate(STAGING_COLUMNS)
        ),
        F.when(is_rejected_file, REJECTED_FILE)
        .when(~is_valid, MALFORMED_LINE)
        .alias("fault"),
        F.when(is_rejected_file, F.col("header_text"))
        .when(~is_valid, F.col("line"))
        .alias("fault_text"),
    )
