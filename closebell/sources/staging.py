"""Read and write this library's staging CSV format, which has a fixed header and preserves values verbatim.

Fields are read as strings so that invalid values are handled by validation, not by the reader. A line
with the wrong number of fields is returned with null fields, ``fault`` set and the raw line in
``fault_text``. A file with a different header fails the read; use the ``untidy`` module for such files.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.csv_text import csv_fields
from closebell.functions.parsing import blank_to_null
from closebell.schemas import (
    DATE,
    LONG,
    STAGED_TEXT_SCHEMA,
    STAGING_COLUMNS,
    STRING,
    layout,
)
from closebell.sources.folders import (
    pending_output_folder,
    history_folder,
    list_folder,
    make_folder,
    publish,
    archive_path,
    swap_in,
)
from closebell.sources.records import read_records

MALFORMED_LINE = "malformed_line"

# Sort keys that order staged rows by arrival.
FILE_ORDER = ("file_name", "line_id")
DELIVERY_ORDER = ("batch_date", "line_id")

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, the reader drops NUL characters.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Spark reads each multiline CSV file in a single task, so files are limited to about 150 MB.
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "columnNameOfCorruptRecord": "fault_text",
}

_STAGING_FILE_SCHEMA = StructType([*STAGED_TEXT_SCHEMA, *layout(fault_text=STRING)])
_DELIVERY_FILE_SCHEMA = StructType(
    [*STAGED_TEXT_SCHEMA, *layout(line_id=LONG, fault_text=STRING, batch_date=DATE)]
)
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def write_raw_csv(bars_df: DataFrame, folder: str) -> bool:
    """Overwrite the staging CSV in ``folder`` with ``bars_df`` and return whether anything was written.

    If the input is empty or the write fails, the existing data is left in place. Otherwise it is archived
    in the ``history_folder``. Raises ``FileExistsError`` if the folder contains anything but a previous write.
    """
    spark = bars_df.sparkSession
    history_path = history_folder(folder)
    if bars_df.isEmpty():
        return False
    if unexpected_files := _list_non_spark_files(spark, folder):
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, so it is not a staging folder"
        )
    with pending_output_folder(spark, history_path) as temp_path:
        bars_df.select(*STAGING_COLUMNS).write.options(**_WRITE_OPTIONS).csv(temp_path)
        swap_in(spark, temp_path, folder, archive_path(folder))
    return True


def is_raw_csv_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains only ``write_raw_csv`` output. Such rows have no arrival order."""
    return "_SUCCESS" in list_folder(spark, folder) and not _list_non_spark_files(
        spark, folder
    )


def read_fetched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_raw_csv`` output. No shuffle is needed because each file is small enough for one task."""
    return _mark_malformed(
        spark.read.schema(_STAGING_FILE_SCHEMA).options(**_READ_OPTIONS).csv(folder)
    )


def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read staging CSV from any folder or file, adding the ``FILE_ORDER`` columns. Large files are read in parallel."""
    headers_df, lines_df = read_records(spark, folder)
    if mismatch := headers_df.filter(
        csv_fields(F.col("line")) != F.lit(list(STAGING_COLUMNS))
    ).first():
        raise ValueError(
            f"{mismatch.file_name}: the header does not conform to the staging columns: {mismatch.line}"
        )
    fields = (
        blank_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(STAGING_COLUMNS)
    )
    fault_text = F.when(F.size("fields") != len(STAGING_COLUMNS), F.col("line")).alias(
        "fault_text"
    )
    parsed_df = lines_df.withColumn("fields", csv_fields(F.col("line")))
    return _mark_malformed(parsed_df.select(*FILE_ORDER, *fields, fault_text))


def land_deliveries(staged_df: DataFrame, landing: str) -> None:
    """Write staged rows to a landing folder, with one ``batch_date=<day>`` partition per delivery.

    ``line_id`` is written as a ninth column, which preserves row order across files without a sort.
    Each delivery is published atomically, oldest first, as the streaming jobs expect.
    """
    spark = staged_df.sparkSession
    with pending_output_folder(spark, landing) as temp_path:
        deliveries_df = staged_df.select(*STAGING_COLUMNS, "line_id", "batch_date")
        deliveries_df.write.options(**_WRITE_OPTIONS).partitionBy("batch_date").csv(
            temp_path
        )
        for name in list_folder(spark, temp_path):
            if name.startswith("batch_date="):
                publish(spark, f"{temp_path}/{name}", f"{landing}/{name}")


def read_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Read all deliveries in a landing folder, including the ``DELIVERY_ORDER`` columns."""
    return _mark_malformed(
        spark.read.schema(_DELIVERY_FILE_SCHEMA).options(**_READ_OPTIONS).csv(landing)
    )


def stream_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """Read deliveries as a stream. Each micro-batch contains all deliveries landed since the previous one."""
    make_folder(spark, landing)
    return _mark_malformed(
        spark.readStream.schema(_DELIVERY_FILE_SCHEMA)
        .options(**_READ_OPTIONS)
        .csv(landing)
    )


def _list_non_spark_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in list_folder(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]


def _mark_malformed(df: DataFrame) -> DataFrame:
    is_well_formed = F.col("fault_text").isNull()
    fields = {name: F.when(is_well_formed, F.col(name)) for name in STAGING_COLUMNS}
    return df.withColumns({**fields, "fault": F.when(~is_well_formed, MALFORMED_LINE)})
