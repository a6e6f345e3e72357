"""Read CSV files of any size in parallel, including records with multiline fields.

Files are split by line. A line break can be inside a field only if the nearest preceding quote may open
a field and the nearest following quote may close one. The lines around such breaks are merged and split
into records using the grammar that ``parse_csv_records`` applies to a whole file, so the result does not
depend on the input split boundaries.
"""

from pathlib import PurePosixPath
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.csv_text import (
    may_close_quoted_field,
    may_open_quoted_field,
    split_records,
)
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize, stored

_BLOCK_KEY = ["file_name", "block_start"]


def read_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the header records and data records of a folder's files, ignoring empty lines.

    Both DataFrames have ``file_name``, ``line_id`` (the zero-based line on which the record starts) and ``line``.
    Every file gets a header row; its ``line`` is null if the file has no records, including zero-byte files.
    """
    text_df = spark.read.text(folder, lineSep="\n")
    with stored(_with_line_numbers(text_df), "lines") as lines_df:
        single_line_df = lines_df.filter(~F.col("is_tied")).withColumn(
            "line", F.regexp_replace("line", r"\r\z", "")
        )
        records_df = single_line_df.select("file_name", "line_id", "line").union(
            _merge_multiline_records(lines_df.filter("is_tied"))
        )
        records_df = materialize(records_df.filter(F.col("line") != ""), "records")
    file_names = pa.array(
        [unquote(PurePosixPath(uri).name) for uri in text_df.inputFiles()], pa.string()
    )
    first_lines_df = materialize(
        records_df.groupBy("file_name").agg(F.min("line_id").alias("first_line")),
        "first-lines",
    )
    records_df = join_lookup(records_df, first_lines_df, "file_name")
    is_header = F.col("line_id") == F.col("first_line")
    headers_df = spark.createDataFrame(pa.table({"file_name": file_names})).join(
        records_df.filter(is_header), "file_name", "left"
    )
    return materialize(headers_df.drop("first_line"), "headers"), records_df.filter(
        ~is_header
    ).drop("first_line")


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number each line and flag whether it may continue the previous line (``continues``) or be part of a multiline record (``is_tied``)."""
    # Spark percent-encodes the file name, but leaves plus signs unescaped.
    file_name = F.col("_metadata.file_name")
    lines_df = text_df.select(
        F.when(
            file_name.contains("%"),
            F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))),
        ).otherwise(file_name),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
        "value",
        may_open_quoted_field(F.col("value")),
        may_close_quoted_field(F.col("value")),
    ).toDF(*_BLOCK_KEY, "serial", "line", "opens", "closes")

    quoted_line_serial = F.when(F.col("opens").isNotNull(), F.col("serial"))
    block_stats_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("size"),
        F.max_by("opens", quoted_line_serial).alias("opens"),
        F.min_by("closes", quoted_line_serial).alias("closes"),
    )
    preceding_blocks, following_blocks = (
        _preceding_rows_window(["file_name"], sort_order("block_start"))
        for sort_order in (F.asc, F.desc)
    )
    block_context_df = block_stats_df.select(
        *_BLOCK_KEY,
        F.zeroifnull(F.sum("size").over(preceding_blocks)).alias("lines_before"),
        F.last("opens", ignorenulls=True).over(preceding_blocks).alias("opened_before"),
        F.last("closes", ignorenulls=True).over(following_blocks).alias("closed_after"),
    )

    preceding_lines, following_lines = (
        _preceding_rows_window(_BLOCK_KEY, sort_order("serial"))
        for sort_order in (F.asc, F.desc)
    )
    opened_before = F.coalesce(
        F.last("opens", ignorenulls=True).over(preceding_lines),
        "opened_before",
        F.lit(False),
    )
    closed_after = F.coalesce(
        F.last("closes", ignorenulls=True).over(following_lines),
        "closed_after",
        F.lit(False),
    )
    continues_previous = opened_before & F.coalesce("closes", closed_after)
    continues_on_next = F.coalesce("opens", opened_before) & closed_after
    return lines_df.join(materialize(block_context_df, "blocks"), _BLOCK_KEY).select(
        *_BLOCK_KEY,
        (F.col("lines_before") + F.count("*").over(preceding_lines)).alias("line_id"),
        "line",
        continues_previous.alias("continues"),
        (continues_previous | continues_on_next).alias("is_tied"),
    )


def _merge_multiline_records(multiline_df: DataFrame) -> DataFrame:
    group_start = F.when(~F.col("continues"), F.col("line_id"))
    carryover_df = multiline_df.groupBy(*_BLOCK_KEY).agg(
        F.max(group_start).alias("carried")
    )
    carryover_df = carryover_df.withColumn(
        "carried",
        F.max("carried").over(
            _preceding_rows_window(["file_name"], F.asc("block_start"))
        ),
    )
    group_id = F.coalesce(
        group_start,
        F.max(group_start).over(_preceding_rows_window(_BLOCK_KEY, F.asc("line_id"))),
        "carried",
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    grouped_lines = (
        multiline_df.join(carryover_df, _BLOCK_KEY)
        .withColumn("piece", group_id)
        .groupBy("file_name", "piece")
    )
    records_df = grouped_lines.agg(
        split_records(F.array_join(sorted_lines, "\n")).alias("records")
    )
    records_df = records_df.select(
        "file_name", "piece", F.posexplode("records").alias("place", "line")
    )
    line_offset = F.sum(F.regexp_count("line", F.lit("\n")) + 1).over(
        _preceding_rows_window(["file_name", "piece"], F.asc("place"))
    )
    return records_df.select(
        "file_name",
        (F.col("piece") + F.zeroifnull(line_offset)).alias("line_id"),
        "line",
    )


def _preceding_rows_window(
    partition_columns: list[str], order_by: Column
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
