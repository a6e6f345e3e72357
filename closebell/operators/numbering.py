"""Surrogate keys and row numbers computed without moving a whole dataset or group into a single partition."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.scratch import materialize, stored

ID_BUCKETS = 65_536


def max_across_tables(column: str, *tables: DataFrame) -> Column:
    """Return the maximum of ``column`` across ``tables``, with a lower bound of 0."""
    values = reduce(DataFrame.union, (table.select(column) for table in tables))
    return F.greatest(values.agg(F.max(column)).scalar(), F.lit(0))


def with_surrogate_ids(
    df: DataFrame, id_column: str, max_id: Column, key_columns: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``max_id``. As with a database sequence, the ids have gaps.

    ``key_columns`` must form a unique key. Rows are hashed into buckets by its first column, and
    each bucket assigns interleaved ids independently. The ids are deterministic for a given input,
    so task retries are safe.
    """
    bucket = F.pmod(F.xxhash64(key_columns[0]), F.lit(ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_columns))
        .cast("long")
        - 1
    )
    offsets = df.withColumn(id_column, row_index * ID_BUCKETS + bucket + 1)
    return offsets.withColumn(id_column, F.col(id_column) + max_id)


def with_row_number(
    df: DataFrame, output_column: str, group_by: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, for groups of any size.

    Range partitioning spreads the groups over evenly sized partitions. A row's number is its position
    within its group in that partition plus the group's row count in earlier partitions. The sorted
    rows are materialized because recomputing them could produce different partition boundaries.
    """
    with stored(df, "unsorted") as unsorted_df:
        sorted_df = unsorted_df.repartitionByRange(
            group_by, *order_by
        ).sortWithinPartitions(group_by, *order_by)
        indexed_df = sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
        positions = materialize(indexed_df, "positions")
    sizes = positions.groupBy(group_by, "slice").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    running_count = F.sum("size").over(Window.partitionBy(group_by).orderBy("slice"))
    offsets = sizes.select(
        F.struct(group_by, "slice").alias("part"),
        (running_count - F.col("last_serial")).alias("shift"),
    )
    joined_df = positions.withColumn("part", F.struct(group_by, "slice")).join(
        materialize(offsets, "shifts"), "part"
    )
    return joined_df.select(
        *df.columns, (F.col("serial") + F.col("shift")).alias(output_column)
    )
