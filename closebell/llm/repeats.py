"""Filter to rows whose key occurs more than once, in a single shuffle that avoids skew from hot keys.

Counts are pre-aggregated onto one row per key in each batch, and only those rows are partitioned by key
alone. The remaining rows are already known to have a repeated key, so they are salted by document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.arrays import group_by_row_count, group_start_mask

KEYED_ROWS_SCHEMA = "key long, ordinal long, variant long, count long"
_ROWS_PER_AGGREGATION = 500_000


def preaggregate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum ``count`` onto one row per ``key`` in each combined batch, and set it to zero on the other rows."""
    for batch_group in group_by_row_count(batches, _ROWS_PER_AGGREGATION):
        batch = pa.concat_batches(batch_group)
        order = np.argsort(batch["key"].to_numpy())
        group_starts = np.flatnonzero(group_start_mask(batch["key"].to_numpy()[order]))
        counts = np.zeros(batch.num_rows, np.int64)
        counts[order[group_starts]] = np.add.reduceat(
            batch["count"].to_numpy()[order], group_starts
        )
        yield batch.set_column(
            batch.schema.get_field_index("count"), "count", pa.array(counts)
        )


def filter_repeated_keys(keyed_rows: DataFrame) -> DataFrame:
    """Filter the output of ``preaggregate_counts`` to rows whose key occurs more than once.

    Adds ``total``, which is the key's overall count on rows with a nonzero ``count`` and zero on the others.
    """
    salt = F.when(F.col("count") == 0, F.col("ordinal").bitwiseXOR(F.col("variant")))
    return keyed_rows.withColumn(
        "total", F.sum("count").over(Window.partitionBy("key", salt))
    ).filter("total <> 1")
