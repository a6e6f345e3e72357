"""Utilities for merging byte ranges and removing them from texts."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import slice_text_batches

SPANS_TYPE = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def remove_spans(docs: DataFrame) -> DataFrame:
    """Merge each row's ``spans`` (null means none) and remove those byte ranges from its binary ``text``."""
    docs = docs.withColumn("spans", F.col("spans").cast(SPANS_TYPE))
    return docs.mapInArrow(_remove_spans_from_batches, docs.schema)


def total_length(spans: Column | str) -> Column:
    """Return the total length in bytes of ``spans``, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        flat_spans = zip(
            *(field.to_numpy().tolist() for field in batch["spans"].flatten().flatten())
        )
        span_counts = batch["spans"].value_lengths().fill_null(0).to_pylist()
        merged_spans = [
            merge_spans(next(flat_spans) for _ in range(count)) for count in span_counts
        ]
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), merged_spans):
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        updated_columns = {
            "text": pa.array(cleaned_texts, pa.binary()),
            "spans": pa.array(merged_spans, _ARROW_SPANS_TYPE),
        }
        yield pa.record_batch(
            {
                name: updated_columns.get(name, batch[name])
                for name in batch.schema.names
            }
        )
