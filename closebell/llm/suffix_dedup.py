"""Exact substring deduplication using a distributed merge sort of suffixes.

Sorting a suffix for every byte would shuffle about 100 times the corpus size. Instead, each window is
represented by the suffix at its anchor (minimizer), the quarter-window substring with the minimum hash.
Identical windows have their anchors at the same offset and adjacent windows usually share an anchor, so
about one suffix in 40 covers all windows without missing any duplicates.

1. Suffixes with a unique anchor cannot be part of a duplicate and are filtered out.
2. Each task sorts its suffixes into runs, resolves duplicates within each run, and front-codes the rest.
3. The runs are shuffled into buckets by common prefix, and each bucket is merged with a loser tree.
4. The longest-common-prefix (LCP) lengths from the merge identify the duplicate windows.

Hashes are used only to select and partition suffixes; bytes are removed only after a direct comparison.
Copies are reduced to one suffix per run before the shuffle. To avoid skew, the suffixes of a hot anchor (one
too frequent for a single bucket) are expanded to one per window, which distributes them across all buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm import arrays
from closebell.llm.corpus import DOCUMENT_KEY, sort_deterministically, with_document_key
from closebell.llm.repeats import (
    KEYED_ROWS_SCHEMA,
    preaggregate_counts,
    filter_repeated_keys,
)
from closebell.llm.spans import remove_spans, merge_spans
from closebell.llm.suffix_runs import (
    HEADER_DTYPE,
    SPAN_DTYPE,
    Suffixes,
    front_encode,
    merge_encoded_runs,
    find_repeated_windows,
)
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize

_WINDOWS_PER_CHUNK = 1 << 16
_RUN_BYTES = 5_000_000
_MAX_HOT_ANCHORS = 1 << 20
_RUNS_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *((name, pa.binary()) for name in ("heads", "rests", "behind", "settled")),
    ]
)


class _Anchors(NamedTuple):
    keys: np.ndarray
    starts: np.ndarray
    heads: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, bucket_size: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings are
    matched against the original input, may overlap their earlier copy, and never cross documents. ``bucket_size``
    is the approximate number of suffixes that one merge holds in memory, and does not affect the result.

    Returns one row per row of ``docs``: ``doc_id``, ``spans`` (the removed bytes, as merged half-open ranges)
    and ``text`` (the remaining UTF-8 bytes, which may be cut mid-character). Null text is treated as empty.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and all get the same result.
    """
    if not 1 <= window <= 10_000 or bucket_size < 1:
        raise ValueError(
            "the window must be from 1 to 10,000 bytes, and a bucket must hold something"
        )
    keyed_docs = with_document_key(docs)
    anchors = sort_deterministically(keyed_docs).mapInArrow(
        partial(_count_anchors, window=window), KEYED_ROWS_SCHEMA
    )
    anchors = materialize(filter_repeated_keys(anchors), "repeated-anchors")
    num_suffixes = anchors.agg(F.sum("count")).first()[0] or 0
    # At most _MAX_HOT_ANCHORS anchors can exceed this threshold, which bounds the size of the broadcast.
    hot_anchors = anchors.filter(
        F.col("total") > max(bucket_size, num_suffixes // _MAX_HOT_ANCHORS)
    )
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        hot_anchors.select("key").distinct().toArrow()["key"].to_numpy()
    )

    anchors_by_doc = anchors.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("key").alias("anchors")
    )
    runs = sort_deterministically(
        join_lookup(keyed_docs, anchors_by_doc, DOCUMENT_KEY, "left")
    ).mapInArrow(
        partial(
            _build_sorted_runs,
            window=window,
            buckets=num_suffixes // bucket_size + 1,
            crowded=hot_anchors,
        ),
        "bucket long, heads binary, rests binary, behind binary, settled binary",
    )
    spans = runs.groupBy("bucket").applyInArrow(
        lambda bucket: _merge_bucket(bucket, window),
        "ordinal long, variant long, start long, end long",
    )
    spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return remove_spans(
        join_lookup(keyed_docs, spans, DOCUMENT_KEY, "left").select(
            "doc_id", "spans", "text"
        )
    )


def _anchor_length(window: int) -> int:
    return max(1, window // 4)


def _extract_anchors(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[np.ndarray, _Anchors]]:
    """For each chunk, yield the batch's bytes, padded by a window, and the anchors of windows within a single text."""
    texts = batch["text"].to_pylist()
    padded = np.frombuffer(b"".join([bytes(window), *texts, bytes(window)]), np.uint8)
    doc_offsets = np.cumsum([0, *map(len, texts)])
    anchor_length = _anchor_length(window)
    for chunk_start in range(0, doc_offsets[-1] - window + 1, _WINDOWS_PER_CHUNK):
        hashes = arrays.rolling_hashes(
            padded[window:-window][
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
            ],
            anchor_length,
        )
        anchor_positions = arrays.sliding_argmin(hashes, window - anchor_length + 1)
        group_starts = np.flatnonzero(arrays.group_start_mask(anchor_positions))
        starts = anchor_positions[group_starts] + chunk_start
        doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
        headers = np.zeros(len(starts), HEADER_DTYPE)
        headers["ordinal"], headers["variant"] = (
            batch[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY
        )
        headers["position"] = starts - doc_offsets[doc_indices]
        headers["lead"] = starts - np.maximum(
            group_starts + chunk_start, doc_offsets[doc_indices]
        )
        last_window_starts = (
            np.append(group_starts[1:], len(anchor_positions)) - 1 + chunk_start
        )
        headers["length"] = (
            np.minimum(last_window_starts + window, doc_offsets[doc_indices + 1])
            - starts
        )
        has_full_window = headers["lead"] + headers["length"] >= window
        yield padded, _Anchors(
            hashes[starts[has_full_window] - chunk_start].view(np.int64),
            starts[has_full_window],
            headers[has_full_window],
        )


def _count_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def count_per_document(anchors: _Anchors) -> pa.RecordBatch:
        order = np.argsort(anchors.keys, kind="stable")
        columns = [
            anchors.keys[order],
            *(anchors.heads[name][order] for name in DOCUMENT_KEY),
        ]
        group_starts = np.flatnonzero(arrays.group_start_mask(*columns))
        counts = np.diff(group_starts, append=len(order))
        text_order = np.argsort(order[group_starts])
        columns = [
            *(column[group_starts[text_order]] for column in columns),
            counts[text_order],
        ]
        return pa.record_batch(columns, ["key", *DOCUMENT_KEY, "count"])

    anchor_chunks = (
        anchors
        for batch in arrays.slice_text_batches(batches)
        for _, anchors in _extract_anchors(batch, window)
    )
    return preaggregate_counts(map(count_per_document, anchor_chunks))


def _extract_candidate_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Suffixes]:
    for batch in arrays.slice_text_batches(batches):
        batch = batch.filter(batch["anchors"].is_valid())
        repeated_keys = np.sort(batch["anchors"].flatten().to_numpy())
        for padded, anchors in _extract_anchors(batch, window):
            is_repeated = (
                repeated_keys.take(
                    np.searchsorted(repeated_keys, anchors.keys), mode="clip"
                )
                == anchors.keys
            )
            yield Suffixes.cut(
                padded, anchors.starts[is_repeated], anchors.heads[is_repeated], window
            )


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int, crowded: Broadcast
) -> Iterator[pa.RecordBatch]:
    run_size = _RUN_BYTES // window
    for suffix_chunks in arrays.group_by_row_count(
        _extract_candidate_suffixes(batches, window), run_size
    ):
        suffixes, resolved_spans = _deduplicate_within_run(
            Suffixes.concatenate(suffix_chunks)
        )
        keys = _prefix_hashes(suffixes, _anchor_length(window))
        is_hot = np.isin(keys.view(np.int64), crowded.value)
        yield _partition_run(suffixes[~is_hot], keys[~is_hot], resolved_spans, buckets)
        hot_suffixes = suffixes[is_hot]
        chunk_size = max(1, run_size // window)
        for chunk_start in range(0, len(hot_suffixes), chunk_size):
            suffixes, resolved_spans = _deduplicate_within_run(
                hot_suffixes[chunk_start : chunk_start + chunk_size].one_per_window()
            )
            yield _partition_run(
                suffixes, _prefix_hashes(suffixes, window), resolved_spans, buckets
            )


def _deduplicate_within_run(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Return the sorted suffixes that contain a window's first occurrence in the run, and the duplicate spans."""
    suffixes = suffixes.sorted()
    spans, all_repeated = find_repeated_windows(suffixes.heads, suffixes.behind)
    return suffixes[~all_repeated], _merge_span_array(spans)


def _merge_span_array(spans: np.ndarray) -> np.ndarray:
    spans = spans[np.lexsort([spans["variant"], spans["ordinal"]])]
    doc_keys = spans[DOCUMENT_KEY]
    ranges = spans[["start", "end"]].tolist()
    merged_spans = [
        (*doc_keys[group_start].item(), *span)
        for group_start, group_end in arrays.group_bounds(
            spans["ordinal"], spans["variant"]
        )
        for span in merge_spans(ranges[group_start:group_end])
    ]
    return np.array(merged_spans, SPAN_DTYPE)


def _prefix_hashes(suffixes: Suffixes, length: int) -> np.ndarray:
    return arrays.row_hashes(suffixes.ahead[:, :length])


def _partition_run(
    suffixes: Suffixes, keys: np.ndarray, resolved_spans: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition a run into buckets. Resolved spans pass through as one extra row, bucketed by its first span."""
    runs = [
        (*run, b"")
        for run in front_encode(suffixes, arrays.mix_hashes(keys) % np.uint64(buckets))
    ]
    if len(resolved_spans):
        runs.append(
            (
                hash(resolved_spans[0].item()) % buckets,
                b"",
                b"",
                b"",
                resolved_spans.tobytes(),
            )
        )
    return arrays.rows_to_batch(runs, _RUNS_SCHEMA)


def _merge_bucket(runs: pa.Table, window: int) -> pa.Table:
    headers, preceding_bytes = merge_encoded_runs(
        *(runs[name].to_pylist() for name in ("heads", "rests", "behind")), window
    )
    resolved_spans = np.frombuffer(b"".join(runs["settled"].to_pylist()), SPAN_DTYPE)
    spans = np.concatenate(
        [find_repeated_windows(headers, preceding_bytes)[0], resolved_spans]
    )
    return pa.table({name: spans[name] for name in SPAN_DTYPE.names})
