"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of positional shingles. A document span that
contains all but ``m`` of them must contain at least one of any ``m + 1``, so only a window's
``m + 1`` rarest shingles (its prefix) need to be joined. Candidates from the join are pruned with
length and position filters, then verified word by word.

Texts are scanned twice, to count shingles and to find prefix shingles, and are never shuffled. A
fixed-size bitmap filters out irrelevant shingles during the scan. It can produce false positives, more
often for a very large benchmark, but the join discards them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.arrays import slice_text_batches
from closebell.llm.bitmap import Bitmap
from closebell.llm.corpus import with_text_hash, text_bytes, exclude_documents
from closebell.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize

_DOCUMENT_COLUMN = "document"
_PROBE_TYPE = pa.struct(
    [
        ("token", pa.int64()),
        ("position", pa.int64()),
        ("lead", pa.int32()),
        ("context", pa.binary()),
    ]
)
_PROBES_SCHEMA = (
    "doc_id long, text_hash long, n_words long, "
    "probes array<struct<token: long, position: long, lead: int, context: binary>>"
)


@dataclass(frozen=True)
class _ShingleFilter:
    """Approximate membership filter holding a bitmap of shingle hashes and the distinct shingle lengths."""

    bitmap: Bitmap
    lengths: list[int]

    @classmethod
    def of(cls, shingles_df: DataFrame) -> "_ShingleFilter":
        return cls(
            Bitmap.of(shingles_df, "token"),
            shingles_df.agg(F.collect_set("shingle_words")).first()[0],
        )

    def find(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start indices and hashes of the shingles that pass the filter, once per shingle length."""
        for length in self.lengths:
            hashes = words.shingle_hashes(length).view(np.int64)
            indices = np.flatnonzero(
                self.bitmap.may_hold(hashes) & words.in_one_text(length)
            )
            yield indices, hashes[indices]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find the words in each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each item is
    split into sliding windows of ``window_words`` words; a shorter item forms a single window, and an item
    without words has none. A document span matches a window of the same length if it has at least the
    fraction ``containment`` of the window's shingles at the same positions. 1.0 requires an exact match.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (sorted,
    zero-based word indices) and ``item_ids`` (sorted, distinct). Results depend only on the text, even for
    null or duplicate ids, and a null text has no words. An item with a null id still produces hits but is
    omitted from ``item_ids``.
    """
    if not 1 <= shingle_words <= window_words or not 0 < containment <= 1:
        raise ValueError(
            "shingles must fit in a window, and containment must be above 0 and at most 1"
        )
    texts_df = with_text_hash(docs)
    items_df = benchmark.select("item_id", text_bytes(benchmark).alias("text"))
    windows_df = items_df.mapInArrow(
        partial(
            _extract_windows, window_words=window_words, shingle_words=shingle_words
        ),
        f"item_id {dict(items_df.dtypes)['item_id']}, window binary, shingle_words int, tokens array<long>",
    )
    windows_df = materialize(windows_df, "benchmark-windows")
    prefixes_df = materialize(
        _select_prefix_shingles(windows_df, texts_df, containment), "window-prefixes"
    )
    probe_fn = partial(
        _find_probes, wanted=_ShingleFilter.of(prefixes_df), reach=window_words - 1
    )
    probes_df = materialize(texts_df.mapInArrow(probe_fn, _PROBES_SCHEMA), "probes")
    probes_df = probes_df.withColumn(_DOCUMENT_COLUMN, F.struct("doc_id", "text_hash"))

    matches_df = materialize(_verify_matches(probes_df, prefixes_df), "window-matches")
    hit_words_df = matches_df.select(
        _DOCUMENT_COLUMN,
        F.explode(F.sequence("first_word", "last_word")).alias("hit_words"),
    )
    item_ids_df = join_lookup(
        matches_df.select(_DOCUMENT_COLUMN, "window").distinct(), windows_df, "window"
    )
    hits_df = hit_words_df.unionByName(
        item_ids_df.select(_DOCUMENT_COLUMN, F.col("item_id").alias("item_ids")), True
    )
    array_cols = ("hit_words", "item_ids")
    hits_df = hits_df.groupBy(_DOCUMENT_COLUMN).agg(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in array_cols)
    )
    return join_lookup(
        probes_df.drop("probes"), hits_df, _DOCUMENT_COLUMN, "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in array_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_contamination`` hits, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, **options).filter(F.size("hit_words") > 0),
    )


def _select_prefix_shingles(
    windows_df: DataFrame, texts_df: DataFrame, containment: float
) -> DataFrame:
    """Select the rarest shingles of each distinct window, enough to guarantee that every match contains one."""
    num_shingles = F.size("tokens")
    min_overlap = F.greatest(F.ceil(F.round(num_shingles * containment, 9)), F.lit(1))
    shingles_df = (
        windows_df.drop("item_id")
        .distinct()
        .select(
            "*",
            num_shingles.alias("size"),
            min_overlap.alias("needed"),
            F.posexplode("tokens").alias("place", "token"),
        )
        .drop("tokens")
    )
    count_fn = partial(_count_shingles, wanted=_ShingleFilter.of(shingles_df))
    counts_df = texts_df.select("text").mapInArrow(count_fn, "token long, count long")
    counts_df = counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "token", "place"
        )
    )
    ranked_df = join_lookup(shingles_df, counts_df, "token", "left").withColumn(
        "rarity", rarity_rank
    )
    return ranked_df.filter(
        F.col("rarity") <= F.col("size") - F.col("needed") + 1
    ).drop("count", "rarity")


def _verify_matches(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    length = F.col("size") + F.col("shingle_words") - 1
    first_word = F.col("position") - F.col("place")
    in_bounds = (first_word >= 0) & (first_word + length <= F.col("n_words"))
    span = F.slice(_split_words("context"), F.col("lead") - F.col("place") + 1, length)
    candidates_df = join_lookup(
        probes_df.select(_DOCUMENT_COLUMN, "n_words", F.inline("probes")),
        prefixes_df,
        "token",
    )
    overlap = F.when(in_bounds, _count_shared_shingles(span, _split_words("window")))
    return candidates_df.filter(overlap >= F.col("needed")).select(
        _DOCUMENT_COLUMN,
        "window",
        first_word.alias("first_word"),
        (first_word + length - 1).alias("last_word"),
    )


def _split_words(col_name: str) -> Column:
    return F.split(F.col(col_name).cast("string"), " ")


def _count_shared_shingles(span: Column, window: Column) -> Column:
    """Count the shingles that match at the same position in two word arrays of equal length."""

    def update_counts(acc: Column, is_match: Column) -> Column:
        run = F.when(is_match, acc["run"] + 1).otherwise(0)
        return F.struct(
            run.alias("run"),
            (acc["found"] + (run >= F.col("shingle_words")).cast("int")).alias("found"),
        )

    initial = F.struct(F.lit(0).alias("run"), F.lit(0).alias("found"))
    return F.aggregate(
        F.zip_with(span, window, lambda left, right: left == right),
        initial,
        update_counts,
    )["found"]


def _extract_windows(
    batches: Iterable[pa.RecordBatch], window_words: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        hashes = {
            length: words.shingle_hashes(length).view(np.int64)
            for length in range(1, shingle_words + 1)
        }
        item_indices = []
        windows = []
        lengths = []
        tokens = []
        for item_idx in np.flatnonzero(words.counts):
            window_size = min(window_words, words.counts[item_idx])
            length = min(shingle_words, window_size)
            for start in range(
                words.firsts[item_idx], words.firsts[item_idx + 1] - window_size + 1
            ):
                item_indices.append(item_idx)
                windows.append(b" ".join(words.between(start, start + window_size)))
                lengths.append(length)
                tokens.append(hashes[length][start : start + window_size - length + 1])
        if item_indices:
            columns = [
                batch["item_id"].take(item_indices),
                windows,
                pa.array(lengths, pa.int32()),
                tokens,
            ]
            yield pa.record_batch(
                columns, ["item_id", "window", "shingle_words", "tokens"]
            )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: _ShingleFilter
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for _, tokens in wanted.find(
            TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )


def _find_probes(
    batches: Iterable[pa.RecordBatch], wanted: _ShingleFilter, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's prefix shingles, with up to ``reach`` context words on each side for verification."""
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        offsets = words.firsts.tolist()
        probes = [[] for _ in range(batch.num_rows)]
        for indices, tokens in wanted.find(words):
            for word_idx, doc_idx, token in zip(
                indices.tolist(), words.owners[indices].tolist(), tokens.tolist()
            ):
                start = max(word_idx - reach, offsets[doc_idx])
                end = min(word_idx + reach + 1, offsets[doc_idx + 1])
                probes[doc_idx].append(
                    (
                        token,
                        word_idx - offsets[doc_idx],
                        word_idx - start,
                        b" ".join(words.between(start, end)),
                    )
                )
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            words.counts,
            pa.array(probes, pa.list_(_PROBE_TYPE)),
        ]
        yield pa.record_batch(columns, ["doc_id", "text_hash", "n_words", "probes"])
