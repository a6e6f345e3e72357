"""Near-duplicate detection with SimHash, using Golay-code locality-sensitive hashing (LSH) to find candidates.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of exact copies
becomes a single row. Distinct fingerprints are joined on the keys from ``golay.compute_lsh_keys``, and the
candidate pairs are verified by Hamming distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import slice_text_batches
from closebell.llm.components import find_component_roots
from closebell.llm.corpus import with_text_hash, only, text_bytes, exclude_documents
from closebell.llm.golay import MAX_DISTANCE, compute_lsh_keys
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize, stored

HASH_SEED = 42
_SHINGLES_PER_CHUNK = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, the bitwise strict majority of its XXH64 shingle hashes, as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(
            hashes[chunk_start : chunk_start + _SHINGLES_PER_CHUNK].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    group's minimum id), ``group_size`` (its row count) and ``is_representative``. The representative has the
    minimum id, with ties broken by the minimum text hash. Null and blank texts have fingerprint zero and are
    linked like any other. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    Duplicate rows get the same result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = with_text_hash(docs).mapInArrow(
        fingerprint_fn, "doc_id long, text_hash long, fingerprint long"
    )
    with stored(fingerprints, "fingerprints") as fingerprints:
        roots = find_fingerprint_components(fingerprints, max_distance)
        docs_with_root = join_lookup(
            fingerprints, roots, "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        docs_with_root = materialize(docs_with_root, "fingerprint-groups")
    sort_key = F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "text_hash")
    groups = docs_with_root.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return join_lookup(docs_with_root, groups, "root").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    If several rows share the representative's id and text, the row whose JSON encoding sorts first is kept.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    with stored(
        duplicates.groupBy("doc_id", "text_hash", "is_representative").count(), "copies"
    ) as duplicate_counts:
        unique_docs = exclude_documents(
            docs, duplicate_counts.filter("NOT is_representative OR count > 1")
        )
        tied_docs = only(
            docs, duplicate_counts.filter("is_representative AND count > 1")
        )
    row_struct = F.struct("*")
    tied_rows = tied_docs.select(
        "doc_id",
        F.xxhash64(text_bytes(tied_docs)).alias("text_hash"),
        row_struct.alias("row"),
    )
    deduplicated = tied_rows.groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 2, skew_threshold: int = 64
) -> DataFrame:
    """Return each non-root ``fingerprint`` with its ``root``, the minimum fingerprint in its connected component.

    A large cluster of near-duplicates creates hot buckets in which pairwise comparison would be quadratic.
    Buckets that are the home bucket of more than ``skew_threshold`` fingerprints are therefore handled by
    ``_find_midpoint_edges``, which finds the same components in linear work.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"three segments can find distances from 0 to {MAX_DISTANCE} bits"
        )
    lsh_keys = (
        fingerprints.select("fingerprint")
        .distinct()
        .mapInArrow(_generate_lsh_keys, "fingerprint long, key long, is_home boolean")
    )
    with stored(lsh_keys, "fuzzy-keys") as lsh_keys:
        bucket_counts = lsh_keys.groupBy("key").agg(
            F.count_if("is_home").alias("homes"), F.count("*").alias("members")
        )
        candidates = join_lookup(
            lsh_keys, bucket_counts.filter("homes > 0 AND members > 1"), "key"
        )
        with stored(candidates, "shared-keys") as candidates:
            unskewed = candidates.filter(F.col("homes") <= skew_threshold)
            skewed = candidates.filter(F.col("homes") > skew_threshold)
            edges = _find_verified_edges(
                unskewed, unskewed.filter("is_home"), max_distance
            )
            edges = edges.union(
                _find_midpoint_edges(
                    skewed.select("fingerprint").distinct(), max_distance
                )
            )
            return find_component_roots(edges).withColumnRenamed("node", "fingerprint")


def _find_verified_edges(
    probes: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    pairs = probes.select("key", F.col("fingerprint").alias("high")).join(
        targets.select("key", F.col("fingerprint").alias("low")), "key"
    )
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("low")))
    return pairs.filter(
        (F.col("high") > F.col("low")) & (distance <= max_distance)
    ).select("high", "low")


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by joining on midpoints, the values within one bit of a fingerprint.

    Any two fingerprints within two bits share a midpoint. The at most 65 fingerprints around a midpoint are
    all within two bits of each other, so linking each one to their minimum is enough.
    """
    flip_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    midpoints = fingerprints.select("fingerprint", F.explode(flip_masks).alias("flip"))
    midpoints = midpoints.withColumn(
        "key", F.col("fingerprint").bitwiseXOR(F.col("flip"))
    )
    targets = midpoints if max_distance == 2 else midpoints.filter("flip = 0")
    return _find_verified_edges(
        midpoints,
        targets.groupBy("key").agg(F.min("fingerprint").alias("fingerprint")),
        max_distance,
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _generate_lsh_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(compute_lsh_keys(batch["fingerprint"].to_numpy())),
            ["fingerprint", "key", "is_home"],
        )
