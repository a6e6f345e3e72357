"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and vectors are hash-partitioned into blocks, and each (query block, vector block) pair forms a tile.
The integer matrix product of a tile's codes gives the distances between the quantised vectors. By the triangle
inequality, the true distance differs from that by at most the sum of the two quantisation errors, so a pair
whose lower bound exceeds the query's k-th smallest upper bound can be pruned. The remaining candidates are
rescored in double precision, and the per-tile results are merged with a top-k heap per query.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.arrays import rows_to_batch, positions_in_groups, group_start_mask
from closebell.scratch import materialize

_MAX_QUANTIZED_VALUE = 127
_ROUNDING_TOLERANCE = 1e-6
_QUERIES_PER_CHUNK = 128
_ROWS_PER_CHUNK = 10_000
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class Quantised(NamedTuple):
    """Vectors approximated as ``scales`` times int8 ``codes``, with a per-vector bound on the quantisation error."""

    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise non-zero vectors using a separate scale for each vector."""
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        return cls(codes, scales, squared_norms, errors)


def compute_distance_bounds(
    queries: Quantised, vectors: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance for every (query, vector) pair."""
    # BLAS has no integer matmul, but a float matmul is exact if the dtype is wide enough to hold the sums.
    matmul_dtype = (
        np.float32
        if queries.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    dot_products = (
        queries.codes.astype(matmul_dtype) @ vectors.codes.astype(matmul_dtype).T
    )
    squared_distances = queries.squared_norms[:, None] + vectors.squared_norms
    squared_distances -= 2 * np.outer(queries.scales, vectors.scales) * dot_products
    distances = np.sqrt(np.maximum(squared_distances, 0))
    margins = queries.errors[:, None] + vectors.errors
    return distances - margins, distances + margins


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 4096
) -> DataFrame:
    """Find the ``k`` nearest ``vectors`` for each of ``queries``. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance. Ties are broken
    by the smaller id, and a query never matches its own id. Rows are dropped if the id is null, or the vector
    is null, empty, all zeros or contains a null or non-finite component. Rows are deduplicated by id, keeping
    the lexicographically smallest vector, and vectors of different dimensions are never compared.
    ``block_rows`` limits memory use per task and does not affect the result.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    queries, vectors = materialize(_clean_embeddings(queries), "queries"), materialize(
        _clean_embeddings(vectors), "vectors"
    )
    num_query_blocks, num_vector_blocks = (
        df.count() // block_rows + 1 for df in (queries, vectors)
    )
    query_tiles = _group_by_tile(
        queries, _assign_block(num_query_blocks), _explode_blocks(num_vector_blocks)
    )
    vector_tiles = _group_by_tile(
        vectors, _explode_blocks(num_query_blocks), _assign_block(num_vector_blocks)
    )
    candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score double",
    )
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_tiles, k=k), from_arrow_schema(_NEIGHBOURS_SCHEMA)
    )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _group_by_tile(
    df: DataFrame, query_block: Column, vector_block: Column
) -> GroupedData:
    tile_keys = {
        "query_block": query_block,
        "vector_block": vector_block,
        "dimensions": F.size("embedding"),
    }
    return df.select(
        "*", *(column.alias(name) for name, column in tile_keys.items())
    ).groupBy(*tile_keys)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1).astype(
        np.float64
    )


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``max_copies`` occurrences of each distinct vector."""
    row_bytes = vectors.view(f"V{vectors.strides[0]}")[:, 0]
    order = np.argsort(row_bytes, kind="stable")
    return np.sort(
        order[positions_in_groups(group_start_mask(row_bytes[order])) < max_copies]
    )


def _search_tile(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if query_table.num_rows and vector_table.num_rows:
        (query_ids, queries), (vector_ids, vectors) = _to_matrix(
            query_table
        ), _to_matrix(vector_table)
        # Duplicate vectors tie on distance, so only k copies are needed, plus one in case the query is among them.
        eligible = _limit_duplicates(vectors, k + 1)
        vector_ids = vector_ids[eligible]
        vectors = vectors[eligible]
        quantised = Quantised.of(vectors)
        kth = min(k, len(vector_ids) - 1)
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            chunk = slice(start, start + _QUERIES_PER_CHUNK)
            lower, upper = compute_distance_bounds(
                Quantised.of(queries[chunk]), quantised
            )
            is_candidate = (lower <= np.partition(upper, kth, axis=1)[:, [kth]]) & (
                query_ids[chunk, None] != vector_ids
            )
            for query_id, query, mask in zip(
                query_ids[chunk], queries[chunk], is_candidate
            ):
                scores = np.sqrt(np.square(vectors[mask] - query).sum(axis=1))
                top_k = np.argsort(scores, kind="stable")[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        vector_ids[mask][top_k],
                        scores[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _merge_tiles(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Select and rank each query's top ``k`` candidates by streaming them through a bounded heap."""
    candidates = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    ranked = (
        (query_id, rank, vec_id, score)
        for _, rows in groupby(candidates, itemgetter(0))
        for rank, (query_id, vec_id, score) in enumerate(
            heapq.nsmallest(k, rows, itemgetter(2, 1)), 1
        )
    )
    while rows := list(islice(ranked, _ROWS_PER_CHUNK)):
        yield rows_to_batch(rows, _NEIGHBOURS_SCHEMA)
