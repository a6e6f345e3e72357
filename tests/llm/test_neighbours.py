"""Tests for the block nearest-neighbour join, checked against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm.neighbours import (
    Quantised,
    compute_distance_bounds,
    find_nearest_neighbours,
)
from tests.llm.samples import table, add_conflicting_columns


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_distance_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    lower, upper = compute_distance_bounds(Quantised.of(vectors), Quantised.of(vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_distance_bounds_prune_most_candidate_pairs():
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    lower, upper = compute_distance_bounds(
        Quantised.of(vectors[:20]), Quantised.of(vectors)
    )
    assert (lower <= np.sort(upper)[:, [10]]).mean() < 0.02


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_neighbours_are_exact_with_many_duplicate_vectors(spark, block_rows):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(300, 16))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 300, 10):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    assert (
        sorted(
            find_nearest_neighbours(
                df.filter("vec_id % 10 = 0"), df, 10, block_rows
            ).collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 1.0, 1.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 2.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(find_nearest_neighbours(df, df).collect()) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    assert find_nearest_neighbours(df, make_embeddings_df(spark, [])).collect() == []
    assert find_nearest_neighbours(make_embeddings_df(spark, []), df).collect() == []
