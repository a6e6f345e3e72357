"""Tests for SimHash fingerprints, LSH keys and connected components."""

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest

from closebell.llm.components import find_component_roots
from closebell.llm.golay import compute_lsh_keys, find_nearby_codewords
from closebell.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    sort_in_corpus_order,
    make_edge_case_documents,
    random_text,
    table,
)

ROWS = [
    *((doc_id, f"{random_text(1, 900)} ending{doc_id}") for doc_id in range(10, 16)),
    (1, "One"),
    (2, "one TWO"),
    (3, "one\ttwo\r\n"),
    (4, "É é b c"),
    (5, "é é b c"),
    *make_edge_case_documents(60_000),
]


@pytest.fixture(scope="module")
def expected():
    """Map each row to its fingerprint and the first row of its near-duplicate group."""
    fingerprints = {row: brute_force.simhash(row[1]) for row in ROWS}
    roots = brute_force.roots(
        brute_force.find_near_duplicate_pairs(fingerprints.values(), 2)
    )
    assert roots
    first_rows = {
        roots.get(fingerprints[row], fingerprints[row]): row
        for row in reversed(sort_in_corpus_order(ROWS))
    }
    return {
        row: (value, first_rows[roots.get(value, value)])
        for row, value in fingerprints.items()
    }


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in set(bits))) % 2**64 - 2**63


def test_each_word_has_one_or_six_nearby_codewords():
    codewords = find_nearby_codewords(
        np.random.default_rng(0).integers(2**23, size=2000)
    )
    assert {len(set(row)) for row in codewords} == {1, 6}


@pytest.mark.parametrize(
    "value", [0, 2**64 - 1, *(random.Random(seed).getrandbits(64) for seed in range(8))]
)
def test_fingerprints_within_hamming_distance_two_share_a_home_key(value):
    neighbours = np.array(
        [flip_bits(value, bits) for bits in combinations_with_replacement(range(64), 2)]
    )
    _, query_keys, is_query_home = compute_lsh_keys(np.array([flip_bits(value, [])]))
    fingerprints, keys, is_home = compute_lsh_keys(neighbours)
    assert set(fingerprints[np.isin(keys, query_keys[is_query_home])]) == set(
        neighbours
    )
    assert set(fingerprints[is_home & np.isin(keys, query_keys)]) == set(neighbours)


@pytest.mark.parametrize("distance, crowd", [(2, 1000), (2, 3), (1, 3)])
def test_components_match_brute_force_with_and_without_bucket_splitting(
    spark, distance, crowd
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(4)]
    rows = [
        (
            flip_bits(
                rng.choice(centres), rng.choices(range(0, 64, 3), k=rng.randint(1, 6))
            ),
        )
        for _ in range(500)
    ]
    components_df = find_fingerprint_components(
        table(spark, rows, fingerprint=pa.int64()), distance, crowd
    )
    assert dict(components_df.collect()) == brute_force.roots(
        brute_force.find_near_duplicate_pairs((row[0] for row in rows), distance)
    )


def test_long_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(-50, 50), 100)
    edges = [(max(edge), min(edge)) for edge in pairwise(nodes)]
    roots_df = find_component_roots(
        table(spark, edges, high=pa.int64(), low=pa.int64())
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(-49, 50), -50)


def test_near_duplicate_groups_match_brute_force(spark, expected):
    actual = find_near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter((row[0], expected[row][0], expected[row][1][0]) for row in ROWS)


def test_keeps_exactly_one_row_per_group(spark, expected):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_rows_by(deduped_df, "doc_id", "text") == Counter(
        {first_row for _, first_row in expected.values()}
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
