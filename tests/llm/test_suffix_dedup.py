"""Tests for exact substring deduplication and the loser-tree merge it uses."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm import loser_tree
from closebell.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)


def common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def front_encode(strings):
    return [
        (lcp, string[lcp:])
        for lcp, string in zip(common_prefix_lengths(strings), strings)
    ]


def assert_matches_brute_force(spark, rows, window, **kwargs):
    expected = brute_force.remove_repeated_spans(rows, window)
    actual_df = remove_repeated_substrings(
        make_documents_df(spark, rows), window, **kwargs
    )
    assert count_rows_by(actual_df, "doc_id", "spans", "text") == Counter(
        (row[0], *expected[row]) for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)).map(
            sorted
        ),
        max_size=9,
    )
)
def test_loser_tree_merges_in_order_and_yields_common_prefix_lengths(runs):
    merged = list(loser_tree.merge_runs([front_encode(run) for run in runs]))
    iterators = [iter(run) for run in runs]
    expected = sorted(string for run in runs for string in run)
    assert [next(iterators[run_index]) for run_index, _ in merged] == expected
    assert [lcp for _, lcp in merged] == common_prefix_lengths(expected)


def test_merge_never_recompares_known_prefix(monkeypatch):
    common_prefix = loser_tree.common_prefix
    matched_lengths = []

    def spy_common_prefix(left, right, known):
        matched_lengths.append(common_prefix(left, right, known) - known)
        return known + matched_lengths[-1]

    monkeypatch.setattr(loser_tree, "common_prefix", spy_common_prefix)
    runs = [
        sorted(b"x" * 90 + b"%03d" % number for number in range(start, 800, 8))
        for start in range(8)
    ]
    total_lcp = sum(
        lcp for _, lcp in loser_tree.merge_runs([front_encode(run) for run in runs])
    )
    assert sum(matched_lengths) == total_lcp - sum(
        sum(common_prefix_lengths(run)) for run in runs
    )


def test_handles_duplicate_documents_passages_overlaps_and_edge_case_rows(spark):
    passage = random_text(1, 60).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{random_text(2, 40)} {passage} {random_text(3, 40)}"),
        (2, f"#{passage[:99]}#"),
        (3, f"#{passage[5:105]}#"),
        (4, passage[120:170]),
        (5, passage[170:250]),
        (6, "ab" * 400),
        (7, random_text(4, 30) * 3),
        *((doc_id, random_text(5, 90)) for doc_id in range(100, 130)),
        *make_edge_case_documents(),
    ]
    assert brute_force.remove_repeated_spans(rows, 100)[rows[2]] == (((1, 101),), b"##")
    assert_matches_brute_force(spark, rows[::-1], 100)


@pytest.mark.parametrize("window, bucket_size", [(13, 50_000), (13, 20), (1, 5)])
def test_repetitive_texts_match_brute_force_with_and_without_hot_anchors(
    spark, window, bucket_size
):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randint(0, 120))))
        for doc_id in rng.sample(range(99), 60)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_size=bucket_size)


def test_keeps_short_boilerplate_line_unless_its_context_repeats(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id % 70, 20)} {random_text(0, 11)} {random_text(doc_id + 100, 20)}",
        )
        for doc_id in range(1, 90)
    ]
    assert_matches_brute_force(spark, rows, 100, bucket_size=30)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
