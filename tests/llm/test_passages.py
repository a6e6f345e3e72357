"""Tests for seed chaining, alignment and fuzzy passage deduplication."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebell.llm import partners
from closebell.llm.alignment import align_chain
from closebell.llm.bitmap import BloomFilter
from closebell.llm.chaining import compute_chain_scores, find_collinear_chains
from closebell.llm.partners import find_earliest_matches
from closebell.llm.passages import remove_duplicate_passages
from tests.llm.brute_force import edit_distance
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    random_text,
    random_words,
)

PASSAGE = random_words(1, 200)
SCRAPPED = random_words(2, 60)


def apply_word_edits(original, interval):
    """Edit one word per ``interval``, cycling through substitution, deletion and insertion, except in the last ten."""
    result = []
    for position, word in enumerate(original, 1):
        is_edit = position % interval == 0 and position < len(original) - 10
        result += (
            [["other"], [], [word, "extra"]][position // interval % 3]
            if is_edit
            else [word]
        )
    return result


def wrap_in_filler(seed, passage):
    return " ".join(
        [random_text(1000 + seed, 40), *passage, random_text(2000 + seed, 40)]
    )


def make_filler_text(seed):
    return f"{random_text(1000 + seed, 40)}  {random_text(2000 + seed, 40)}"


TEXTS = {
    1: wrap_in_filler(1, PASSAGE),
    2: wrap_in_filler(2, PASSAGE[30:80]),
    3: wrap_in_filler(3, PASSAGE[30:79]),
    4: wrap_in_filler(4, apply_word_edits(PASSAGE, 14)),
    5: wrap_in_filler(5, apply_word_edits(PASSAGE, 3)),
    6: "\n".join(PASSAGE).replace("a", "A"),
    7: " ".join([*PASSAGE[120:], random_text(7, 60), *PASSAGE[:70]]),
    8: " ".join([*PASSAGE[:70], random_text(8, 60), *PASSAGE[130:]]),
    9: " ".join([random_text(9, 55), random_text(10, 30), random_text(9, 55)]),
    10: "echo " * 120,
    11: "echo " * 90,
    20: wrap_in_filler(20, SCRAPPED[:45]),
    21: wrap_in_filler(21, SCRAPPED[15:]),
    22: wrap_in_filler(22, SCRAPPED),
    23: wrap_in_filler(23, SCRAPPED),
    24: wrap_in_filler(24, [*SCRAPPED[:30], "other", *SCRAPPED[31:]]),
    30: wrap_in_filler(30, random_words(30, 80)),
    31: wrap_in_filler(31, random_words(30, 80)),
    32: wrap_in_filler(32, [*random_words(30, 80)[-48:], *random_words(2031, 4)]),
    **{
        doc_id: wrap_in_filler(doc_id, random_words(40, 60)[:45])
        for doc_id in range(40, 50)
    },
    **{
        doc_id: wrap_in_filler(doc_id, random_words(40, 60)[15:])
        for doc_id in range(50, 60)
    },
    60: wrap_in_filler(60, random_words(40, 60)),
    61: wrap_in_filler(61, apply_word_edits(random_words(40, 60), 14)),
    **{
        doc_id: wrap_in_filler(doc_id, random_words(3, 51))
        for doc_id in range(100, 160)
    },
    1000: wrap_in_filler(0, random_words(905, 20_000)[-60:]),
}
ROWS = [*TEXTS.items(), *make_edge_case_documents()]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_duplicate_passages(make_documents_df(spark, ROWS[::-1])).collect()


@pytest.fixture(scope="module")
def left(cleaned):
    return {row.doc_id: row.text for row in cleaned}


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 60), st.integers(0, 60)))
def test_fenwick_tree_scores_match_quadratic_recurrence(points):
    matches, expected = sorted(points.items()), []
    for x, y in matches:
        gains = [
            score - (x - px + y - py) / 16
            for (px, py), score in zip(matches, expected)
            if py < y
        ]
        expected.append(1 + max([0, *gains]))
    assert compute_chain_scores(matches, 1 / 16)[0] == expected
    chains = list(find_collinear_chains(matches, 1 / 16))
    assert sorted(match for chain in chains for match in chain) == matches
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1]
        for chain in chains
        for prev, curr in pairwise(chain)
    )


@pytest.mark.parametrize("seed", range(20))
def test_alignment_never_underestimates_edit_distance(seed):
    rng = random.Random(seed)
    source = rng.choices("abcde", k=120)
    text = apply_word_edits(source, rng.randint(2, 12))
    for match in align_chain(
        text, source, [(pos, pos) for pos in range(0, 110, 10)], 0.8
    ):
        min_edits = edit_distance(
            text[match.start : match.end], source[match.source_start : match.source_end]
        )
        assert match.edits >= min_edits and match.identity >= 0.8


def test_alignment_extends_over_edited_ends_within_identity_threshold():
    source = random_words(4, 60)
    text = [
        "other" if pos % 3 == 2 and not 17 < pos < 41 else word
        for pos, word in enumerate(source)
    ]
    assert align_chain(text, source, [(25, 25)], 0.75) == [(0, 59, 0, 59, 12)]
    assert [
        match.end - match.start for match in align_chain(text, source, [(25, 25)], 0.8)
    ] == [56]
    assert align_chain(text, source, [(25, 25)], 1) == [(18, 41, 18, 41, 0)]


def test_removes_exact_and_edited_duplicates_at_word_boundaries(left):
    duplicate_ids = [2, 4, *range(101, 160)]
    assert [left[doc_id] for doc_id in duplicate_ids] == [
        make_filler_text(doc_id) for doc_id in duplicate_ids
    ]
    assert (left[6], left[11], left[1000]) == ("", " ", make_filler_text(0))


def test_keeps_first_occurrences_and_short_or_dissimilar_passages(left):
    assert all(
        left[doc_id] == TEXTS[doc_id] for doc_id in (1, 3, 5, 10, 20, 21, 22, 100)
    )


def test_keeps_unique_text_between_duplicate_passages(left):
    assert (left[7], left[8]) == (f" {random_text(7, 60)} ", f" {random_text(8, 60)} ")
    assert left[9] == f"{random_text(9, 55)} {random_text(10, 30)} "


def test_detects_duplicate_passage_despite_earlier_fragments(cleaned):
    (row,) = (row for row in cleaned if row.doc_id == 23)
    assert (row.text, [passage.source_doc_id for passage in row.passages]) == (
        make_filler_text(23),
        [22],
    )


@pytest.mark.parametrize("doc_id, source", [(24, 22), (61, 60)])
def test_detects_edited_passage_regardless_of_earlier_fragment_count(
    cleaned, doc_id, source
):
    (row,) = (row for row in cleaned if row.doc_id == doc_id)
    assert (row.text, [passage.source_doc_id for passage in row.passages]) == (
        make_filler_text(doc_id),
        [source],
    )


@pytest.mark.parametrize("vocabulary", [8, 1000])
def test_earliest_matches_equal_all_pairs_alignment(vocabulary):
    rng = random.Random(vocabulary)
    halves = [rng.choices(range(1, vocabulary), k=40) for _ in range(2)]

    def apply_random_edits(half):
        edits = (
            [[word], [], [rng.randrange(1, vocabulary)], [word, word]] for word in half
        )
        return [
            word for choices in edits for word in rng.choices(choices, [12, 1, 1, 1])[0]
        ][:25]

    def has_alignment(text, source):
        return any(
            match.end - match.start >= 20
            for match in align_chain(text, source, [(25, 25)], 0.8)
        )

    rows = [
        [*apply_random_edits(halves[0])[::-1], 1, *apply_random_edits(halves[1])[:24]]
        for _ in range(60)
    ]
    pairs = [
        (row, source)
        for row in range(60)
        for source in range(row)
        if has_alignment(rows[row], rows[source])
    ]
    assert dict(
        find_earliest_matches(np.array(rows, np.uint32), [True] * 60, 20, 0.8)
    ) == dict(reversed(pairs))


@pytest.mark.parametrize("line, min_identity", [(3, 0.8), (14, 0.8), (3, 0.6), (3, 1)])
def test_earliest_matches_around_shared_line_equal_all_pairs_alignment(
    line, min_identity
):
    rng = np.random.default_rng(line)
    rows = rng.integers(1, 40, (80, 50), np.uint32)
    rows[40:] = np.where(
        rng.random((40, 50)) < np.linspace(0, 0.4, 40)[:, None], rows[40:], rows[:40]
    )
    rows[:, 24 : 24 + line], rows[::3, :20] = range(100, 100 + line), 0
    pairs = [(row, source) for row in range(80) for source in range(row)]
    aligned = [
        pair
        for pair in pairs
        if partners._aligned_words(*rows[list(pair)], min_identity) >= 20
    ]
    assert aligned and dict(
        find_earliest_matches(rows, [True] * 80, 20, min_identity)
    ) == dict(reversed(aligned))


def test_skips_alignment_of_unrelated_rows_sharing_a_line_and_common_words(monkeypatch):
    rows = np.random.default_rng(0).integers(1, 80, (300, 126), np.uint32)
    rows[:, 60:68], rows[-1, 20:] = range(100, 108), rows[150, 20:]
    calls, aligned_words = [], partners._aligned_words

    def spy_aligned_words(*args):
        calls.append(args)
        assert len(calls) < len(rows)
        return aligned_words(*args)

    monkeypatch.setattr(partners, "_aligned_words", spy_aligned_words)
    assert list(find_earliest_matches(rows, [True] * 300, 50, 0.8)) == [(299, 150)]


def test_splitting_hot_seed_across_tasks_gives_same_passages(
    spark, cleaned, monkeypatch
):
    monkeypatch.setattr("closebell.llm.passages._CONTEXTS_PER_TILE", 3)
    doc_ids = range(40, 62)
    actual = remove_duplicate_passages(
        make_documents_df(spark, [(doc_id, TEXTS[doc_id]) for doc_id in doc_ids])
    ).collect()
    assert sorted(actual) == sorted(row for row in cleaned if row.doc_id in doc_ids)


def test_bloom_filter_has_low_false_positive_rate_with_millions_of_keys(spark):
    keys_df = spark.range(2_000_000).select(F.xxhash64("id").alias("key"))
    bloom_filter = BloomFilter.of(keys_df, "key")
    assert bloom_filter.may_hold(keys_df.toArrow()["key"].to_numpy()).all()
    assert (
        bloom_filter.may_hold(
            np.random.default_rng(0).integers(-(2**63), 2**63, 1_000_000)
        ).mean()
        < 0.001
    )


def test_detects_exact_duplicate_whose_source_is_mostly_a_duplicate(cleaned):
    (row,) = (row for row in cleaned if row.doc_id == 32)
    assert (row.text, [passage.source_doc_id for passage in row.passages]) == (
        make_filler_text(32),
        [31],
    )


def test_detects_short_passages_with_scattered_edits(spark):
    """Check recall with eight edits in sixty words, which often leaves only one matching seed."""
    rng, rows = random.Random(0), []
    for doc_id in range(0, 600, 2):
        original, edit_positions = random_words(5000 + doc_id, 60), rng.sample(
            range(3, 57), 8
        )
        edited = [
            "other" if pos in edit_positions else word
            for pos, word in enumerate(original)
        ]
        rows += [
            (doc_id, wrap_in_filler(doc_id, original)),
            (doc_id + 1, wrap_in_filler(doc_id + 1, edited)),
        ]
    duplicates = (
        remove_duplicate_passages(make_documents_df(spark, rows))
        .filter("size(passages) > 0")
        .collect()
    )
    assert all(
        row.doc_id % 2 and row.passages[0].source_doc_id == row.doc_id - 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.9 * len(rows) / 2


def test_passage_offsets_and_identity_match_source(cleaned):
    for row in (row for row in cleaned if row.doc_id in range(30)):
        for passage in row.passages:
            words = (
                TEXTS[row.doc_id].encode()[passage.start : passage.end].lower().split()
            )
            source = (
                TEXTS[passage.source_doc_id]
                .encode()[passage.source_start : passage.source_end]
                .split()
            )
            assert len(words) == passage.n_words
            assert 1 - edit_distance(words, source) / max(
                len(words), len(source)
            ) == pytest.approx(passage.identity)


def test_handles_edge_case_rows(cleaned, left):
    assert Counter(row.doc_id for row in cleaned) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert [left[doc_id] for doc_id in (901, 902, 903, 906, None)] == [
        "",
        "",
        " \t\n",
        random_text(906, 70),
        "",
    ]
    assert sorted(len(row.passages) for row in cleaned if row.doc_id == 907) == [0, 1]


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []
