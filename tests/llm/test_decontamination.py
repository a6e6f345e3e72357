"""Tests for detecting and dropping documents contaminated with benchmark text."""

from collections import Counter

import pyarrow as pa
import pytest

from closebell.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    table,
    add_conflicting_columns,
    random_words,
)

QUESTION_WORDS = random_words(1, 25)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[5:15])),
    (2, "Four short WORDS, only"),
    (3, "solo"),
    (4, "?!"),
    (5, None),
    (6, "la " * 12),
    (None, "an item without id"),
    (7, " ".join(random_words(905, 20_000)[-10:])),
    (8, " ".join(random_words(907, 70)[-9:]) + " two"),
]
ROWS = [
    (1, f"{random_text(2, 30)} {', '.join(QUESTION_WORDS)}. {random_text(3, 30)}"),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:19])),
    (4, " ".join([*QUESTION_WORDS[:6], "changed", *QUESTION_WORDS[7:16]])),
    (5, "four-short\nwords ONLY and four short words"),
    (6, "Solo"),
    (7, "la " * 9 + "di " + "la " * 11),
    (8, " ".join(reversed(QUESTION_WORDS))),
    (9, "here is an item without id"),
    *make_edge_case_documents(),
]


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_contamination_matches_brute_force(spark, containment):
    result_df = find_contamination(
        make_documents_df(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        containment=containment,
    )
    expected = [
        (
            doc_id,
            *brute_force.contamination(text, BENCHMARK_ITEMS, containment=containment),
        )
        for doc_id, text in ROWS
    ]
    assert count_rows_by(
        result_df, "doc_id", "n_words", "hit_words", "item_ids"
    ) == Counter(expected)


def test_drops_only_contaminated_rows(spark):
    docs_df = make_documents_df(spark, ROWS)
    filtered_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert filtered_df.columns == docs_df.columns
    clean_rows = [
        row for row in ROWS if not brute_force.contamination(row[1], BENCHMARK_ITEMS)[1]
    ]
    assert count_rows_by(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert count_rows_by(result_df, "n_words", "hit_words", "item_ids") == {
        (2, (), ()): 1
    }
