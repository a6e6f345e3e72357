"""Tests for mixing data sources with Pfair (proportionate-fair) scheduling."""

import math
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from closebell.llm.mixing import mix_sources, schedule_mix, compute_tempered_weights
from tests.llm.samples import (
    count_rows_by,
    make_edge_case_documents,
    has_python_or_rdd_step,
    table,
    add_conflicting_columns,
)


def make_source_documents_df(spark, rows):
    return add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def make_corpus_df(spark, source_sizes):
    return make_source_documents_df(
        spark,
        (
            (doc_id, "text", source)
            for doc_id, source in enumerate(Counter(source_sizes).elements())
        ),
    )


def earliest_deadline_first(weights, block_counts):
    """Return the source scheduled in each slot, stopping when the next source has no blocks left."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    order = []
    while True:
        released_sources = [
            source
            for source in shares
            if math.floor(order.count(source) / shares[source]) <= len(order)
        ]
        next_source = min(
            released_sources,
            key=lambda source: (
                math.ceil((order.count(source) + 1) / shares[source]),
                source,
            ),
        )
        if order.count(next_source) == block_counts[next_source]:
            return order
        order.append(next_source)


@pytest.mark.parametrize(
    "weights, block_docs",
    [
        ({"hot": 10, **dict.fromkeys("abcdefghij", 1)}, 1),
        ({"hot": 7, "a": 5, "b": 3, "c": 2}, 3),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights, block_docs):
    source_sizes = {source: 600 if source == "hot" else 60 for source in weights}
    schedule_df = schedule_mix(make_corpus_df(spark, source_sizes), weights, block_docs)
    rows = schedule_df.collect()
    assert not has_python_or_rdd_step(schedule_df)
    assert len({row.position for row in rows}) == sum(source_sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mixed_rows = sorted(
        (row.position, row.document.source) for row in rows if row.in_mix
    )
    assert [position for position, _ in mixed_rows] == list(range(len(mixed_rows)))
    order = [source for _, source in mixed_rows[::block_docs]]
    assert order == earliest_deadline_first(
        weights, {source: size // block_docs for source, size in source_sizes.items()}
    )
    for source, weight in weights.items():
        share = Fraction(weight, sum(weights.values()))
        assert all(
            abs(order[:end].count(source) - share * end) < 1
            for end in range(len(order) + 1)
        )


def test_mix_preserves_columns_and_order_is_independent_of_partitioning(spark):
    docs_df = make_corpus_df(spark, {"a": 90, "b": 30, "c": 9})
    weights = {"a": 0.25, "b": 0.75, "c": 0, "absent": 1}
    mixed_df = mix_sources(docs_df, weights)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 10, "b": 30}
    assert mixed_df.collect() == mix_sources(docs_df.repartition(5), weights).collect()


def test_tempering_downsamples_only_large_sources(spark):
    source_sizes = {"hot": 400, "a": 40, "b": 39, "c": 20, "stray": 1}
    docs_df = make_corpus_df(spark, source_sizes)
    expected_weights = source_sizes | {"hot": 200}
    assert dict(compute_tempered_weights(docs_df).collect()) == expected_weights
    mixed_rows = mix_sources(docs_df, compute_tempered_weights(docs_df)).collect()
    assert [row.source for row in mixed_rows] == earliest_deadline_first(
        expected_weights, source_sizes
    )


def test_small_sources_in_large_corpus_keep_all_documents(spark):
    source_sizes = {
        "hot": 20_000,
        "a": 9001,
        "b": 4999,
        "c": 1234,
        "d": 11,
        "e": 3,
        "stray": 1,
    }
    docs_df = make_corpus_df(spark, source_sizes)
    weights = dict(compute_tempered_weights(docs_df).collect())
    mixed_counts = Counter(
        row.source
        for row in mix_sources(docs_df, compute_tempered_weights(docs_df))
        .select("source")
        .collect()
    )
    assert all(
        mixed_counts[source] == source_sizes[source]
        for source in ("b", "c", "d", "e", "stray")
    )
    assert all(
        abs(
            mixed_counts[source]
            - mixed_counts.total() * weights[source] / sum(weights.values())
        )
        < 1
        for source in source_sizes
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"hot": 9973, "a": 4001, "b": 2500, "c": 7, "d": 3, "e": 2, "f": 1},
        {
            "hot": 0.6,
            "a": 1 / 3,
            "b": 0.1,
            "c": 0.0007,
            "d": 0.0003,
            "e": 0.0001,
            "f": 1e-12,
        },
    ],
)
def test_long_mix_matches_sequential_schedule_with_exact_weights(spark, weights):
    source_sizes = dict.fromkeys(weights, 20) | {"hot": 12_000, "a": 6000, "b": 3000}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    periods = {
        source: sum(exact_weights.values()) / weight
        for source, weight in exact_weights.items()
    }
    order, scheduled_counts = [], Counter()
    while scheduled_counts <= Counter(source_sizes):
        released_sources = [
            source
            for source in periods
            if scheduled_counts[source] * periods[source] < len(order) + 1
        ]
        order.append(
            min(
                released_sources,
                key=lambda source: (
                    math.ceil((scheduled_counts[source] + 1) * periods[source]),
                    source,
                ),
            )
        )
        scheduled_counts[order[-1]] += 1

    rows = schedule_mix(make_corpus_df(spark, source_sizes), weights).collect()
    assert sorted(
        (row.slot, row.document.source) for row in rows if row.in_mix
    ) == list(enumerate(order[:-1]))
    assert len({row.slot for row in rows}) == sum(source_sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_mix_includes_every_edge_case_row(spark):
    rows = [(*row, None) for row in make_edge_case_documents()]
    assert count_rows_by(
        mix_sources(make_source_documents_df(spark, rows), {None: 1}),
        "doc_id",
        "text",
        "source",
    ) == Counter(rows)


def test_handles_empty_corpus_or_no_valid_weights(spark):
    empty_df = make_corpus_df(spark, {})
    assert schedule_mix(empty_df, compute_tempered_weights(empty_df)).collect() == []
    assert count_rows_by(
        schedule_mix(make_corpus_df(spark, {"a": 2}), {"a": math.nan}), "slot", "in_mix"
    ) == {(None, False): 2}
