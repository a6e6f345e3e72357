"""Tests for the predefined queries and the corpus pipeline on the sample corpus."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from closebell.llm import queries
from closebell.llm.token_store import read_documents
from closebell.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_documents,
    random_text,
    table,
    add_conflicting_columns,
)


def read_column_by_id(data_dir, table_name, column, key="doc_id"):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[key, column])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def compute_token_digests(texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == input_columns or name == "tokens"
        results[name] = docs_df.collect()
    return results


def test_queries_match_reference_sql(spark, sample_dir):
    contamination_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(
        contamination_df, sample_dir, queries.BENCHMARK_CONTAMINATION_SQL
    )
    assert_matches_sql(
        queries.embedding_neighbours(spark, sample_dir),
        sample_dir,
        queries.EMBEDDING_NEIGHBOURS_SQL,
    )


def test_exact_repeats_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in brute_force.remove_repeated_spans(
            texts.items(), 100
        ).items()
    ]
    assert sorted(queries.exact_repeats(spark, sample_dir).collect()) == expected


def test_fuzzy_passages_flags_all_fifty_word_repeats_and_preserves_clean_documents(
    spark, sample_dir, texts
):
    def find_repeated_ngram_pairs(length):
        first_seen, doc_pairs = {}, set()
        for doc_id, text in sorted(texts.items()):
            words = text.encode().lower().split()
            for pos, ngram in enumerate(
                zip(*(words[offset:] for offset in range(length)))
            ):
                if (first := first_seen.setdefault(hash(ngram), (doc_id, pos))) != (
                    doc_id,
                    pos,
                ):
                    doc_pairs.add((doc_id, first[0]))
        return doc_pairs

    rows = queries.fuzzy_passages(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.has_repeat}
    assert {
        doc_id
        for doc_id, source_id in find_repeated_ngram_pairs(50)
        if doc_id != source_id
    } <= flagged_ids
    assert flagged_ids <= {doc_id for doc_id, _ in find_repeated_ngram_pairs(12)}
    assert all((row.text != texts[row.doc_id]) == row.has_repeat for row in rows)


@pytest.mark.parametrize(
    "query, label, verdict, precision, recall",
    [
        (queries.quality_scores, "quality", "keep", 0.99, 0.99),
        (queries.toxicity_scores, "toxic", "predicted", 0.95, 0.88),
    ],
)
def test_held_out_precision_and_recall(
    spark, large_dir, query, label, verdict, precision, recall
):
    labels = read_column_by_id(large_dir, "labels", label)
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], int(row[verdict]))
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= precision * (confusion[1, 1] + confusion[0, 1])
    assert confusion[1, 1] >= recall * (confusion[1, 1] + confusion[1, 0]) > 0


def test_every_pipeline_stage_takes_effect(spark, sample_dir, texts):
    results = run_pipeline_stages(
        spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
    )
    quality_ids, deduped_ids, clean_ids, mixed_ids, _ = (
        {row.doc_id for row in rows} for rows in results.values()
    )
    assert set(texts) > quality_ids > deduped_ids > clean_ids > mixed_ids

    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert (
        np.mean([(doc_id in quality_ids) == label for doc_id, label in labels.items()])
        > 0.99
    )
    fingerprints = {
        doc_id: brute_force.simhash(texts[doc_id])
        for doc_id in sorted(quality_ids, reverse=True)
    }
    roots = brute_force.roots(
        brute_force.find_near_duplicate_pairs(fingerprints.values(), 2)
    )
    assert deduped_ids == set(
        {
            roots.get(value, value): doc_id for doc_id, value in fingerprints.items()
        }.values()
    )
    contaminated_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert clean_ids == deduped_ids - {row.doc_id for row in contaminated_rows}
    assert sorted(results["tokens"]) == list(
        compute_token_digests({doc_id: texts[doc_id] for doc_id in mixed_ids})
    )


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [
        (*row, None, None)
        for row in [*make_edge_case_documents(), (1, random_text(1, 50))]
    ]
    docs_df = table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )
    pq.write_table(
        pa.table({"doc_id": [None, 906], "quality": [1, None]}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1, None], "text": [random_text(1, 12), None]}),
        tmp_path / "benchmark.parquet",
    )
    encoded = run_pipeline_stages(
        spark, add_conflicting_columns(docs_df), str(tmp_path)
    )["tokens"]
    assert Counter(row.doc_id for row in encoded if row.doc_id != 907) == dict.fromkeys(
        [-908, 901, 904, 905, 906], 1
    )


def test_cli_writes_token_store_and_refuses_to_overwrite_it(spark, tmp_path, caplog):
    expected_texts = {1: random_text(1, 50), 4: random_text(4, 50)}
    texts = expected_texts | {2: expected_texts[1], 3: random_text(3, 50)}
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": "web"}
        for doc_id, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(3, 12)]}),
        tmp_path / "benchmark.parquet",
    )
    argv = ["--data", str(tmp_path), "--store", str(tmp_path / "store")]

    corpus_pipeline.main(argv)
    stored_rows = read_documents(spark, str(tmp_path / "store")).collect()
    digests = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in stored_rows
    ]
    assert sorted(digests) == list(compute_token_digests(expected_texts))
    assert {
        "3 documents after near_duplicates",
        "2 documents after decontamination",
    } <= set(caplog.messages)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(argv)
