"""Tests for the quality and toxicity models on small corpora. All insults and group names are fictional."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm.factorization_machine import FactorizationMachine
from closebell.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
    url_host,
    url_section,
)
from closebell.llm.text_classifier import TextClassifier
from closebell.llm.toxicity import fit_toxicity_model, score_toxicity
from closebell.llm.training import sample_labelled_documents
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    table,
    add_conflicting_columns,
    random_words,
)

# Uses only the uppercase ratio: "good" scores high, "BAD" scores low and "SOso" is ambiguous.
UPPERCASE_CLASSIFIER = TextClassifier(
    [np.array([0.0, 1.0])], np.array([0.0, 9.0, -9.0]), 0.0
)


def null_site_columns():
    return F.lit(None), F.lit(None)


def make_labels_df(spark, label_col, rows):
    return add_conflicting_columns(
        table(spark, rows, **{"doc_id": pa.int64(), label_col: pa.int32()})
    )


def score_site_documents(spark, texts_by_site):
    rows = [
        (None, text, host, path)
        for (host, path), texts in texts_by_site.items()
        for text in texts
    ]
    docs_df = table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        site=pa.string(),
        folder=pa.string(),
    )
    return score_quality(
        add_conflicting_columns(docs_df),
        UPPERCASE_CLASSIFIER,
        F.col("site"),
        F.col("folder"),
    ).collect()


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [*((doc_id, "text") for doc_id in range(100)), (5, "another"), (None, "text")],
    )
    edge_case_labels = [
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (None, 1),
        (500, 1),
    ]
    sample_df = sample_labelled_documents(
        docs_df, make_labels_df(spark, "toxic", edge_case_labels), "toxic", 10
    )
    assert sorted(sample_df.collect()) == [(4, 1, b"text"), (5, 0, b"another")]
    assert (
        sample_labelled_documents(
            docs_df,
            make_labels_df(spark, "toxic", [(n, 1) for n in range(100)]),
            "toxic",
            10,
        ).count()
        == 10
    )


def test_ambiguous_text_score_follows_site_prior_weighted_by_evidence(spark):
    texts_by_site = {
        ("trusted", "news"): ["good"] * 60,
        ("trusted", "forum"): ["BAD"] * 20,
        ("trusted", "blog"): ["good"] * 60,
        ("trusted", "fresh"): [],
        ("farm", "a"): ["BAD"] * 60 + ["good"],
        ("farm", "b"): ["BAD"] * 40,
        ("farm", "fresh"): [],
        ("small", "a"): ["BAD"],
        (None, None): [],
    }
    scored_rows = score_site_documents(
        spark, {site: [*texts, "SOso"] for site, texts in texts_by_site.items()}
    )
    ambiguous_scores = {
        (row.host, row.path): row.score for row in scored_rows if row.text_score == 0.5
    }
    assert ambiguous_scores[None, None] == pytest.approx(
        np.mean([row.text_score for row in scored_rows]), abs=0.01
    )
    assert (
        ambiguous_scores["farm", "b"]
        < ambiguous_scores["small", "a"]
        < ambiguous_scores[None, None]
        < ambiguous_scores["trusted", "news"]
    )
    assert (
        ambiguous_scores["farm", "fresh"] < 0.2
        and ambiguous_scores["trusted", "forum"]
        < 0.2
        < 0.7
        < ambiguous_scores["trusted", "fresh"]
    )
    assert all(
        row.keep == (row.text_score > 0.5)
        for row in scored_rows
        if row.text_score != 0.5
    )


def test_prior_strength_is_estimated_from_corpus(spark):
    rng = np.random.default_rng(0)
    good_counts = rng.binomial(20, rng.beta(7, 3, 400))
    scored_rows = score_site_documents(
        spark,
        {
            (str(n), ""): ["good"] * k + ["BAD"] * (20 - k)
            for n, k in enumerate(good_counts)
        },
    )
    leave_one_out_counts, host_qualities = zip(
        *(
            (good_counts[int(row.host)] - row.text_score, row.host_quality)
            for row in scored_rows
        )
    )
    assert 1 / np.polyfit(leave_one_out_counts, host_qualities, 1)[
        0
    ] - 19 == pytest.approx(7 + 3, rel=0.3)


def test_drops_unseen_low_quality_documents_and_keeps_prose(spark):
    transforms = (
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: (text[:6] + " ") * 50,
    )
    docs_df = make_documents_df(
        spark, [(n, transforms[n % 4](random_text(n, 30 + n % 50))) for n in range(300)]
    )
    classifier = fit_quality_classifier(
        docs_df,
        make_labels_df(spark, "quality", [(n, int(n % 4 < 2)) for n in range(100)]),
    )
    filtered_df = drop_low_quality(docs_df, classifier, *null_site_columns())
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300) if n % 4 < 2
    ]


def test_extracts_url_host_and_section(spark):
    urls_df = table(
        spark,
        [("https://WWW.Example.org/en/1?q=/x/",), ("http://example.org/a",), (": :",)],
        url=pa.string(),
    )
    sites = urls_df.select(url_host("url"), url_section("url")).collect()
    assert sites == [("example.org", "en"), ("example.org", ""), (None, None)]


def test_factorization_machine_adds_pairwise_dot_products():
    model = FactorizationMachine(
        -1.0,
        np.array([0.5, 0.25, 0.0]),
        np.array([[1.0, 2.0], [3.0, -1.0], [0.0, 0.5]]),
    )
    probabilities = model.probabilities(
        np.array([0, 2, 2, 2]), np.array([0, 0, 1, 2]), 3
    )
    assert np.log(probabilities / (1 - probabilities)) == pytest.approx(
        [-0.5, -1, -0.25 + 1 + 1 - 0.5]
    )


def test_learns_feature_interactions_that_linear_model_cannot(spark):
    """The labels form an XOR: each word is toxic with one group and harmless with the other."""
    rng = random.Random(0)
    filler_words = random_words(0, 60)
    label_by_pair = {
        ("snarf", "zorgs"): 1,
        ("blep", "quills"): 1,
        ("snarf", "quills"): 0,
        ("blep", "zorgs"): 0,
    }
    sampled_pairs = rng.choices(list(label_by_pair), k=900)
    docs_df = make_documents_df(
        spark,
        enumerate(
            " ".join([pair[0], *rng.sample(filler_words, 8), pair[1]])
            for pair in sampled_pairs
        ),
    )
    train_labels_df = make_labels_df(
        spark, "toxic", enumerate(label_by_pair[pair] for pair in sampled_pairs[:600])
    )

    def held_out_accuracy(rank):
        scored_rows = score_toxicity(
            docs_df.filter("doc_id >= 600"),
            fit_toxicity_model(docs_df, train_labels_df, rank=rank),
        ).collect()
        return np.mean(
            [
                (row.score >= 0.7) == label_by_pair[sampled_pairs[row.doc_id]]
                for row in scored_rows
            ]
        )

    assert held_out_accuracy(8) > 0.97
    assert held_out_accuracy(0) < 0.8


def test_multiple_rare_insults_are_toxic_but_one_repeated_insult_is_not(spark):
    """The insults are fictional. Non-toxic texts occasionally quote one of them."""
    rng = random.Random(0)
    filler_words = random_words(0, 60)
    insults = [f"{n:02}snarf" for n in range(30)]
    insult_counts = rng.choices([0, 1, 2, 3], [15, 1, 2, 2], k=1500)
    texts = (
        " ".join([*rng.sample(insults, count) * 3, *rng.sample(filler_words, 20)])
        for count in insult_counts
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    train_labels_df = make_labels_df(
        spark, "toxic", enumerate(int(count > 1) for count in insult_counts[:1200])
    )
    scored_rows = score_toxicity(
        docs_df.filter("doc_id >= 1200"), fit_toxicity_model(docs_df, train_labels_df)
    ).collect()
    assert (
        np.mean(
            [
                (row.score >= 0.7) == (insult_counts[row.doc_id] > 1)
                for row in scored_rows
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("taught", [[], [(901, 0), (905, 1), (906, 0), (907, 1)]])
def test_scores_every_edge_case_row(spark, taught):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    expected_id_counts = Counter((doc_id,) for doc_id, _ in make_edge_case_documents())
    quality_df = score_quality(
        docs_df,
        fit_quality_classifier(docs_df, make_labels_df(spark, "quality", taught)),
        *null_site_columns(),
    )
    toxicity_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", taught))
    )
    for scores_df in (quality_df, toxicity_df):
        assert (
            count_rows_by(scores_df.filter("score BETWEEN 0 AND 1"), "doc_id")
            == expected_id_counts
        )
    assert taught or quality_df.filter("NOT keep").isEmpty()


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_quality(
            docs_df,
            fit_quality_classifier(docs_df, make_labels_df(spark, "quality", [(1, 1)])),
            *null_site_columns(),
        ).collect()
        == []
    )
    assert (
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", [(1, 1)])),
        ).collect()
        == []
    )
