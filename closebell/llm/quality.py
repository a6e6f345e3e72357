"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A host's rate of good documents is modelled as a beta distribution centred on the corpus rate, and a path's
as one centred on its host's rate. The prior strength at each level is estimated from the corpus by the
method of moments. Sites with few documents are shrunk toward their parent, while large sites are dominated
by their own data. The path's posterior is then used as the prior for the text classifier's evidence.

Texts are scanned once and never shuffled. All later steps aggregate a few numeric columns.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import slice_text_batches
from closebell.llm.corpus import with_text_hash, exclude_documents
from closebell.llm.text_classifier import (
    FEATURE_NAMES,
    TextClassifier,
    extract_features,
)
from closebell.llm.training import sample_labelled_documents
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize

# Bounds on each level's prior strength, as a pseudo-count of documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6
# Clamp the site prior away from 0 and 1 so that text evidence can always override it.
_MIN_PRIOR = 0.02


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL's path, or an empty string."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000
) -> TextClassifier:
    """Fit a classifier to the ``quality`` column of ``labels`` (1 is good) on at most ``max_rows`` sampled rows."""
    sample = sample_labelled_documents(docs, labels, "quality", max_rows)
    schema = ", ".join(
        ["doc_id long, label double", *(f"{name} double" for name in FEATURE_NAMES)]
    )
    examples = (
        sample.mapInArrow(_extract_feature_batches, schema).toArrow().sort_by("doc_id")
    )
    features = np.column_stack([examples[name].to_numpy() for name in FEATURE_NAMES])
    return TextClassifier.fit(features, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is good from its text and others on its ``host`` and ``path``.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``host``, ``path``, ``text_score`` (the
    classifier alone), ``host_quality`` and ``path_quality`` (leave-one-out posterior rates of good documents),
    ``score`` and ``keep`` (whether the score is at least ``threshold``). A null host or path forms its own
    group, null text is scored as empty, and rows with null or duplicate ids are counted like any other row.
    """
    docs_with_site = with_text_hash(
        docs, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    scored = docs_with_site.mapInArrow(
        partial(_score_batches, classifier=classifier),
        "doc_id long, text_hash long, host string, path string, evidence double",
    )
    scored = scored.withColumn(
        "text_score", _sigmoid(F.col("evidence") + classifier.base_log_odds)
    )
    group_keys = {"host_key": F.struct("host"), "path_key": F.struct("host", "path")}
    scored = materialize(scored, "text-scores").withColumns(group_keys)

    path_stats = scored.groupBy(*group_keys).agg(
        F.count("*").alias("path_docs"), F.sum("text_score").alias("path_good")
    )
    path_stats = materialize(path_stats, "path-totals")
    host_stats = path_stats.groupBy("host_key").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    site_stats = join_lookup(path_stats, host_stats, "host_key")
    total_docs, total_good = (
        total or 0
        for total in path_stats.agg(F.sum("path_docs"), F.sum("path_good")).first()
    )
    corpus_stats = host_stats.withColumns(
        {"corpus_docs": F.lit(total_docs), "corpus_good": F.lit(total_good)}
    )
    host_strength = _estimate_prior_strength(corpus_stats, "host", "corpus")
    path_strength = _estimate_prior_strength(site_stats, "path", "host")

    corpus_rate = F.lit((total_good + 1) / (total_docs + 2))
    text_score = F.col("text_score")
    host_docs, host_good, path_docs, path_good = map(
        F.col, ("host_docs", "host_good", "path_docs", "path_good")
    )
    other_paths_rate = _posterior_mean(
        host_good - path_good, host_docs - path_docs, corpus_rate, host_strength
    )
    # Weaken the path's prior when the host rate, estimated from its other paths, is itself uncertain.
    host_concentration = host_strength + host_docs - path_docs
    effective_strength = (
        path_strength * host_concentration / (path_strength + host_concentration + 1)
    )
    path_quality = _posterior_mean(
        path_good - text_score, path_docs - 1, other_paths_rate, effective_strength
    )
    prior = F.least(F.greatest(path_quality, F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR))
    # Round so that floating-point summation order cannot decide a tie.
    score = F.round(_sigmoid(F.col("evidence") + F.log(prior / (1 - prior))), 9)
    return join_lookup(scored, site_stats.drop("host_key"), "path_key").select(
        "doc_id",
        "text_hash",
        "host",
        "path",
        "text_score",
        _posterior_mean(
            host_good - text_score, host_docs - 1, corpus_rate, host_strength
        ).alias("host_quality"),
        path_quality.alias("path_quality"),
        score.alias("score"),
        (score >= threshold).alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows of ``docs`` whose id and text ``score_quality`` rejects on any site, preserving all columns."""
    return exclude_documents(
        docs,
        score_quality(docs, classifier, host, path, threshold).filter(~F.col("keep")),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _posterior_mean(
    good_count: Column, doc_count: Column, prior: Column, strength: Column | float
) -> Column:
    return (good_count + prior * strength) / (doc_count + strength)


def _estimate_prior_strength(group_stats: DataFrame, level: str, parent: str) -> float:
    """Estimate the parent prior's strength, as a pseudo-count of documents, from the overdispersion of its groups.

    Under a beta-binomial model with correlation ``rho``, the weighted sum of squared deviations of the groups
    from their parent's rate ``p`` has expectation ``p (1 - p) * sum((1 - n / N) * (1 + (n - 1) * rho))``.
    """
    size = F.col(f"{level}_docs")
    parent_size = F.col(f"{parent}_docs")
    parent_rate = F.try_divide(f"{parent}_good", parent_size)
    expected = parent_rate * (1 - parent_rate) * (1 - F.try_divide(size, parent_size))
    observed = size * (F.col(f"{level}_good") / size - parent_rate) ** 2
    rho = (
        group_stats.agg(
            F.try_divide(F.sum(observed - expected), F.sum(expected * (size - 1)))
        ).first()[0]
        or 0.0
    )
    return max(1 / max(rho, 1 / _MOST_STRENGTH) - 1, _LEAST_STRENGTH)


def _extract_feature_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        features = extract_features(batch["text"].to_pylist())
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], *features.T],
            ["doc_id", "label", *FEATURE_NAMES],
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], classifier: TextClassifier
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        evidence = classifier.evidence(extract_features(batch["text"].to_pylist()))
        yield batch.drop_columns("text").append_column("evidence", pa.array(evidence))
