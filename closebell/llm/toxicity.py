"""Toxicity scoring with a factorization machine over hashed terms.

Besides a weight for each term, the model learns pairwise interactions, so an insult and the name of a group
can score higher together than either does alone. Most abusive words are too rare to get much weight of their
own, so the model also has count features for how many of them a text contains. Training uses a bounded sample.
Scoring is a single scan of the texts, with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import mix_hashes, group_start_mask, slice_text_batches
from closebell.llm.corpus import with_text_hash
from closebell.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
)
from closebell.llm.training import sample_labelled_documents
from closebell.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts
from closebell.scratch import stored

HASH_BITS = 26
STEM_BYTES = (4, 6, 8)

# G-test critical value for a significant association between a term and the label (p = 0.0001).
_G_STATISTIC_THRESHOLD = 15.1
_LEAST_PENALTY = 0.1
_PENALTY_SCALE = 0.4
_MOST_PENALTY = 3.0
# Thresholds on the number and density of distinct cue words. Each one a text reaches sets a binary count feature.
_CUE_COUNTS = np.array([1, 2, 3, 4])
_WORDS_PER_CUE = np.array([32, 64, 128, 256, 512])
_NUM_COUNT_FEATURES = len(_CUE_COUNTS) + len(_WORDS_PER_CUE)
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Lexicon:
    """The hash buckets selected as features, in ascending order. Cues are those found mostly in toxic texts."""

    buckets: np.ndarray
    is_cue: np.ndarray

    @property
    def feature_count(self) -> int:
        """The total number of features: the hash buckets followed by the count features."""
        return len(self.buckets) + _NUM_COUNT_FEATURES


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the lexicon that defines its features."""

    lexicon: Lexicon
    machine: FactorizationMachine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 4096,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column of ``labels``, using a sample of at most ``max_rows`` full texts.

    The sample comes from ``sample_labelled_documents``. A text's terms are its words and their prefixes of
    ``STEM_BYTES`` bytes, hashed to ``HASH_BITS`` bits. Spark counts them and selects at most ``max_terms``:
    those significantly associated with the label, with a quarter of the budget reserved for frequent terms,
    which may matter only in interactions. One bit per feature and sampled text is collected to the driver.
    Unless both classes are present, every text scores the smoothed fraction of toxic texts. ``rank`` is the
    number of latent factors; 0 gives a linear model.
    """
    with stored(
        sample_labelled_documents(docs, labels, "toxic", max_rows), "toxicity-sample"
    ) as sample:
        num_rows, num_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        counts = sample.mapInArrow(
            _count_terms, "bucket long, texts long, toxic long"
        ).groupBy("bucket")
        counts = counts.agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        ).filter("texts > 1")
        with stored(
            counts.withColumn("g", _g_statistic(num_rows, num_toxic)), "term-counts"
        ) as term_stats:
            lexicon, penalties = _select_terms(term_stats, max_terms)
        examples = sample.mapInArrow(
            partial(_pack_features, lexicon=lexicon),
            "doc_id long, label double, bits binary",
        )
        examples = examples.toArrow().sort_by("doc_id")
    feature_bits = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8)
    feature_bits = feature_bits.reshape(num_rows, (lexicon.feature_count + 7) // 8)
    # Scale by the mean number of active features: the more terms a text has, the more easily interactions overfit.
    factor_penalties = (
        penalties
        / _MOST_PENALTY
        * np.bitwise_count(feature_bits).sum()
        / max(num_rows, 1)
    )
    machine = fit_factorization_machine(
        feature_bits, examples["label"].to_numpy(), penalties, factor_penalties, rank
    )
    return ToxicityModel(lexicon, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``score``, the probability that the full text is toxic, for each row.

    The score depends only on the text, so rows with null or duplicate ids are scored too. A null or empty
    text has no terms and is scored from the model's bias alone.
    """
    return with_text_hash(docs).mapInArrow(
        partial(_score_batches, model=model),
        "doc_id long, text_hash long, score double",
    )


def _g_statistic(num_rows: int, num_toxic: int) -> Column:
    """Return the G statistic: twice the log-likelihood gained by splitting the texts on a term's presence."""

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (toxic, total - toxic)
        )

    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    split_ll = log_likelihood(toxic_count, text_count) + log_likelihood(
        num_toxic - toxic_count, num_rows - text_count
    )
    return 2 * (split_ll - log_likelihood(F.lit(num_toxic), F.lit(max(num_rows, 1))))


def _select_terms(term_stats: DataFrame, max_terms: int) -> tuple[Lexicon, np.ndarray]:
    """Return the selected terms and per-feature penalties, which are lower for terms more informative per text."""
    is_significant = F.col("g") >= _G_STATISTIC_THRESHOLD
    significant_terms = (
        term_stats.filter(is_significant)
        .orderBy(F.desc("g"), "bucket")
        .limit(max_terms - max_terms // 4)
    )
    frequent_terms = term_stats.orderBy(F.desc("texts"), "bucket").limit(max_terms // 4)
    penalty = F.when(
        is_significant, _PENALTY_SCALE * F.col("texts") / F.col("g")
    ).otherwise(_MOST_PENALTY)
    is_cue = is_significant & (2 * F.col("toxic") >= F.col("texts"))
    selected = significant_terms.union(frequent_terms).select(
        "bucket", penalty.alias("penalty"), is_cue.alias("is_cue")
    )
    selected = selected.distinct().toArrow().sort_by("bucket")
    penalties = np.append(
        selected["penalty"].to_numpy(), np.zeros(_NUM_COUNT_FEATURES)
    ).clip(_LEAST_PENALTY, _MOST_PENALTY)
    return (
        Lexicon(selected["bucket"].to_numpy(), selected["is_cue"].to_numpy()),
        penalties,
    )


def _extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return (word indices, buckets) for each word's first occurrence in each text, sorted by bucket and index."""
    word_hashes = words.hashes()
    pairs = np.sort(_pack_pairs(word_hashes, np.arange(len(word_hashes))))
    first_indices = np.sort(
        pairs[group_start_mask(pairs >> 32, words.owners[pairs & _LOW_32_BITS_MASK])]
        & _LOW_32_BITS_MASK
    )
    pair_arrays = [_pack_pairs(word_hashes[first_indices], first_indices)]
    for length in STEM_BYTES:
        stem_indices = first_indices[
            words.ends[first_indices] - words.starts[first_indices] >= length
        ]
        pair_arrays.append(
            _pack_pairs(mix_hashes(words.hashes(length)[stem_indices]), stem_indices)
        )
    pairs = np.sort(np.concatenate(pair_arrays))
    return pairs & _LOW_32_BITS_MASK, pairs >> 32


def _pack_pairs(hashes: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    """Pack each hash bucket and word index into one int64, which sorts faster than two keys."""
    return (hashes >> (64 - HASH_BITS)).view(np.int64) << 32 | word_indices


def _extract_features(
    batch: pa.RecordBatch, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) index pairs of a batch as two arrays."""
    words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
    word_indices, buckets = _extract_terms(words)
    term_indices = np.searchsorted(lexicon.buckets, buckets)
    in_lexicon = np.append(lexicon.buckets, -1)[term_indices] == buckets
    word_indices = word_indices[in_lexicon]
    term_indices = term_indices[in_lexicon]
    rows = words.owners[word_indices]
    is_first = group_start_mask(term_indices, rows)

    cue_counts = np.bincount(
        words.owners[np.unique(word_indices[lexicon.is_cue[term_indices]])],
        minlength=batch.num_rows,
    )[:, None]
    meets_density = cue_counts * _WORDS_PER_CUE >= np.maximum(words.counts, 1)[:, None]
    count_rows, count_features = np.nonzero(
        np.hstack([cue_counts >= _CUE_COUNTS, meets_density])
    )
    return np.append(rows[is_first], count_rows), np.append(
        term_indices[is_first], len(lexicon.buckets) + count_features
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        word_indices, buckets = _extract_terms(words)
        is_first = group_start_mask(buckets, words.owners[word_indices])
        rows = words.owners[word_indices[is_first]]
        buckets = buckets[is_first]
        bucket_starts = np.flatnonzero(group_start_mask(buckets))
        toxic_counts = np.add.reduceat(
            batch["label"].to_numpy().astype(np.int64)[rows], bucket_starts
        )
        yield pa.record_batch(
            [
                buckets[bucket_starts],
                np.diff(bucket_starts, append=len(rows)),
                toxic_counts,
            ],
            ["bucket", "texts", "toxic"],
        )


def _pack_features(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        feature_matrix = np.zeros((batch.num_rows, lexicon.feature_count), bool)
        feature_matrix[_extract_features(batch, lexicon)] = True
        packed = [bits.tobytes() for bits in np.packbits(feature_matrix, axis=1)]
        yield batch.drop_columns("text").append_column(
            "bits", pa.array(packed, pa.binary())
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        scores = model.machine.probabilities(
            *_extract_features(batch, model.lexicon), batch.num_rows
        )
        yield batch.drop_columns("text").append_column("score", pa.array(scores))
