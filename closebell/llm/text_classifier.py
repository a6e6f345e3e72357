"""Text quality classification with an additive logistic model over surface statistics.

The features are ratios and lengths rather than words, so the model does not favour a language or a topic.
"""

import string
from dataclasses import dataclass

import numpy as np

from closebell.llm.arrays import sigmoid, group_start_mask
from closebell.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts

_PROSE_PUNCTUATION = ".,'-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "spaces": " \t",
    "line_ends": "\n",
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_triples",
)

_KNOT_QUANTILES = (0, 0.005, 0.02, 0.05, 0.15, 0.5, 0.85, 0.9, 0.95, 0.98, 1)
_SHORT_WORD_LENGTH = 3
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


def extract_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per full text. An empty text gives all zeros."""
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    text_lengths = np.array([len(text) for text in texts])
    word_lengths = words.ends - words.starts

    def byte_ratio(chars: bytes) -> np.ndarray:
        return (
            text_lengths - [len(text.translate(None, chars)) for text in texts]
        ) / np.maximum(text_lengths, 1)

    def mean_per_word(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)) / np.maximum(
            words.counts, 1
        )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        valid_starts = np.flatnonzero(words.in_one_text(n))
        keys = np.sort(
            words.owners[valid_starts] << 40
            | (words.shingle_hashes(n)[valid_starts] >> 24).view(np.int64)
        )
        return mean_per_word(keys[~group_start_mask(keys)] >> 40)

    return np.column_stack(
        [
            *(byte_ratio(chars.encode()) for chars in _BYTE_CLASSES.values()),
            np.log1p(words.counts),
            np.log1p(mean_per_word(words.owners, word_lengths)),
            mean_per_word(words.owners[word_lengths <= _SHORT_WORD_LENGTH]),
            duplicate_ngram_ratio(1),
            duplicate_ngram_ratio(3),
        ]
    )


@dataclass(frozen=True)
class TextClassifier:
    """Models the log odds of a good text as a sum of per-feature linear splines, constant beyond their outer knots."""

    knots: list[np.ndarray]
    coefficients: np.ndarray
    base_log_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit by Newton's method with a ridge penalty. Unless both classes are present, ``evidence`` is always zero."""
        base_log_odds = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        if not 0 < labels.sum() < len(labels):
            return cls([], np.zeros(1), base_log_odds)
        knots = [
            np.unique(np.quantile(column, _KNOT_QUANTILES)) for column in features.T
        ]
        design = _build_design_matrix(features, knots)
        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(base_log_odds + design @ coefficients)
            hessian = (
                design.T * (probs * (1 - probs))
            ) @ design + _RIDGE_PENALTY * np.eye(len(coefficients))
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * coefficients
            )
            # Damp the update: a full Newton step can overshoot while the classes are still poorly separated.
            coefficients += step / max(1, np.abs(step).max())
        return cls(knots, coefficients, base_log_odds)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-likelihood ratio of good to bad texts."""
        return _build_design_matrix(features, self.knots) @ self.coefficients


def _build_design_matrix(features: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    hat_basis = (
        np.interp(column, xp, fp)
        for column, xp in zip(features.T, knots)
        for fp in np.eye(len(xp))
    )
    return np.column_stack([np.ones(len(features)), *hat_basis])
