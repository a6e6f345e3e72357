"""Locality-sensitive hash (LSH) keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Decoding a
word and its one-bit neighbours therefore gives at most six codewords, including the codeword of every
word at distance 1 from it.

A fingerprint is split into three segments, ordered cyclically. For any two bit errors, some segment has
no errors and is followed by a segment with at most one. Each of the three hash tables is therefore keyed
by the exact value of one segment and the codeword of the next.
"""

from itertools import combinations

import numpy as np

# Code length, number of check bits and generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
WORD_BITS = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101
# (bit offset, width) of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _build_syndrome_table() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray, width: int = WORD_BITS) -> np.ndarray:
    """Return one row per word: its 12-bit codeword index, then the index for each of ``width`` single-bit flips."""
    flip_masks = np.array([0, *(1 << bit for bit in range(width))])
    errors = _SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS


def compute_lsh_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the arrays (fingerprint, key, is_home), with at most 18 keys per signed 64-bit fingerprint.

    Each fingerprint has three home keys, one per table, computed with no bits flipped. If two fingerprints
    are within Hamming distance ``MAX_DISTANCE``, the keys of each include a home key of the other.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    tables = []
    for table_idx, segment in enumerate(segments):
        next_idx = (table_idx + 1) % len(SEGMENTS)
        nearby_codewords = find_nearby_codewords(
            segments[next_idx], SEGMENTS[next_idx][1]
        )
        sorted_codewords = np.sort(nearby_codewords, axis=1)
        rows, cols = np.nonzero(np.diff(sorted_codewords, axis=1, prepend=-1))
        codewords = sorted_codewords[rows, cols]
        keys = (table_idx << WORD_BITS | segment[rows]) << (
            WORD_BITS - CHECK_BITS
        ) | codewords
        tables.append(
            (fingerprints[rows], keys, codewords == nearby_codewords[rows, 0])
        )
    return tuple(np.concatenate(column) for column in zip(*tables))
