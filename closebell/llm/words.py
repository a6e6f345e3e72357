"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Iterable

import numpy as np

from closebell.llm.arrays import rolling_hashes, span_hashes


def _build_translation_table(separators: Iterable[int]) -> bytes:
    separator_bytes = bytes(separators)
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separator_bytes, b" " * len(separator_bytes)))
    )


# Tables for ``bytes.translate`` that lowercase A-Z and replace word separators with spaces.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``folded`` holds the normalized texts with a space around each, and text ``t`` begins at byte offset
    ``origins[t]``. Word ``w`` is ``folded[starts[w]:ends[w]]`` and belongs to text ``owners[w]``. Text
    ``t`` has ``counts[t]`` words, with indices in ``[firsts[t], firsts[t + 1])``.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        self.folded = b" ".join([b"", *texts, b""]).translate(translation_table)
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._bytes = np.frombuffer(self.folded, np.uint8)
        in_word = self._bytes != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return span_hashes(self._bytes, self.starts, ends)

    def shingle_hashes(self, length: int) -> np.ndarray:
        """Hash every shingle of ``length`` words. Use ``in_one_text`` to exclude those that cross a text boundary."""
        return rolling_hashes(self.hashes(), length)

    def in_one_text(self, length: int) -> np.ndarray:
        """Return a mask of the shingles of ``length`` words that lie within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return self.owners[: len(end_text_indices)] == end_text_indices

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in ``[start, end)``. The range must not be empty."""
        return self.folded[self.starts[start] : self.ends[end - 1]].split()
