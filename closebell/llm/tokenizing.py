"""Encoding of texts as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_REMEMBERED_WORDS = 600_000
_REMEMBERED_BYTES = 32 << 20
_WORDS_AT_ONCE, _WORDS_PER_TEXT = 10_000, 200
_SEPARATOR = b" \x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with each task, and the end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it, so that a text's ids are the
    concatenation of its words' ids. Tasks then encode each distinct word once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load a definition from a local file. Executors don't need access to the file."""
        return cls(Path(path).read_text("utf-8"), end_id, by_word)


class Encoder:
    """Encodes texts as packed token ids, using the narrowest ``id_type`` that fits the ``Vocabulary``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = (
            max(vocabulary.end_id, *self._tokenizer.get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._end = np.array(vocabulary.end_id, self.id_type).tobytes()
        self._by_word = vocabulary.by_word
        self._separator_ids = self._ids(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, int)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each binary UTF-8 text, followed by the end id. Invalid UTF-8 is read as U+FFFD."""
        if self._by_word:
            return [ids + self._end for ids in self._encode_by_word(texts).to_pylist()]
        return [self._ids(text).tobytes() + self._end for text in texts.to_pylist()]

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        # Cached words go first so that they keep their dictionary indices and new words are appended after them.
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_array.dictionary,
            dict_array.indices[num_cached:],
        )
        new_words = self._words[num_cached:].view(pa.binary())
        chunks = (
            new_words[start : start + _WORDS_AT_ONCE]
            for start in range(0, len(new_words), _WORDS_AT_ONCE)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, chunks)]
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, self._word_ids.take(word_indices)
        )
        self._remember(word_indices.to_numpy())
        pa.default_memory_pool().release_unused()
        return pc.binary_join(ids_by_text, b"")

    def _remember(self, word_indices: np.ndarray) -> None:
        """Update word counts and evict the least frequently used words if the cache exceeds its limits."""
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if len(counts) > _REMEMBERED_WORDS or self._words.nbytes > _REMEMBERED_BYTES:
            top_indices = np.argsort(-counts, kind="stable")[:_REMEMBERED_WORDS]
            top_indices = top_indices[
                np.cumsum(pc.binary_length(self._words).to_numpy()[top_indices])
                <= _REMEMBERED_BYTES
            ]
            self._words, self._word_ids, self._uses = (
                self._words.take(top_indices),
                self._word_ids.take(top_indices),
                counts[top_indices],
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in joined groups to amortize call overhead, or one by one if the separator id is ambiguous."""
        word_list = words.to_pylist()
        groups = (
            word_list[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(word_list), _WORDS_PER_TEXT)
        )
        ids = np.concatenate(
            [self._ids(_SEPARATOR.join([*group, b""])) for group in groups]
        )
        is_separator = np.isin(ids, self._separator_ids)
        if len(self._separator_ids) != 1 or is_separator.sum() != len(word_list):
            return pa.array(
                [self._ids(word).tobytes() for word in word_list], pa.binary()
            )
        offsets = (
            np.append(0, np.cumsum(~is_separator)[is_separator]).astype(np.int32)
            * self.id_type.itemsize
        )
        return pa.Array.from_buffers(
            pa.binary(),
            len(word_list),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])],
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)
