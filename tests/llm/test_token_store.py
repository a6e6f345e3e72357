"""Tests for the rANS codec and the token store built on it."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebell.llm.rans import PRECISION, Codec, CorruptBlockError, normalize_counts
from closebell.llm.token_store import read_documents, read_range, write_tokens
from closebell.llm.tokenizing import Encoder, Vocabulary
from tests.llm.samples import (
    make_documents_df,
    sort_in_corpus_order,
    make_edge_case_documents,
    random_text,
)

SKEWED_TOKEN_IDS = np.random.default_rng(0).zipf(1.3, 300_000) % 70_000
ROWS = [
    *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(60, 0, -1)),
    *make_edge_case_documents(),
]


def get_vocabulary_path(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(
        get_vocabulary_path("word_bpe_49k.json"), end_id=2, by_word=True
    )


@pytest.fixture(scope="module")
def codec():
    return Codec(normalize_counts(np.bincount(SKEWED_TOKEN_IDS)))


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 5), max_size=80),
    st.integers(1, 5),
    st.integers(1, 4),
    st.slices(80),
)
def test_any_block_slice_round_trips(ids, max_lanes, checkpoint_steps, token_slice):
    ids, (start, end, _) = np.array(ids, np.uint16), token_slice.indices(80)
    frequencies = normalize_counts(np.bincount(ids, minlength=1))
    assert frequencies.sum() == (2 ** PRECISION if len(ids) else 0)
    codec = Codec(frequencies)
    start = max(start, 0)
    end = max(end, 0)
    block = codec.encode(ids, max_lanes, checkpoint_steps)
    assert codec.decode(block).tolist() == ids.tolist()
    assert codec.decode(block, start, end).tolist() == ids[start:end].tolist()


def test_encoded_size_is_close_to_entropy(codec):
    probabilities = np.unique(SKEWED_TOKEN_IDS, return_counts=True)[1] / len(
        SKEWED_TOKEN_IDS
    )
    block = codec.encode(SKEWED_TOKEN_IDS)
    assert (
        len(block) * 8
        < 1.08 * len(SKEWED_TOKEN_IDS) * -(probabilities * np.log2(probabilities)).sum()
    )
    assert np.array_equal(codec.decode(block), SKEWED_TOKEN_IDS)


def test_corruption_is_detected_and_other_segments_remain_readable(codec):
    block = codec.encode(SKEWED_TOKEN_IDS[:4000], max_lanes=4, checkpoint_steps=250)
    bit_flipped_block = block[:200] + bytes([block[200] ^ 1]) + block[201:]
    assert np.array_equal(
        codec.decode(bit_flipped_block, 1000), SKEWED_TOKEN_IDS[1000:4000]
    )
    for corrupt_block in (
        bit_flipped_block,
        block[:-8],
        block[:10],
        b"junk" + block[4:],
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError):
        Codec(normalize_counts(np.ones(9, np.int64))).decode(block)


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    monkeypatch.setattr("closebell.llm.tokenizing._REMEMBERED_WORDS", 20)
    edge_cases = st.sampled_from(
        [*" \n\x01\x0b\x1c\x85\xa0\u0301Σİ", "'s", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(edge_cases | st.text(max_size=3)).map("".join))
    def assert_matches_tokenizer(text):
        ids = np.frombuffer(
            encoder.encode(pa.array([text.encode()]))[0], encoder.id_type
        ).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]

    assert_matches_tokenizer()


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [("word_bpe_49k.json", 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_store_round_trips_all_documents_in_order(
    spark, tmp_path, name, end_id, by_word
):
    store_dir = str(tmp_path / "store")
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    write_tokens(
        make_documents_df(spark, ROWS),
        store_dir,
        Vocabulary.from_file(get_vocabulary_path(name), end_id, by_word),
        500,
    )
    token_stream, expected = [], []
    for doc_id, text in sort_in_corpus_order(ROWS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, len(token_stream), np.array(ids, "<u4").tobytes()))
        token_stream += ids
    assert (
        sorted(read_documents(spark, store_dir).collect(), key=lambda row: row.start)
        == expected
    )
    chunks = sorted(read_range(spark, store_dir, 700, 9000).collect())
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        == token_stream[700:9000]
    )
    assert sorted(path.name for path in tmp_path.glob("*/*")) == [
        "blocks",
        "frequencies",
    ]


def test_store_supports_custom_sort_order(spark, tmp_path, vocabulary):
    docs_df = make_documents_df(spark, ROWS[:5])
    store_dir = str(tmp_path / "store")
    write_tokens(
        docs_df.withColumn("position", docs_df["doc_id"] % 2),
        store_dir,
        vocabulary,
        order_by="position",
    )
    assert [
        row.doc_id
        for row in read_documents(spark, store_dir).orderBy("start").collect()
    ] == [56, 58, 60, 57, 59]


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path, vocabulary):
    store_dir = str(tmp_path / "store")
    write_tokens(make_documents_df(spark, []), store_dir, vocabulary)
    assert read_documents(spark, store_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, ROWS), store_dir, vocabulary)
