"""Tests for word-cached tokenization, the range coder and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recadero.llm import tokens
from recadero.llm.queries import BYTE_LEVEL_TOKENIZER, token_files
from recadero.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from recadero.llm.token_files import read_token_files, write_token_files
from recadero.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_rows

FRAGMENTS = [*"aZ9 '.\n\t  é×\x85\x1f日😀", "'s", "'ll", "  ", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=2)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [
        [*reference_token_ids(text), 2] for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 10)
    encoder = TextEncoder(tokenizer_file(name), end_id=7)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(500, seed=3)],
        [None],
        EDGE_CASE_TEXTS,
    ):
        assert encode_texts(encoder, texts) == [
            [*reference_token_ids(text, name), 7] for text in texts
        ]


def test_tokenizer_file_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_file("any.json")


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.sampled_from([1, 2, 300, 50_257, 262_144]),
    st.integers(0, 900),
    st.integers(1, 130),
    st.floats(1.05, 3),
)
def test_blocks_round_trip(vocab_size, count, block_size, skew):
    ids = (
        vocab_size
        - 1
        - (np.random.default_rng(count).zipf(skew, count) - 1) % vocab_size
    )
    blocks = encode_blocks(ids, block_size, vocab_size)
    assert len(blocks) == -(-count // block_size)
    assert decode_blocks(blocks, vocab_size).tolist() == ids.tolist()


def test_blocks_encode_and_decode_independently():
    ids = np.random.default_rng(0).integers(0, 50, 1_000)
    blocks = encode_blocks(ids, 256, 50_257)
    assert encode_blocks(ids[256:512], 256, 50_257) == [blocks[1]]
    assert decode_blocks([blocks[3], blocks[1]], 50_257).tolist() == [
        *ids[768:],
        *ids[256:512],
    ]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    alphabet = rng.choice(50_000, 16, replace=False)
    second_order_sequence = [0, 1]
    while len(second_order_sequence) < 4096:
        second_order_sequence.append(
            (second_order_sequence[-1] + second_order_sequence[-2]) % 10
        )

    def bits_per_token(ids):
        return 8 * len(encode_blocks(ids, 4096, 50_257)[0]) / len(ids)

    assert 15.6 < bits_per_token(rng.integers(0, 50_000, 4096)) < 16
    assert 4 < bits_per_token(rng.choice(alphabet, 4096)) < 5
    assert bits_per_token(alphabet[second_order_sequence]) < 0.3


@pytest.mark.parametrize("place", [0, 3, 5, 11, 200])
def test_corrupt_or_truncated_block_raises(place):
    (block,) = encode_blocks(np.random.default_rng(1).integers(0, 900, 400), 512, 1_000)
    # Deliberately corrupt one byte.
    corrupted = block[:place] + bytes([block[place] ^ 0x41]) + block[place + 1 :]
    for invalid_block in (corrupted, block[:place]):
        with pytest.raises(CorruptBlockError):
            decode_blocks([invalid_block], 1_000)


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, encoder, tmp_path):
    rows = make_edge_case_rows(long_words=700_000)
    docs_df = with_conflicting_columns(make_documents_df(spark, reversed(rows)))
    write_token_files(docs_df, str(tmp_path), encoder, block_ids=500, frame_ids=1_000)
    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected_ids = [
        np.array([*reference_token_ids(text), 2], "<u4") for _, text in rows
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    for actual, (doc_id, _), start, token_ids in zip(
        stored_rows, rows, starts, expected_ids
    ):
        assert actual == (doc_id, start, len(token_ids), token_ids.tobytes())
    assert len(stored_rows) == len(rows)


def test_empty_input_writes_empty_token_files(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_read_fails_when_frame_is_missing_a_block(spark, encoder, tmp_path):
    valid_path = str(tmp_path / "whole")
    corrupt_path = str(tmp_path / "broken")
    write_token_files(
        make_documents_df(spark, [(1, generate_text(200, seed=0))]),
        valid_path,
        encoder,
        block_ids=64,
    )
    frames_df = spark.read.parquet(f"{valid_path}/frames")
    frames_df.withColumn("blocks", F.slice("blocks", 2, 99)).write.parquet(
        f"{corrupt_path}/frames"
    )
    spark.read.parquet(f"{valid_path}/shards").write.parquet(f"{corrupt_path}/shards")
    with pytest.raises(Exception, match="lacks ids"):
        read_token_files(spark, corrupt_path).collect()


def test_token_files_job_reports_offsets_lengths_and_checksums(spark, sample):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample)):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(token_files(spark, sample)) == expected
