"""Tests for the trie, Viterbi segmentation (against brute force) and lossless round trips."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from recadero.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from recadero.llm.tokens import tokenizer_file
from recadero.llm.trie import DoubleArrayTrie
from recadero.llm.unigram import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


def encode_texts(spark, model, texts):
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", encode_pieces("text", model)
    )
    return [token_ids for _, token_ids in collect_sorted_rows(encoded_df)]


def make_small_model(scores):
    surfaces = (
        *(bytes([byte]) for byte in range(256)),
        *(piece.encode() for piece in scores),
    )
    return PieceModel(surfaces, (*[None] * 256, *scores.values()), tuple(range(256)))


def serialize_unigram_model(processor, model):
    """Serialize the pieces and scores as a SentencePiece unigram model in protobuf format."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id, score):
        piece_type = max(
            1,
            2 * processor.is_unknown(piece_id),
            3 * processor.is_control(piece_id),
            6 * processor.is_byte(piece_id),
        )
        text_field = encode_field(1, processor.id_to_piece(piece_id).encode())
        return encode_field(
            1, text_field + struct.pack("<BfBB", 0x15, score or 0, 0x18, piece_type)
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_whitespace = b"\x20\x00"
    pieces = b"".join(
        serialize_piece(piece_id, score) for piece_id, score in enumerate(model.scores)
    )
    return (
        pieces
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, keep_whitespace)
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.binary(min_size=1, max_size=3)),
    st.sets(st.text("ab", min_size=1, max_size=5)),
)
def test_trie_matches_all_keys_at_all_offsets(binary_keys, dense_keys):
    key_to_id = {
        key: key_id
        for key_id, key in enumerate(binary_keys | {key.encode() for key in dense_keys})
    }
    data = b"".join(key_to_id) + b"\x00\xff"
    limits = np.full(len(data), len(data))
    matches = DoubleArrayTrie(key_to_id).matches(np.frombuffer(data, np.uint8), limits)
    actual = {
        (start, size, key_id)
        for size, starts, ids in matches
        for start, key_id in zip(starts, ids)
    }
    occurrences = (
        (offset, key)
        for key in key_to_id
        for offset in range(len(data))
        if data.startswith(key, offset)
    )
    assert actual == {(offset, len(key), key_to_id[key]) for offset, key in occurrences}


@pytest.mark.parametrize(
    "extra", [{}, {"b a": -1.5}], ids=["within words", "across words"]
)
def test_viterbi_finds_optimal_segmentation(spark, extra):
    scores = {
        " ": -3.0,
        "a": -2.0,
        "b": -2.5,
        "ab": -3.0,
        "aba": -6.5,
        " a": -4.0,
        "bb": -1.0,
    }
    scores |= extra
    model = make_small_model(scores)
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("ab "), size, p=[0.4, 0.4, 0.2]))
        for size in range(1, 14)
    ] * 3

    def best_score(suffix):
        candidates = (
            score + best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        )
        return max(candidates, default=0)

    for text, ids in zip(texts, encode_texts(spark, model, texts)):
        assert (
            b"".join(model.surfaces[piece_id] for piece_id in ids).decode()
            == " " + text
        )
        assert sum(model.scores[piece_id] for piece_id in ids) == pytest.approx(
            best_score(" " + text)
        )


def test_ties_prefer_longer_last_piece_and_unknown_chars_use_byte_fallback(spark):
    model = make_small_model({" ": -1.0, "a": -1.0, "aa": -1.0, "éa": -1.0})
    expected = [[256, 257, 258], [256, 0xC3, 0xA9, 259], None, []]
    assert encode_texts(spark, model, ["aaa", "ééa", None, ""]) == expected


def test_segmentation_scores_match_sentencepiece(
    spark, sample, library, model, tmp_path
):
    (path := tmp_path / "unigram.model").write_bytes(
        serialize_unigram_model(library, model)
    )
    reference = SentencePieceProcessor(model_file=str(path))
    loaded_model = PieceModel.load(path)
    texts = [text for _, text in read_sample_rows(sample)[:200]]
    texts += [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    actual = encode_texts(spark, loaded_model, texts)
    expected = reference.encode(texts)
    for actual_ids, expected_ids in zip(actual, expected):
        scores = (
            math.fsum(loaded_model.scores[piece_id] or -99 for piece_id in ids)
            for ids in (actual_ids, expected_ids)
        )
        assert next(scores) == pytest.approx(next(scores), rel=1e-5)
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) > 0.9 * len(texts)
    assert library.decode(actual) == texts


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *make_edge_case_rows(),
        (70, "a" * 30_000),
        (71, " " * 5_000),
        (72, "语言" * 200_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pairs = collect_rows(
        docs_df.select("text", decode_pieces(encode_pieces("text", model), model))
    )
    assert len(pairs) == len(rows) and all(text == decoded for text, decoded in pairs)


def test_decode_handles_special_invalid_and_null_ids(spark, library, model):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [1, hello_id, hello_id, 2],
        [hello_id, 0],
        [hello_id, None, -1, 1 << 20],
        [lead_byte_id],
        [],
        None,
    ]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "n long, ids array<int>")
    texts = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", decode_pieces("ids", model))
        )
    ]
    assert texts == ["Hello Hello", "Hello ⁇ ", "Hello" + " ⁇ " * 3, "�", "", None]


def test_job_round_trips_all_documents_without_shuffle(spark, sample):
    result_df = sentencepiece_round_trip(spark, sample)
    assert "Exchange" not in get_physical_plan(result_df)
    checks = collect_rows(result_df.selectExpr("round_trip AND n_tokens = size(ids)"))
    assert checks == [(True,)] * len(read_sample_rows(sample))
