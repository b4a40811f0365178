"""Tests for best-fit sequence packing, its lower bounds and its cross-partition exchange rounds."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recadero.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    bin_count_lower_bound,
    pack,
)
from recadero.llm.queries import BYTE_LEVEL_TOKENIZER, best_fit_packing
from recadero.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidate_loads = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, c) for c in candidate_loads if max(c) <= capacity
    )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 0], "<u4")
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, max_examples=300, database=None)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins_used = len(set(pack_best_fit(sorted_lengths, capacity)[0]))
    lower_bound = bin_count_lower_bound(sorted_lengths, capacity)
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= bins_used
    )


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 9, 9), ([34] * 10, 5), ([70] * 4 + [35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > -(-sum(lengths) // 100)
    )


def test_assigns_chunk_to_fullest_bin_that_fits():
    bin_ids, offsets = pack_best_fit(np.array([6, 5, 4, 4, 1]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 9])


def test_exchanges_reduce_sequence_count_for_small_partitions(spark):
    lengths = np.random.default_rng(0).integers(150, 520, 3_000)
    chunks_df = spark.createDataFrame(pa.table({"length": lengths}))
    baseline_df = pack(chunks_df, 1_000, partition_pieces=60, exchanges=0)
    exchanged_df = pack(chunks_df, 1_000, partition_pieces=60, exchanges=2)
    assert exchanged_df.count() == len(lengths)
    assert validate_and_count_sequences(
        exchanged_df, 1_000
    ) < validate_and_count_sequences(baseline_df, 1_000)
    assert exchanged_df.filter("partition_sequences < partition_bound").isEmpty()


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = make_edge_case_rows(long_words=5_000)
    encoder = TextEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=0)
    chunks_df = chunk_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), encoder, 64
    )
    packed_df = pack(with_conflicting_columns(chunks_df), 64, partition_pieces=100)
    assert Counter(collect_rows(packed_df.select(chunks_df.columns))) == Counter(
        expected_pieces(rows, 64)
    )
    assert set(collect_rows(packed_df.select("item", "row"))) == {("item", "row")}

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, token_ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(token_ids, 4 * offset)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.createDataFrame([(3,), (length,)], "length long"), 10)


def test_job_packs_all_documents_near_lower_bound(spark, sample):
    packed_df = best_fit_packing(spark, sample)
    expected_chunks = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(read_sample_rows(sample), 2048)
    ]
    assert sorted(collect_rows(packed_df.select(packed_df.columns[:5]))) == sorted(
        expected_chunks
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= bin_count_lower_bound(
            np.array([chunk[3] for chunk in expected_chunks]), 2048
        )
        + 2
    )
