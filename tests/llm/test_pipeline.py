"""Tests for the pipeline stages in sequence, and for every job on edge-case and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from recadero.llm import queries
from recadero.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, precompute_for_selected_tests

PER_DOCUMENT_JOBS = [
    queries.quality_rules,
    queries.language_id,
    queries.license_scan,
    queries.secret_scan,
    queries.simhash_dedup,
    queries.substring_dedup,
    queries.token_files,
    queries.sentencepiece_round_trip,
]
JOBS = [
    *PER_DOCUMENT_JOBS,
    queries.best_fit_packing,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


def make_labelled_documents(spark, rows):
    language = when(col("doc_id") % 2 == 1, "aa")
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": language, "source": lit("made up")}
    )
    return with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_text = generate_text(300, seed=1)
    shared_passage = generate_text(60, seed=2)
    other_text = generate_text(30, seed=3)
    texts = {
        1: f"{clean_text}\n{shared_passage}",
        2: f"{clean_text}\n{shared_passage}".upper(),
        3: f"{other_text}\n{shared_passage} end",
        4: shared_passage,
        # Dummy password, not a real credential.
        5: f"{other_text} password=notreal1 {other_text}",
        6: "1234 !!!",
        7: None,
    }
    expected_changes = {
        "language_id": {6: None, 7: None},
        "simhash_dedup": {2: None},
        "substring_dedup": {3: f"{other_text}\nend", 4: None},
        "secret_scan": {5: f"{other_text} [SECRET] {other_text}"},
    }
    docs = make_labelled_documents(spark, texts.items())
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_changes)
    for name, stage in filter_stages:
        input_docs = docs
        docs = materialize(stage(spark, docs, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        assert dict(collect_rows(docs.select("doc_id", "text"))) == texts
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
    lengths = dict(
        collect_rows(packing_stage(spark, docs, "").select("doc_id", "length"))
    )
    assert lengths == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folders = {}
    for kind, rows in {
        "odd": make_edge_case_rows(long_words=3_000),
        "empty": [],
    }.items():
        folders[kind] = folder = str(tmp_path_factory.mktemp(kind))
        make_labelled_documents(spark, rows).write.parquet(
            f"{folder}/documents.parquet"
        )
        embeddings_df = make_documents_df(spark, rows).selectExpr(
            "doc_id * 10 AS vec_id", "array(float(length(text))) AS embedding"
        )
        with_conflicting_columns(embeddings_df).write.parquet(
            f"{folder}/embeddings.parquet"
        )
    yield from precompute_for_selected_tests(
        request, lambda kind, job: job(spark, folders[kind]).toArrow()
    )


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_edge_case_and_empty_tables(request, outcomes, kind, job):
    result = outcomes[request.node.name].result()
    assert (result.num_rows == 0) == (kind == "empty")
    if kind == "odd" and job in PER_DOCUMENT_JOBS:
        assert result.num_rows == len(make_edge_case_rows(long_words=1))
