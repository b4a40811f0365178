"""Tests for language identification: held-out accuracy, mixed-language texts and edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from recadero.llm import language
from recadero.llm.language import (
    estimate_mixture_weights,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from recadero.llm.queries import is_held_out, language_id, read_documents
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same, collect_rows, collect_sorted_rows

# Three synthetic languages, each defined by its syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "schr ütz pfe gor wyk",
    "cc": "да не кот мир эх",
}
UNSEEN_SYLLABLES = "λο μι νε σου τα ρη"


def generate_multilingual_text(**word_counts):
    return " ".join(
        generate_text(count, 99, SYLLABLES[lang]) for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(300, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        (generate_text(9_000, 0, SYLLABLES["cc"]), None),
    ]
    return fit_language_model(
        spark.createDataFrame(rows + edge_cases, "text string, lang string")
    )


def identify_text_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", identify_language("text", model)
    )
    return [result for _, result in collect_sorted_rows(predictions_df)]


def test_em_log_likelihood_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 3)) ** 4 + 1e-3
    grid = np.array([(a, b, 50 - a - b) for a in range(51) for b in range(51 - a)]) / 50
    weights, log_likelihood = estimate_mixture_weights(likelihoods)
    assert weights.sum() == pytest.approx(1)
    assert log_likelihood >= np.log(likelihoods @ grid.T).sum(axis=0).max() - 0.2


def test_mixed_text_reports_share_per_language(spark, model):
    bilingual, trilingual = identify_text_languages(
        spark,
        model,
        [
            generate_multilingual_text(aa=60, bb=140),
            generate_multilingual_text(aa=50, bb=30, cc=20),
        ],
    )
    assert bilingual["lang"] == "bb" and bilingual["score"] == pytest.approx(
        0.7, abs=0.03
    )
    assert [component["lang"] for component in bilingual["mixture"]] == ["bb", "aa"]
    shares = {
        component["lang"]: component["share"] for component in trilingual["mixture"]
    }
    assert shares == pytest.approx({"aa": 0.5, "bb": 0.3, "cc": 0.2}, abs=0.03)


def test_few_loanwords_do_not_add_second_language(spark, model):
    (prediction,) = identify_text_languages(
        spark, model, [generate_multilingual_text(aa=200, cc=3)]
    )
    assert prediction == {
        "lang": "aa",
        "score": 1.0,
        "mixture": [{"lang": "aa", "share": 1.0}],
    }


def test_unseen_script_gets_undetermined_share_and_lowers_score(spark, model):
    texts = [
        generate_text(50, 0, UNSEEN_SYLLABLES),
        "日本語のテキスト",
        f"{generate_multilingual_text(bb=30)} {generate_text(70, 0, UNSEEN_SYLLABLES)}",
    ]
    *unseen, mixed = identify_text_languages(spark, model, texts)
    for prediction in unseen:
        assert prediction["lang"] in SYLLABLES and prediction["score"] == 0
        assert prediction["mixture"] == [{"lang": "und", "share": 1.0}]
    assert mixed["lang"] == "bb" and mixed["score"] == pytest.approx(0.3, abs=0.03)
    assert [component["lang"] for component in mixed["mixture"]] == ["und", "bb"]


def test_filter_drops_unseen_script_but_keeps_text_quoting_it(spark, model):
    text_with_quote = (
        f"{generate_multilingual_text(aa=80)} {generate_text(20, 0, UNSEEN_SYLLABLES)}"
    )
    docs = make_documents_df(
        spark, [(1, generate_text(100, 0, UNSEEN_SYLLABLES)), (2, text_with_quote)]
    )
    assert collect_rows(filter_by_language(docs, model)) == [(2, text_with_quote)]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [text for _, text in make_edge_case_rows()]
    for text, prediction in zip(
        texts, identify_text_languages(spark, model, texts), strict=True
    ):
        assert (prediction["lang"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= prediction["score"] <= 1
    assert identify_text_languages(spark, model, [None]) == [
        {"lang": "und", "score": 0.0, "mixture": []}
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("same", "zz"), ("same", "yy")], "text string, lang string"
    )
    (prediction,) = identify_text_languages(
        spark, fit_language_model(tied_df), ["same"]
    )
    assert (prediction["lang"], prediction["score"]) == ("yy", 0.5)


def test_model_fitted_without_labels_returns_undetermined(spark):
    unlabelled_df = make_documents_df(spark, [(1, "words")]).withColumn(
        "lang", lit(None)
    )
    model = fit_language_model(unlabelled_df)
    assert identify_text_languages(spark, model, ["words"])[0]["lang"] == "und"
    assert filter_by_language(unlabelled_df, model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(spark.range(3).selectExpr("id AS lang", "'x' AS text"))


def test_filter_keeps_rows_with_allowed_dominant_language(spark, model):
    rows = [
        (1, generate_multilingual_text(aa=40)),
        (2, generate_multilingual_text(bb=40)),
        (3, generate_multilingual_text(aa=30, bb=30, cc=30)),
        (4, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_same(filter_by_language(docs, model), docs.filter("doc_id <= 2"))
    assert collect_rows(
        filter_by_language(docs, model, wanted=["bb"]).select("doc_id")
    ) == [(2,)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs = read_documents(spark, sample)
    predictions_df = language_id(spark, sample)
    held_out_df = predictions_df.filter("held_out").join(docs, "doc_id")
    assert held_out_df.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98

    corrupted_label = when(is_held_out(), "xx").otherwise(col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same(language_id(spark, str(tmp_path)), predictions_df)
