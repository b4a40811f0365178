"""Language identification for multilingual documents.

Each word is assumed to come from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates a document's mixture weights, and a language is selected
only if it raises the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014). An extra
background component, uniform over all n-grams, accounts for words that no trained language
explains better than chance, such as those in a script absent from the training data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from recadero.llm.batches import (
    batch_slices,
    apply_batched_udf,
    add_package_to_worker_path,
    flatten_to_bytes,
    ranges,
)
from recadero.llm.words import WordBatch

UNDETERMINED = "und"

# The model has a fixed number of n-gram hash buckets, which take 512 KiB per language.
MAX_LANGUAGES = 512
_BUCKET_BITS, _LONGEST_NGRAM = 17, 4
_NUM_BUCKETS = 1 << _BUCKET_BITS

# Interpolation weight of the pooled distribution, which smooths n-grams unseen in a language.
_POOLED_WEIGHT = 0.01
# Floor on a word's likelihood relative to its best language, to allow for names and loanwords.
_LOANWORD_LIKELIHOOD = 1e-3
# Prior probability that an entire text is in none of the trained languages.
_UNSEEN_LANGUAGE_PRIOR = 0.01
# EM stops once the log-likelihood per word is provably within this tolerance of its maximum.
_TOLERANCE = 1e-3

_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "mixture": pa.list_(_SHARE_TYPE)}
)
_UNDETERMINED_RESULT = {"lang": UNDETERMINED, "score": 0.0, "mixture": []}


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram bucket log-probabilities for each language, in alphabetical order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of every ``text`` whose ``lang`` is not null.

    Counts are pre-aggregated per partition, so a dominant language causes no skew, and only the
    fixed-size table is collected to the driver. Rows are not deduplicated. Without labelled rows
    the model has no languages; more than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    add_package_to_worker_path()
    labelled_df = labelled_df.select(col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(doc_counts))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counts in _count_ngrams(batches).items():
            nonzero = np.flatnonzero(counts)
            flat_indices = languages.index(lang) * _NUM_BUCKETS + nonzero
            yield pa.record_batch(
                {"cell": flat_indices, "n": counts[nonzero].astype(np.int64)}
            )

    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())

    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    pooled = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    priors = np.array(
        [doc_counts[lang] / sum(doc_counts.values()) for lang in languages]
    )
    smoothed = (1 - _POOLED_WEIGHT) * frequencies + _POOLED_WEIGHT * pooled
    return LanguageModel(languages, np.log(priors), np.log(smoothed))


def identify_language(
    text: Column | str, model: LanguageModel, penalty: float = 12.0
) -> Column:
    """Return a struct of the primary ``lang``, its ``score`` and the ``mixture`` of languages.

    For a multilingual text, the score is the primary language's share of the words. Otherwise it
    is that language's posterior probability among the trained languages. Each additional language
    must raise the log-likelihood by more than ``penalty`` plus half the log of the word count. Ties
    go to the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the result is ``und`` with a score of 0 and an empty mixture.

    Words in an unseen script appear in the mixture as ``und``. The primary language of a text with
    letters is still a trained one, but scores 0 if it is not in the mixture. An unseen language in
    a known script is classified as the most similar trained language.
    """

    def identify_batch(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([_UNDETERMINED_RESULT] * len(texts), _RESULT_TYPE)
        words = WordBatch.between_spaces(texts)
        ngrams = _Ngrams(words.vocabulary)
        vocab_likelihoods = ngrams.likelihoods(model)
        results = []
        for start, stop in pairwise(words.bounds.tolist()):
            codes = words.codes[start:stop]
            likelihoods = vocab_likelihoods.take(
                codes[ngrams.has_letter.take(codes)], axis=0
            )
            results.append(
                _select_languages(likelihoods, model, penalty)
                if len(likelihoods)
                else _UNDETERMINED_RESULT
            )
        return pa.array(results, _RESULT_TYPE)

    # A batch holds a likelihood per distinct word and language, so shrink it for larger models.
    return apply_batched_udf(
        identify_batch, text, _RESULT_TYPE, (64 << 20) // max(len(model.languages), 16)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose primary language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    prediction = identify_language("text", model).alias("found")
    return (
        docs.select(struct("*").alias("row"), prediction)
        .filter(col("found.lang").isin(list(wanted or model.languages)))
        .filter(col("found.score") >= min_score)
        .select("row.*")
    )


def estimate_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a words-by-languages matrix and return the mixture weights and log-likelihood.

    The log-likelihood is concave in the weights, so the largest update factor bounds the remaining
    improvement.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        marginals = likelihoods @ weights
        update_factors = (1 / len(marginals) / marginals) @ likelihoods
        if update_factors.max() <= 1 + _TOLERANCE:
            return weights, np.log(marginals).sum()
        weights = weights * update_factors


def _select_languages(
    likelihoods: np.ndarray, model: LanguageModel, penalty: float
) -> dict:
    """Start with the best single language, then greedily add others by descending weight."""
    single_logliks = np.ones(len(likelihoods)) @ np.log(likelihoods)
    log_joint = single_logliks + np.append(
        model.log_priors, math.log(_UNSEEN_LANGUAGE_PRIOR)
    )
    selected = [int(log_joint.argmax())]
    weights = np.ones(1)
    loglik = single_logliks[selected[0]]
    min_gain = penalty + math.log(len(likelihoods)) / 2
    full_weights, max_loglik = estimate_mixture_weights(likelihoods)
    for candidate in np.argsort(-full_weights, kind="stable").tolist():
        if candidate not in selected and max_loglik - loglik > min_gain:
            new_weights, new_loglik = estimate_mixture_weights(
                likelihoods[:, [*selected, candidate]]
            )
            if new_loglik - loglik > min_gain:
                selected = [*selected, candidate]
                weights = new_weights
                loglik = new_loglik
    return _build_result(dict(zip(selected, weights)), log_joint[:-1], model.languages)


def _build_result(
    weights: dict[int, float], log_joint: np.ndarray, languages: tuple[str, ...]
) -> dict:
    """Label the selected components and score the highest-weighted one in ``languages``."""
    labels = (*languages, UNDETERMINED)
    ranked = sorted(weights, key=lambda i: (-weights[i], i))
    primary = next((i for i in ranked if i < len(languages)), int(log_joint.argmax()))
    score = (
        1 / np.exp(log_joint - log_joint.max()).sum()
        if ranked == [primary]
        else weights.get(primary, 0)
    )
    mixture = [{"lang": labels[i], "share": weights[i]} for i in ranked]
    return {"lang": labels[primary], "score": min(score, 1.0), "mixture": mixture}


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in batch_slices(texts):
                words = WordBatch.between_spaces(texts[row_slice])
                counts[lang.as_py()] += _Ngrams(words.vocabulary).counts(
                    np.bincount(words.codes)
                )
    return counts


class _Ngrams:
    """Hashed byte n-grams of each word, lowercased, stripped of non-letters and space-padded."""

    def __init__(self, words: pa.Array) -> None:
        letters = pc.replace_substring_regex(
            pc.utf8_lower(words.cast(pa.string())), r"\PL+", ""
        )
        padding = _LONGEST_NGRAM - 1
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(" ", letters, " " * padding, "")
        )
        self._places = np.diff(offsets) - padding
        self.has_letter = self._places > 1
        positions = ranges(offsets[:-1], self._places)
        ngrams = np.uint32(0)
        self._buckets = []
        for order in range(_LONGEST_NGRAM):
            ngrams = ngrams << 8 | data[order:].take(positions)
            self._buckets.append(
                (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(int)
            )

    def counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the n-gram count per bucket, given the count of each word."""
        weights = np.repeat(word_counts * self.has_letter.astype(float), self._places)
        return sum(
            np.bincount(buckets, weights, _NUM_BUCKETS) for buckets in self._buckets
        )

    def likelihoods(self, model: LanguageModel) -> np.ndarray:
        """Return a words-by-languages likelihood matrix, with the background component last.

        Log-likelihoods are averaged over the n-gram orders, and each row is scaled by its maximum.
        """
        word_offsets = np.cumsum(self._places) - self._places
        scores = np.empty((len(model.languages) + 1, len(word_offsets)))
        scores[-1] = -math.log(_NUM_BUCKETS) * _LONGEST_NGRAM * self._places
        for lang_scores, log_probs in zip(scores, model.log_probabilities):
            lang_scores[:] = np.add.reduceat(
                sum(map(log_probs.take, self._buckets)), word_offsets
            )
        scaled = np.exp((scores - scores.max(axis=0)) / _LONGEST_NGRAM)
        return np.ascontiguousarray(scaled.clip(min=_LOANWORD_LIKELIHOOD).T)
