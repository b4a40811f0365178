"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. Results are materialized as Parquet in the shared
directory between stages, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from recadero.llm.language import fit_language_model, filter_by_language
from recadero.llm.queries import is_held_out, packing_layout, read_documents
from recadero.llm.secrets import redact_secrets
from recadero.llm.simhash import drop_near_duplicates
from recadero.llm.substrings import deduplicate_substrings
from recadero.session import materialize

# Large shards only shuffle fewer hashes when they contain duplicates, which are removed before
# substring deduplication. Small shards leave memory for the tokenizer, which stays loaded in the
# same Python workers.
SHARD_BYTES = 4 << 20


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mainly in one of the corpus's labelled languages.

    This also drops texts that are null, empty, have no letters or use a script absent from the
    labelled texts. If no document is labelled, all are dropped. Labels are only used to train the
    model and may be null.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document and drop documents left empty."""
    return _refresh_char_count(
        deduplicate_substrings(docs, window=50, shard_bytes=SHARD_BYTES)
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows and leaving other text unchanged."""
    return _refresh_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences, treating null text as empty."""
    return packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty layout."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
