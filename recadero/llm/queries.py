"""Jobs that run each operator over a full corpus table with production settings.

The corpus folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and
``embeddings.parquet`` (``vec_id``, ``embedding``). The jobs report on every row, with digests in
place of large outputs, so that two runs can be compared. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the folder given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    format_string,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from recadero.llm.expressions import collapse_whitespace
from recadero.llm.language import fit_language_model, identify_language
from recadero.llm.licenses import find_licenses, strictest_category
from recadero.llm.neighbours import nearest_neighbours
from recadero.llm.packing import chunk_documents, pack
from recadero.llm.quality import quality_report
from recadero.llm.secrets import PATTERN_KINDS, find_secrets, fit_thresholds
from recadero.llm.simhash import near_duplicate_groups
from recadero.llm.substrings import remove_repeated_spans
from recadero.llm.token_files import read_token_files, write_token_files
from recadero.llm.tokens import TextEncoder, tokenizer_file
from recadero.llm.unigram import PieceModel, encode_and_verify_pieces
from recadero.sources.targets import Target, resolve_target_folder

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/documents.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, selected by a hash of its id.

    A null id gives null. Such a document is also excluded from training, but still gets a
    prediction.
    """
    return crc32(col("doc_id").cast("string")) % 5 == 0


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in 2,048-token sequences; token id 0 ends a document."""
    encoder = TextEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir), end_id=0)
    pieces = chunk_documents(docs, encoder, SEQUENCE_TOKENS)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of all documents in the corpus."""
    return packing_layout(read_documents(spark, corpus), tokenizer_dir)


def quality_rules(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality report; ``base_failed`` flags short or repetitive text."""
    reports_df = read_documents(spark, corpus).select(
        "doc_id", quality_report("text").alias("report")
    )
    n_words = col("n_words")
    base_failed = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    return reports_df.select("doc_id", "report.*").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_id(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's languages with a model fitted on the labelled training split."""
    docs = read_documents(spark, corpus)
    prediction = identify_language(
        "text", fit_language_model(docs.filter(~is_held_out()))
    )
    shares = transform(
        "found.mixture", lambda m: format_string("%s:%.3f", m.lang, m.share)
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        array_join(shares, ",").alias("mixture"),
    )


def license_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's license notices, their spans and the strictest license category."""
    scanned_df = read_documents(spark, corpus).select(
        "doc_id", find_licenses("text").alias("found")
    )
    notices = col("found")
    return scanned_df.select(
        "doc_id",
        size(notices).cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct(notices["license"])), ",").alias(
            "licenses"
        ),
        strictest_category(notices).alias("category"),
        array_min(notices["containment"]).alias("lowest_containment"),
        _format_spans(notices, "license").alias("spans"),
    )


def secret_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Scan each document for secrets; ``base_sha256`` is a digest of the pattern-matched spans."""
    docs = read_documents(spark, corpus)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", find_secrets("text", fit_thresholds(docs)).alias("found")
    ).select(
        "doc_id",
        *map(count_by_kind, PATTERN_KINDS),
        sha2(_format_spans(filter_by_kind(*PATTERN_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("found"), "kind").alias("spans"),
        count_by_kind("random"),
    )


def simhash_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its group (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(
        read_documents(spark, corpus), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated spans of 50+ words; return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_spans(
        read_documents(spark, corpus).select("doc_id", "text"), window=50
    )
    digest = sha2(collapse_whitespace("text"), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_files(
    spark: SparkSession,
    corpus: str,
    target: Target = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, terminated by id 2, then read them back and checksum them."""
    folder = resolve_target_folder(spark, target, "tokens")
    encoder = TextEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir), end_id=2)
    write_token_files(read_documents(spark, corpus), folder, encoder)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def sentencepiece_round_trip(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to exactly its text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = read_documents(spark, corpus)
    return docs.select(
        "doc_id", encode_and_verify_pieces("text", model).alias("pieces")
    ).select(
        "doc_id",
        zeroifnull(array_size("pieces.ids")).cast("long").alias("n_tokens"),
        "pieces.round_trip",
        "pieces.ids",
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{corpus}/embeddings.parquet")
    return nearest_neighbours(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` strings."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return array_join(formatted, ",")
