"""Small corpora for the tests. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from recadero.llm.queries import BYTE_LEVEL_TOKENIZER
from recadero.llm.tokens import tokenizer_file
from tests.support import make_arrow_table

Row = tuple[int | None, str | None]

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "  leading and trailing  ",
    "no break em\x85next\x1cfile    x",
    "ÀÉÎ İstanbul ß ǅ naïve é é é  é\n",
    "日本語のテキスト 😀 𠀀\U0010ffff",
    "﻿mark \x00 nul ▁ marker ▁▁",
    "it's they're I'll 'quoted' can't've 12's",
    "before<|endoftext|> after <s> </s> <unk> <0x41>",
    "1234567890 !!! ... ###",
    "line\r\nline\r\n\n\nline\n",
]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row found ids item length offset partition shard bucket fingerprint root lowest free count "
    "n_words n_removed repeats others token p stratum score rank block start report"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(DOCUMENT_SCHEMA, list(rows))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows(long_words: int = 60_000) -> list[Row]:
    """Return rows with edge-case texts, a very long text, a very long word, a null id and a duplicate."""
    texts = [*EDGE_CASE_TEXTS, generate_text(long_words, seed=1), "ab" * 3_000]
    return [
        *enumerate(texts),
        (None, "a row without an id"),
        (50, "twice"),
        (50, "twice"),
    ]


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_sample_rows(folder: str) -> list[Row]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    text: str | None, name: str = BYTE_LEVEL_TOKENIZER
) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))
