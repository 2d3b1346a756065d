"""Test helpers for building synthetic texts and small corpora."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
VOCABULARY = [a + b + c for c in ("", *SYLLABLES) for a in SYLLABLES for b in SYLLABLES]
ZIPF_WEIGHTS = [1 / (rank + 5) for rank in range(len(VOCABULARY))]

# Synthetic texts covering edge cases in whitespace, casing, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS ",
    "It's THEY'RE we'll 'd 1234 5.6e7 !!!???",
    "E\u0301cole \u00c9COLE \u0301alone ΟΔΟΣ İstanbul ﬁn Å 한국어",
    "no\u00a0break\u2003em\u0085next\u200bzero\x1cfile\x00nul\u2028line",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> <|endoftext",
    "🙂👩‍👩‍👧 𝔘𝔫𝔦 日本語のテキスト",
    "aaaaaaaaaaaaaaaaa ........... hahahahaha ababababab",
    "x y z\nx y z\n\n \nx y z \r\nx y z\n \n# | <b> 100%",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, ZIPF_WEIGHTS, k=num_words))


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), SCHEMAS["documents"])


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in column_names.split())
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(
    texts: Iterable[str | None], path: Path | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(path or tokenizer_path()))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def read_sample_rows(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def run_corpus_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
