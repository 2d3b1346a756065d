"""Read a corpus directory and define the models and settings used to preprocess its documents.

The directory contains Parquet tables: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.labels import sample_labelled_examples
from martsync.llm.packing import split_into_chunks
from martsync.llm.quality import QualityModel, fit_quality_model
from martsync.llm.tokenization import encode_text
from martsync.llm.toxicity import ToxicityModel, fit_toxicity_model

TOKENIZER_FILENAME = "word_bpe_49k.json"
PACKING_EOS_ID = 0
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold (one fifth of all ids) used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a model comparing all ``docs`` to those with quality label 1, with a threshold separating labels 1 and 0."""
    labels_df = (
        read_table(docs.sparkSession, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    trusted_df, low_quality_df = (
        sample_labelled_examples(
            docs, labels_df.filter(F.col("quality") == label), "quality"
        )
        for label in (1, 0)
    )
    return fit_quality_model(docs, trusted_df, junk=low_quality_df)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled ``docs``, excluding the holdout fold."""
    return fit_toxicity_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append the EOS token and split the ids into chunks of at most the sequence length."""
    return split_into_chunks(
        docs.select(
            "doc_id",
            encode_text("text", resolve_tokenizer_path(), PACKING_EOS_ID).alias("ids"),
        )
    )
