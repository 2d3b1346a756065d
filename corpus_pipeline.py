"""Turn raw documents into packed training sequences: quality and toxicity filtering, deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. The three filters fit their models on their own input and preserve all
input columns. Null and empty texts are dropped in the first stage, duplicate rows in the third, and an
empty table passes through every stage. Texts are never truncated, and a row with a null ``doc_id`` is
filtered like any other but is never treated as a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.llm.corpus import (
    tokenize_and_chunk,
    build_quality_model,
    read_table,
    build_toxicity_model,
)
from martsync.llm.packing import pack_chunks
from martsync.llm.quality import drop_low_quality
from martsync.llm.simhash import drop_near_duplicates
from martsync.llm.toxicity import drop_toxic
from martsync.workspace import WorkFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike trusted text. Documents at the threshold are kept."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Null and empty texts have no features to score."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and packed position, ready for ``assemble_sequences``.

    A null or empty text yields only the EOS token, and duplicate rows are packed separately.
    """
    return pack_chunks(tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, saving each output to the shared folder and deleting the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = WorkFolder(spark, name)
        docs = folder.save(stage(spark, docs, sf_dir), "result")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
