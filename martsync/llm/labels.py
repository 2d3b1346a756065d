"""Deterministic, size-limited sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 200_000
SAMPLING_BUCKETS = 2**40


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Rows with a null label or ``doc_id`` are ignored. If a document has several labels, the maximum
    is used. The size limit allows the labels to be broadcast, which avoids shuffling the text.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).alias("label")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_BUCKETS))
    candidates_df = valid_labels_df.filter(
        bucket < SAMPLING_BUCKETS * 2 * max_examples / max(valid_labels_df.count(), 1)
    )
    return docs_df.select("doc_id", "text").join(
        F.broadcast(candidates_df.orderBy(bucket, "doc_id").limit(max_examples)),
        "doc_id",
    )
