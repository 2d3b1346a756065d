"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH; Pagh, 2016).

Each fingerprint bit is assigned a non-zero vector of ``radius + 1`` bits. Every non-zero vector
``v`` of that length defines a hash table, keyed by the bits whose vector has an odd dot product with ``v``.
For any ``radius`` vectors, some ``v`` is orthogonal to them all, so two fingerprints within the Hamming
radius share a bucket in at least one table and there are no false negatives.

Fingerprints are deduplicated before the tables are built. Oversized buckets are never truncated:
the same scheme is applied recursively to their unmasked bits until the buckets are small enough.
"""

from __future__ import annotations

import functools
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.llm.expressions import sanitize_text
from martsync.llm.workers import Batches, make_arrow_udf, map_blocks
from martsync.operators.components import connected_components
from martsync.operators.skew import lookup_join
from martsync.workspace import WorkFolder, materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MAX_BUCKET_ROWS = 16_384
SAMPLED_BUCKET_ROWS = 64
SHINGLE_BATCH_SIZE = 2**16
BUCKET_COLUMNS = ["mask", "key"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles. A text shorter than ``shingle_words`` is treated
    as one shingle. Null and blank texts have a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_arrow_udf(fingerprint_batch, "long")(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest
    non-null ``doc_id`` in the connected component. Null and blank texts are grouped like any others.
    Duplicate rows are preserved, and other columns are ignored.
    Empty input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), radius)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` count as one document; if it is retained, only the row whose text sorts
    first is kept. Rows with a null ``doc_id`` cannot be identified and are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, radius).filter(
        "doc_id IS NOT NULL"
    )
    doc_stats = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("n")
    )
    affected_ids = materialize(
        doc_stats.filter("n > 1 OR NOT stays").drop("n"), "duplicates"
    )
    unaffected_docs = lookup_join(
        docs, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).to(docs.schema)
    duplicate_ids = affected_ids.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_rows = lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sanitize_text("text")).alias("row")
    )
    return unaffected_docs.unionByName(deduplicated.select("row.*"))


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Buckets with more than roughly ``bucket_rows`` fingerprints are split, which does not affect the result.
    """
    work_dir = WorkFolder(fingerprints.sparkSession, "simhash")
    nodes = work_dir.save(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        ),
        "distinct",
    )
    roots = connected_components(
        _find_near_duplicate_edges(nodes, radius, bucket_rows, work_dir)
    ).toDF("fingerprint", "root")
    with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("n")
    )
    members = lookup_join(
        with_roots, work_dir.save(groups.filter("n > 1").drop("n"), "groups"), ["root"]
    )
    component_lookup = work_dir.save(
        members.select("fingerprint", "component_id"), "members"
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


@functools.cache
def covering_masks(radius: int, fixed: int = 0) -> np.ndarray:
    """Return bitmasks extending ``fixed`` such that any ``radius`` other bits are all unset in at least one mask."""
    # Unit vectors go first so every mask gains a bit, then odd-weight vectors, which spread few bits most evenly.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda v: (v.bit_count() % 2 == 0, v.bit_count()),
    )
    free_bits = [bit for bit in range(64) if not fixed >> bit & 1]
    extensions = [
        sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & table_vector).bit_count() % 2
        )
        for table_vector in vectors
    ]
    return np.array(extensions, np.uint64).view(np.int64) | fixed


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _find_near_duplicate_edges(
    nodes: DataFrame, radius: int, bucket_rows: int, work_dir: WorkFolder
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``radius``."""
    # A bucket with over 2 ** radius fingerprints has over radius free bits, so splitting it makes progress.
    split_threshold = max(min(bucket_rows, SAMPLED_BUCKET_ROWS), 2**radius)
    members = nodes.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    edges = []
    for level in count():
        sample = _tables(
            members.sample(min(1.0, split_threshold / bucket_rows), seed=level), radius
        )
        sizes = sample.groupBy(BUCKET_COLUMNS).count()
        oversized = work_dir.save(
            sizes.filter(F.col("count") > split_threshold).select(BUCKET_COLUMNS),
            f"crowded-{level}",
        )
        tables = _tables(members, radius)
        if oversized.isEmpty():
            return functools.reduce(
                DataFrame.union, edges, _find_bucket_edges(tables, radius)
            )
        edges.append(
            _find_bucket_edges(
                lookup_join(tables, oversized, BUCKET_COLUMNS, "left_anti"), radius
            )
        )
        members = work_dir.save(
            lookup_join(tables, oversized, BUCKET_COLUMNS, "left_semi").drop("key"),
            f"members-{level}",
        )


def _tables(members: DataFrame, radius: int) -> DataFrame:
    """Build the LSH tables, emitting each fingerprint once per covering mask that extends its current mask."""

    def expand_masks(batches: Batches) -> Batches:
        for batch in batches:
            parent_masks, parent_idx = np.unique(
                batch["mask"].to_numpy(), return_inverse=True
            )
            masks = np.stack(
                [covering_masks(radius, fixed) for fixed in parent_masks.tolist()]
            )[parent_idx]
            yield pa.record_batch(
                {
                    "mask": masks.ravel(),
                    "fingerprint": batch["fingerprint"]
                    .to_numpy()
                    .repeat(masks.shape[1]),
                }
            )

    return map_blocks(members, expand_masks, "mask long, fingerprint long").withColumn(
        "key", F.expr("fingerprint & mask")
    )


def _find_bucket_edges(tables: DataFrame, radius: int) -> DataFrame:
    def generate_edges(batches: Batches) -> Batches:
        masks = fingerprints = np.zeros(0, np.int64)
        for batch in batches:
            masks = np.append(masks, batch["mask"])
            fingerprints = np.append(fingerprints, batch["fingerprint"])
            last_start = _find_bucket_starts(masks, fingerprints)[-1]
            yield _find_spanning_edges(
                masks[:last_start], fingerprints[:last_start], radius
            )
            masks = masks[last_start:]
            fingerprints = fingerprints[last_start:]
        yield _find_spanning_edges(masks, fingerprints, radius)

    bucket_keys = [F.expr("fingerprint & mask"), F.col("mask")]
    return map_blocks(
        tables.drop("key").repartition(*bucket_keys).sortWithinPartitions(*bucket_keys),
        generate_edges,
        "a long, b long",
    )


def _find_bucket_starts(masks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    keys = masks & fingerprints
    return np.flatnonzero(
        np.append(True, (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1]))
    )


def _find_spanning_edges(
    masks: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare pairs within sorted, complete buckets and link each fingerprint only to its component's minimum."""
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bounds = np.append(_find_bucket_starts(masks, fingerprints), len(fingerprints))
    rows = np.arange(len(fingerprints))
    bucket_ends = bounds[1:].repeat(np.diff(bounds))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= radius
        ]
        _union_components(roots, node_idx[matches], node_idx[matches + offset])
    is_child = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (needs_merge := roots[a] != roots[b]).any():
        a = roots[a[needs_merge]]
        b = roots[b[needs_merge]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
