"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes the vectors with random hyperplanes and is stored as a sorted array of hashes, so
every prefix maps to a contiguous range. A query starts at its longest matching prefix and shortens it
one bit at a time across all trees, computing the distance to each new candidate in those ranges.

The search stops once any vector closer than the k-th best would have been found with the requested
probability (Aumüller et al., 2019). Search effort adapts to the data, so recall needs no tuning.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Partitioning by id
hash keeps duplicate vectors from concentrating in one task. Each shard has its own forest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsync.llm.workers import prepare_workers

HASH_BITS = 32
DEFAULT_NUM_TREES = 96
DEFAULT_RECALL = 0.95
BLOCK_VALUES = 2**20

# For each depth, a mask of the hash bits that follow a prefix of that length.
SUFFIX_MASKS = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint32
)
NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    *,
    recall: float = DEFAULT_RECALL,
    trees: int = DEFAULT_NUM_TREES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    Euclidean distance, and ties go to the smaller id. A query never matches its own id or vectors of
    a different dimension, and returns fewer than ``k`` rows only if fewer vectors are eligible. Each
    true neighbour is found with probability at least ``recall``; 1 makes the search exact.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain a null
    or non-finite value. Ids are deduplicated by keeping the lexicographically smallest vector. If
    either input is empty, so is the result. Each task holds about ``block_values`` values per input.
    """
    prepare_workers(vectors_df.sparkSession)
    vectors_df, queries_df = _filter_valid_vectors(vectors_df), _filter_valid_vectors(
        queries_df
    )
    num_shards, num_blocks = (
        _parts(df, block_values) for df in (vectors_df, queries_df)
    )

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = []
        if len(vector_table) and len(query_table):
            forest = LshForest(*_to_ids_and_matrix(vector_table), trees)
            for query_id, query in zip(*_to_ids_and_matrix(query_table)):
                ids, distances = forest.search(query_id, query, k, recall)
                results.append((np.full(len(ids), query_id), ids, distances))
        return (
            pa.table(list(map(np.concatenate, zip(*results))), NEIGHBOUR_SCHEMA)
            if results
            else NEIGHBOUR_SCHEMA.empty_table()
        )

    group_keys = ["shard", "block", "dimensions"]
    candidates_df = (
        vectors_df.withColumns(
            {
                "shard": _hash_partition_id(num_shards),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        .groupBy(group_keys)
        .cogroup(
            queries_df.withColumns(
                {
                    "shard": _explode_partition_ids(num_shards),
                    "block": _hash_partition_id(num_blocks),
                }
            ).groupBy(group_keys)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    results_df: DataFrame, vectors_df: DataFrame, queries_df: DataFrame, k: int = 10
) -> float:
    """Return the fraction of the queries' true neighbours present in ``results_df``, or 1 if none exist.

    The ground truth comes from a blockwise brute-force search of every vector against every query.
    """
    exact_df = find_nearest_neighbours(
        vectors_df, queries_df, k, recall=1, trees=1
    ).drop("rank")
    joined_df = exact_df.join(results_df, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr(
        "coalesce(try_divide(count(rank), count(*)), 1)"
    ).first()[0]


class LshForest:
    """An LSH index over one shard. Hyperplanes pass through the shard's mean to keep splits balanced."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int = DEFAULT_NUM_TREES
    ) -> None:
        self.measured = 0
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.default_rng(0).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        centred = vectors - self._centre
        norms = np.linalg.norm(centred, axis=1)
        self._norms = norms.min(), norms.max()

        # Prefix each hash with its tree index so that all trees are stored in a single sorted array.
        self._roots = np.arange(trees, dtype=np.int64)[:, None] << HASH_BITS
        hashes = (
            self._roots
            | np.stack([_hash_projections(centred @ planes) for planes in self._planes])
        ).ravel()
        order = hashes.argsort()
        self._strings = hashes[order]
        self._rows = (order % len(ids)).astype(np.int32)

    def search(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate ``k`` nearest neighbours, nearest first."""
        centred = query - self._centre
        prefixes = (
            self._roots
            | _hash_projections(centred @ self._planes)[:, None] & ~SUFFIX_MASKS
        )
        starts = self._strings.searchsorted(prefixes)
        sizes = (
            self._strings.searchsorted(prefixes | SUFFIX_MASKS, side="right") - starts
        )

        seen = self._ids == query_id
        ids, distances = self._ids[:0], np.zeros(0)
        for depth in np.flatnonzero(sizes.any(axis=0))[::-1].tolist():
            candidate_mask = self._within(starts[:, depth], sizes[:, depth])
            new_rows = np.flatnonzero(candidate_mask & ~seen)
            seen |= candidate_mask
            self.measured += len(new_rows)
            ids = np.append(ids, self._ids[new_rows])
            distances = np.append(
                distances,
                np.sqrt(np.square(self._vectors[new_rows] - query).sum(axis=1)),
            )
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if (
                seen.all()
                or len(ids) == k
                and self._risk(np.linalg.norm(centred), distances[-1], depth)
                < 1 - recall
            ):
                break
        return ids, distances

    def _within(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that fall in any of the given ranges of the sorted hash array."""
        mask = np.zeros(len(self._ids), bool)
        mask[
            self._rows[
                np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)
            ]
        ] = True
        return mask

    def _risk(self, query_norm: float, distance: float, depth: int) -> float:
        """Return an upper bound on the probability of missing a vector within ``distance`` at prefix length ``depth``.

        Each hash bit differs with probability angle / pi. The law of cosines gives the maximum
        angle between the query and such a vector, over the range of norms in the shard.
        """
        if distance == 0:
            return 0.0
        vector_norm = np.clip(
            math.sqrt(max(query_norm**2 - distance**2, 0)), *self._norms
        )
        cosine = (
            (query_norm**2 + vector_norm**2 - distance**2)
            / (2 * query_norm * vector_norm)
            if query_norm * vector_norm
            else -1
        )
        collision_prob = 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi
        return (1 - collision_prob**depth) ** self._trees


def _hash_projections(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=-1).view(">u4")[..., 0].astype(np.uint32)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    deduplicated_df = valid_df.groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.withColumn("dimensions", F.size("embedding"))


def _parts(df: DataFrame, block_values: int) -> int:
    # Count at least HASH_BITS values per vector, since hashes dominate memory for low-dimensional vectors.
    total_values = df.agg(F.sum(F.greatest("dimensions", F.lit(HASH_BITS)))).first()[0]
    return math.ceil((total_values or 1) / block_values)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
