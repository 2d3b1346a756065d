"""Tests comparing LSH forest nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from martsync.llm.corpus import read_table
from martsync.llm.neighbours import LshForest, measure_recall, find_nearest_neighbours
from martsync.llm.queries import similar_vectors
from tests.llm.support import SCHEMAS, read_sample_rows, table, add_conflicting_columns
from tests.support import values

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_knn(
    ids: np.ndarray, vectors: np.ndarray, query_idx: int, k: int = 10
) -> list[tuple]:
    distances = np.sqrt(np.square(vectors - vectors[query_idx]).sum(axis=1))
    nearest = [
        idx for idx in np.lexsort((ids, distances))[: k + 1] if idx != query_idx
    ][:k]
    return [
        (ids[query_idx], rank, ids[idx], distances[idx])
        for rank, idx in enumerate(nearest, 1)
    ]


@pytest.mark.parametrize(
    ("shape", "most_measured"), [("clusters", 0.05), ("sphere", 0.6), ("uneven", 1)]
)
def test_maintains_recall_with_bounded_distance_computations(shape, most_measured):
    rng = np.random.default_rng(1)
    ids = np.arange(8_000)
    noise = rng.standard_normal((len(ids), 48))
    vectors = {
        "clusters": 100 + rng.standard_normal((200, 48))[ids % 200] + noise / 5,
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "uneven": noise * rng.lognormal(size=(len(ids), 1)),
    }[shape]
    forest = LshForest(ids, vectors)
    hits = sum(
        len(
            {row[2] for row in brute_force_knn(ids, vectors, idx)}
            & set(forest.search(idx, vectors[idx], 10, 0.95)[0])
        )
        for idx in range(60)
    )
    assert hits >= 0.93 * 600
    assert forest.measured <= most_measured * 60 * len(ids)


def test_recall_on_sample_dataset(spark, samples):
    rows = read_sample_rows(samples / "sf0.1", "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    exact = [
        row
        for idx in np.flatnonzero(ids % 100 == 0)
        for row in brute_force_knn(ids, vectors, idx)
    ]
    result = similar_vectors(spark, str(samples / "sf0.1"))
    embeddings_df = read_table(spark, samples / "sf0.1", "embeddings")
    approximate = values(result, "query_id", "vec_id", "score")
    recall = len(
        set(approximate)
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in exact}
    ) / len(exact)
    assert len(approximate) == len(exact) and recall >= 0.9
    assert (
        measure_recall(result, embeddings_df, embeddings_df.filter("vec_id % 100 = 0"))
        == recall
    )


def test_full_recall_is_exact_across_shards_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).integers(1, 5, (600, 6)).astype(float)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMAS["embeddings"])
    ids = np.arange(600)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 2 = 0"),
        recall=1,
        block_values=32 * 150,
    )
    assert values(result, *COLUMNS) == [
        row for idx in ids[::2] for row in brute_force_knn(ids, vectors, idx)
    ]


def test_handles_invalid_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [4.0, 0.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = add_conflicting_columns(
        table(spark, rows, SCHEMAS["embeddings"]), "shard block score rank"
    )
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2)")
    )
    assert values(result, *COLUMNS) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]
