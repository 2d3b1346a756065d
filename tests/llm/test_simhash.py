"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from martsync.llm.queries import near_duplicates
from martsync.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    group_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def flip_random_bits(
    rng: random.Random, value: int, count: int, bit_positions: range = range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))


def test_covering_masks_tolerate_any_four_bit_difference():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    masks = covering_masks(4).view(np.uint64)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()


def test_near_duplicates_match_brute_force(spark, tmp_path, samples):
    long_text = generate_text(1, 70_000)
    sample_rows = read_sample_rows(samples / "sf0.001", "documents")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        *(row["text"] for row in sample_rows),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    result = near_duplicates(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    expected = list(
        zip(
            range(len(texts)),
            (f"{fp:016x}" for fp in fingerprints),
            reference_components(fingerprints),
        )
    )
    assert values(result, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("bucket_rows", [16_384, 40])
def test_components_match_reference_for_chains_dense_clusters_and_duplicates(
    spark, configure, bucket_rows
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        }
    )
    rng = random.Random(5)
    centre, fingerprints = rng.getrandbits(64), [
        rng.getrandbits(64) for _ in range(100)
    ]
    fingerprints += [
        flip_random_bits(rng, fp, 4 + idx % 2) for idx, fp in enumerate(fingerprints)
    ]
    for _ in range(20):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    fingerprints += [
        flip_random_bits(rng, centre, rng.randint(1, 9), range(44, 64))
        for _ in range(700)
    ] + [centre] * 500
    rng.shuffle(fingerprints)

    df = table(
        spark,
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    components_df = group_fingerprints(df, bucket_rows=bucket_rows)
    assert values(components_df, "doc_id", "component_id") == list(
        enumerate(reference_components(fingerprints))
    )


def test_deduplication_keeps_one_row_per_component(spark):
    a = generate_text(1, 900)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (5, a),
        (2, a.upper()),
        (9, a + " x"),
        (3, b),
        (3, b),
        (4, c),
        (None, c),
        (7, None),
        (8, " "),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, SCHEMAS["documents"]), "fingerprint component_id stays n row"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 2, 3, 4, 7]
    assert set(values(deduplicated_df, "fingerprint", "row")) == {("extra", "extra")}
