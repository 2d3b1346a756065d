"""Tests that sequence packing places each chunk exactly once, leaves no gaps and uses few sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martsync.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from martsync.llm.packing_plan import build_linear_groups, plan_packing
from martsync.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    encode_with_reference_tokenizer,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values


def count_sequences(placements, capacity: int) -> int:
    """Count sequences, asserting that (sequence_id, offset, length) placements are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_groups_have_equal_cardinality_and_round_up():
    assert build_linear_groups({9: 1, 8: 4, 7: 1, 5: 2}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 7: 1},
        5: {5: 2},
    }


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 30))
def test_plan_is_valid_for_any_histogram(counts, num_groups):
    lengths = sorted(Counter(counts).elements())
    plan = plan_packing(counts, 60, num_groups)
    assert (
        count_sequences(zip(*plan.place(np.arange(len(lengths))), lengths), 60)
        == plan.sequences
    )


def test_plan_beats_best_fit_decreasing_worst_case():
    """Best-fit decreasing needs 11/9 of the optimal sequence count on this input (Johnson, 1973)."""
    assert (
        plan_packing(
            {510: 6 * 512, 270: 6 * 512, 260: 6 * 512, 230: 12 * 512}, 1000
        ).sequences
        <= 9.02 * 512
    )


def test_refines_plan_even_within_half_percent_of_lower_bound():
    """The lower bound from the total length is 666 sequences; the coarsest plan uses 669."""
    assert plan_packing({54: 600, 46: 600, 19: 200, 14: 200}, 100).sequences <= 667


def test_plan_for_trillion_chunks_is_near_lower_bound():
    counts = {
        length: int(4e9 * length / 300 * math.exp(-length / 300)) + 1
        for length in range(1, 2049)
    }
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert lower_bound <= plan_packing(counts, 2048).sequences <= 1.002 * lower_bound


def test_packed_chunks_match_reference_tokenizer(spark, tmp_path, samples):
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, generate_text(1, 30_000)]
    texts += [row["text"] for row in read_sample_rows(samples / "sf0.001", "documents")]
    result = packed_pieces(spark, write_corpus(tmp_path, documents=enumerate(texts)))

    expected = []
    for doc_id, ids in enumerate(
        [*token_ids, 0] for token_ids in encode_with_reference_tokenizer(texts)
    ):
        for chunk_idx, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    assert values(result, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    lower_bound = math.ceil(sum(row[3] for row in expected) / 2048)
    assert (
        count_sequences(values(result, "sequence_id", "offset", "length"), 2048)
        <= lower_bound + 1
    )


def test_assembles_edge_case_rows_into_sequences(spark):
    rows = [
        (1, [1, 2, 3, 4, 5]),
        (None, [6, 7, 8]),
        (2, [9, 9]),
        (2, [9, 9]),
        (3, None),
        (4, []),
    ]
    chunks_df = split_into_chunks(
        add_conflicting_columns(
            table(spark, rows, "doc_id long, ids array<int>"), "piece length"
        ),
        4,
    )
    packed_df = pack_chunks(
        add_conflicting_columns(chunks_df, "offset row number place"), 4
    )
    assert set(values(packed_df, "row", "number", "place")) == {("extra",) * 3}
    assert values(assemble_sequences(packed_df), "ids", "doc_ids", "offsets") == [
        ([1, 2, 3, 4], [1], [0]),
        ([6, 7, 8, 5], [None, 1], [0, 3]),
        ([9, 9, 9, 9], [2, 2], [0, 2]),
    ]


def test_packing_balances_skewed_lengths_and_is_independent_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks_df = spark.range(8_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 2 = 0, 33, id % 97 + 1) AS length"
    )
    packed_df = pack_chunks(chunks_df, 100)
    assert (
        max(values(packed_df.groupBy(F.spark_partition_id()).count(), "count")) < 2_000
    )
    count_sequences(values(packed_df, "sequence_id", "offset", "length"), 100)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(
        pack_chunks(chunks_df.repartition(5), 100), *packed_df.columns
    ) == values(packed_df, *packed_df.columns)


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            table(
                spark,
                [(1, 0, 0), (2, 0, 5), (3, 0, None)],
                "doc_id long, piece int, length long",
            ),
            4,
        )
