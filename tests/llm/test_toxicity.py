"""Tests for maximal segments against a brute-force reference and for the toxicity model on held-out texts."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martsync.llm.labels import sample_labelled_examples
from martsync.llm.queries import toxicity_scores
from martsync.llm.segments import ExtremeValueDistribution, find_maximal_segments
from martsync.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    create_documents_df,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values

# Synthetic placeholders for insults.
TOXIC_WORDS = ["zork", "quux", "blargh", "grumpo", "grumpish", "grumped"]
NEUTRAL_WORDS = "wexel yarrow jinx"


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(-seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, score),
            *reference_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model on synthetic examples.

    A third of them are near-duplicates of one toxic text, and only those contain ``NEUTRAL_WORDS``.
    """
    texts = [
        generate_toxic_text(n) if n % 10 == 0 else generate_text(n) for n in range(400)
    ]
    texts += [f"{generate_toxic_text(1)} {NEUTRAL_WORDS} {n}" for n in range(200)] + [
        None,
        "",
    ]
    labels = [(n, None, int(n % 10 == 0 or n >= 400) * (n < 600)) for n in range(602)]
    labels += [(None, 1, 1), (3, None, None), (10, 1, 1), (4, 1, 7)]
    return fit_toxicity_model(
        add_conflicting_columns(create_documents_df(spark, texts), "toxic label"),
        table(spark, labels, SCHEMAS["labels"]),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_p_value_increases_with_length_and_decreases_with_more_segments():
    distribution = ExtremeValueDistribution(rate=0.01, decay=1.0)
    assert math.exp(distribution.log_p_value([5.0], 100)) == pytest.approx(
        1 - math.exp(-math.exp(-5))
    )
    assert (
        distribution.log_p_value([5.0, 5.0], 100)
        < distribution.log_p_value([5.0], 100)
        < distribution.log_p_value([5.0], 10_000)
    )
    assert (
        distribution.log_p_value([1e6], 1) < -1e5
        and distribution.log_p_value([], 0) == 0
    )


def test_classifies_unseen_texts(spark, model):
    texts = [
        generate_toxic_text(n) if n % 2 else generate_text(n, 120 * (1 + n % 20))
        for n in range(1000, 1100)
    ]
    assert values(
        drop_toxic(create_documents_df(spark, texts), model), "doc_id"
    ) == list(range(0, 100, 2))


def test_model_is_robust_to_near_duplicates_and_generalizes_by_stem(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_text(1)} {NEUTRAL_WORDS}",
            f"{generate_text(1)} grumpiest grumpily",
        ],
    )
    assert values(drop_toxic(docs_df, model), "doc_id") == [0]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "ZORK, quux—blargh"
    second = "quux bace zork blargh"
    text = f"🙂 İ {generate_text(1, 50_000)} “{first}”! {generate_text(2, 50_000)} {second}"
    (row,) = score_toxicity(create_documents_df(spark, [text]), model).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs_df = add_conflicting_columns(
        table(spark, rows, SCHEMAS["documents"]), "score passages verdict"
    )
    (score,) = set(values(score_toxicity(docs_df, model), "score"))
    assert 0 < score < 0.1
    assert values(drop_toxic(docs_df, model), *docs_df.columns) == values(
        docs_df, *docs_df.columns
    )


def test_single_class_training_data_yields_zero_scores(spark):
    docs_df = create_documents_df(spark, [generate_toxic_text(1), generate_text(2)])
    single_class_model = fit_toxicity_model(
        docs_df, table(spark, [(0, 1, 1)], SCHEMAS["labels"])
    )
    assert values(score_toxicity(docs_df, single_class_model), "score") == [0, 0]


def test_sampling_respects_max_examples(spark):
    docs_df = create_documents_df(spark, ["x"] * 500)
    labels_df = spark.range(500).selectExpr("id AS doc_id", "1 AS toxic")
    assert (
        sample_labelled_examples(docs_df, labels_df, "toxic", max_examples=50).count()
        == 50
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path, samples):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(samples / "sf0.1", "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    sample_rows = read_sample_rows(samples / "sf0.1", "documents")
    texts = [
        (row["doc_id"], row["text"])
        for row in sample_rows
        if row["doc_id"] in true_labels
    ]
    # Invert the held-out labels so that any leakage into training would mislead the model.
    labels = [
        (doc_id, 1, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    rows = (
        toxicity_scores(spark, write_corpus(tmp_path, documents=texts, labels=labels))
        .filter("held_out")
        .collect()
    )

    assert {row.doc_id for row in rows} == held_out_ids
    assert np.mean([row.predicted for row in rows if true_labels[row.doc_id]]) >= 0.9
    assert (
        np.mean([row.predicted for row in rows if not true_labels[row.doc_id]]) <= 0.01
    )
    assert np.median([row.score for row in rows if not true_labels[row.doc_id]]) <= 0.02
