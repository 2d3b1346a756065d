"""Tests for the pipeline on a synthetic corpus and for every query on empty tables."""

import pytest

import corpus_pipeline
from martsync.llm import queries
from martsync.llm.corpus import read_table
from martsync.workspace import materialize
from tests.llm.support import (
    encode_with_reference_tokenizer,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import values

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 1_500 if doc_id == 0 else 120)
    for doc_id in range(300)
}
LOW_QUALITY_DOCS = {
    300: None,
    301: "",
    302: "too short",
    303: "again and " * 60,
    304: generate_text(304).replace(" ", " | "),
}
TOXIC_DOCS = {doc_id: generate_toxic_text(doc_id) for doc_id in range(400, 450)}
DUPLICATE_DOCS = {
    500: CLEAN_DOCS[0] + " more",
    501: CLEAN_DOCS[1].upper(),
    **dict.fromkeys(range(502, 680), CLEAN_DOCS[2]),
}


@pytest.fixture
def corpus(spark, tmp_path):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in texts
        if doc_id % 4
    ]
    return write_corpus(
        tmp_path, documents=[*texts.items(), (7, CLEAN_DOCS[7])], labels=labels
    )


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, corpus):
    docs_df = add_conflicting_columns(
        read_table(spark, corpus, "documents"),
        "kept score label toxic fingerprint ids _salt",
    )
    columns = docs_df.columns
    expected_ids = set(CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS)
    for (name, stage), removed_docs in zip(
        corpus_pipeline.STAGES, (LOW_QUALITY_DOCS, TOXIC_DOCS, DUPLICATE_DOCS)
    ):
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        expected_ids = expected_ids - set(removed_docs)
        assert (set(values(docs_df, "doc_id")), docs_df.columns) == (
            expected_ids,
            columns,
        )


def test_pipeline_packs_each_clean_document_once(spark, corpus):
    chunks = values(corpus_pipeline.run(spark, corpus), "doc_id", "piece", "ids")
    assert [doc_id for doc_id, chunk_idx, _ in chunks if chunk_idx == 0] == list(
        CLEAN_DOCS
    )
    expected = [
        token
        for ids in encode_with_reference_tokenizer(CLEAN_DOCS.values())
        for token in (*ids, 0)
    ]
    assert [token for _, _, ids in chunks for token in ids] == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.archived_pages,
        queries.packed_pieces,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.stored_tokens,
        queries.similar_vectors,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
