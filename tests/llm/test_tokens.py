"""Tests for tokenization, byte-pair encoding and token files, using ``tokenizers`` as the reference."""

import hashlib
import json
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from martsync.llm import tokenization
from martsync.llm.bpe import BytePairCodec, bpe_decode, bpe_encode
from martsync.llm.queries import bpe_round_trip, stored_tokens
from martsync.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_token_files,
    write_token_files,
)
from martsync.llm.tokenization import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    encode_with_reference_tokenizer,
    generate_text,
    read_sample_rows,
    table,
    tokenizer_path,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import values

ENCODED_SCHEMA = "doc_id long, ids array<int>"
FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "a", "aa", "the", "İ", "\u0301", "<|endoftext|>"]
) | st.text(max_size=4)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(str(path)), Encoder(path), BytePairCodec(path)


@pytest.fixture
def texts(samples):
    sample_texts = [
        row["text"] for row in read_sample_rows(samples / "sf0.001", "documents")
    ]
    return [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "ab" * 20_000, *sample_texts]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=4))
def test_encode_and_decode_match_reference(coders, batch):
    reference, encoder, codec = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in batch]
    assert encoder.encode(pa.array(batch)).to_pylist() == expected
    encoded = codec.encode(pa.array(batch))
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_tokenization_matches_reference_for_all_plain_character_pairs():
    characters = pa.array(map(chr, range(0x500)))
    plain_chars = characters.filter(
        pc.match_substring_regex(characters, tokenization.PLAIN_WORD)
    ).to_pylist()
    batch = [
        " ".join(first + second for second in plain_chars) for first in plain_chars
    ]
    assert Encoder(tokenizer_path()).encode(
        pa.array(batch)
    ).to_pylist() == encode_with_reference_tokenizer(batch)


def test_token_ids_are_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 4_000)
    encoder = Encoder(tokenizer_path())
    batch = [generate_text(seed) for seed in range(12)]
    assert [
        encoder.encode(pa.array(batch)[idx : idx + 1])[0].as_py() for idx in range(12)
    ] == encode_with_reference_tokenizer(batch)


def test_ignores_truncation_and_padding_in_tokenizer_config(tmp_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    tokenizer.enable_truncation(1)
    tokenizer.enable_padding(length=9)
    tokenizer.save(str(tmp_path / "cut.json"))
    for encoder_cls in (Encoder, BytePairCodec):
        assert encoder_cls(tmp_path / "cut.json").encode(
            pa.array([generate_text(1)])
        ).to_pylist() == encode_with_reference_tokenizer([generate_text(1)])


def test_rejects_unsupported_model_config(tmp_path):
    config = json.loads(tokenizer_path().read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(tmp_path / "other.json")


def test_bpe_round_trip_matches_reference(spark, tmp_path, texts):
    reference = Tokenizer.from_file(str(tokenizer_path()))
    result = bpe_round_trip(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    assert values(result, *result.columns) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in enumerate(encode_with_reference_tokenizer(texts))
    ]


def test_bpe_encode_and_decode_handle_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        table(spark, [(1, "A cat"), (1, "A cat"), (None, None)], SCHEMAS["documents"]),
        "ids",
    )
    assert values(
        docs_df.withColumn("ids", bpe_encode("text", tokenizer_path())), "ids"
    ) == [[], [320, 2368], [320, 2368]]
    encoded_df = table(
        spark, [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])], ENCODED_SCHEMA
    )
    assert values(
        encoded_df.select(bpe_decode("ids", tokenizer_path()).alias("text")), "text"
    ) == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


@given(
    st.lists(
        st.integers(0, 2**24 - 1) | st.sampled_from([0, 1, 255, 256, 65535, 65536])
    )
)
def test_rank_encoding_uses_minimal_bytes_and_round_trips(ranks):
    control, data = encode_ranks(np.array(ranks, np.uint32))
    assert (len(control), len(data)) == (
        (len(ranks) + 3) // 4,
        sum((rank.bit_length() + 7) // 8 for rank in ranks),
    )
    assert decode_ranks(control, data, len(ranks)).tolist() == ranks


def test_stores_documents_in_doc_id_order(spark, tmp_path, texts):
    result = stored_tokens(
        spark, write_corpus(tmp_path, documents=reversed(list(enumerate(texts))))
    )
    expected_ids = [[*ids, 2] for ids in encode_with_reference_tokenizer(texts)]
    assert values(result, *result.columns) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (ids, start) in enumerate(
            zip(expected_ids, accumulate(map(len, expected_ids), initial=0))
        )
    ]


def test_stores_edge_case_rows_using_frequency_ranks(spark, tmp_path):
    rows = [
        (5, [9, 9]),
        (None, [70_000]),
        (-3, None),
        (5, [9, 9]),
        (2**62, [4, 3]),
        (0, []),
    ]
    write_token_files(
        add_conflicting_columns(table(spark, rows, ENCODED_SCHEMA), "row start"),
        str(tmp_path),
        ids_per_file=2,
    )
    assert np.fromfile(tmp_path / "ranks.bin", "<u4").tolist() == [9, 3, 4, 70_000]
    assert values(read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids") == [
        (None, 0, [70_000]),
        (-3, 1, []),
        (0, 1, []),
        (5, 1, [9, 9]),
        (5, 3, [9, 9]),
        (2**62, 5, [4, 3]),
    ]


def test_distributes_skewed_doc_id_across_files(spark, tmp_path):
    encoded_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "array(1, 2) AS ids"
    )
    docs_per_file = values(
        write_token_files(encoded_df, str(tmp_path), ids_per_file=1_500), "documents"
    )
    assert sum(docs_per_file) == 9_000 and max(docs_per_file) < 1_500


def test_rejects_out_of_range_token_id(spark, tmp_path):
    with pytest.raises(PythonException, match="Token ids"):
        write_token_files(table(spark, [(1, [-1])], ENCODED_SCHEMA), str(tmp_path))
