"""Tokenize text with the ``tokenizers`` library, deduplicating words first when that gives identical ids."""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from martsync.llm.expressions import sanitize_text
from martsync.llm.workers import make_arrow_udf, build_list_array, get_list_offsets

REMEMBERED_BYTES = 16 * 2**20
CHUNK_BYTES = 2**14
IDS = pa.list_(pa.int32())

# Pipeline of a tokenizer that lowercases and discards whitespace. No step uses context across whitespace.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin and basic Cyrillic characters, which are unchanged by NFC and stable across Unicode versions.
PLAIN_WORD = r"^[!-~\x{A1}-\x{17F}\x{400}-\x{45F}]*$"

# Byte-level models map printable bytes to themselves and the rest to consecutive code points from U+0100.
INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = "".join(
    chr(0x100 + INVISIBLE_BYTES.index(b) if b in INVISIBLE_BYTES else b)
    for b in range(256)
)


def encode_text(
    text: Column | str, tokenizer_file: str | Path, eos_id: int | None = None
) -> Column:
    """Return token ids without special tokens, truncation or padding, appending ``eos_id`` if given.

    Null text is treated as empty. The tokenizer file is read on the driver and broadcast to the executors.
    """
    return Encoder(tokenizer_file).column(text, eos_id)


class Encoder:
    """Encodes blocks of texts in a Python worker.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids.
    The encoder then caches the ids of the first words it sees, up to ``REMEMBERED_BYTES``, and
    encodes uncached words once per block. The library spends most of its time tracking offsets
    during pre-tokenization, so words matching ``PLAIN_WORD`` are pre-tokenized in bulk here and passed
    directly to its model. Other words, and all text for other tokenizer types, use the full pipeline.
    """

    def __init__(self, tokenizer_file: str | Path) -> None:
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._wordwise = _supports_per_word_encoding(config)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], IDS)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task; by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def column(self, text: Column | str, eos_id: int | None = None) -> Column:
        # Workers reuse broadcast values, so the word cache persists across tasks.
        broadcast_encoder = SparkSession.active().sparkContext.broadcast(self)

        def encode(texts: pa.Array) -> pa.Array:
            ids = broadcast_encoder.value.encode(texts.cast(pa.string()))
            return ids if eos_id is None else _append_eos(ids, eos_id)

        return make_arrow_udf(encode, "array<int>")(sanitize_text(text))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._wordwise:
            return self.encode_whole(texts)
        words = pc.ascii_split_whitespace(texts)
        return _concat_part_ids(self._look_up(words.flatten()), words)

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        """Encode arbitrary texts with the full tokenizer pipeline."""
        encode = self.tokenizer.encode_batch_fast
        return _encode_in_batches(
            texts,
            lambda batch: [enc.ids for enc in encode(batch, add_special_tokens=False)],
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode normalized byte-level pre-tokens using only the tokenizer's model."""
        tokenize = self.tokenizer.model.tokenize
        return _encode_in_batches(
            pieces,
            lambda batch: [[token.id for token in tokenize(piece)] for piece in batch],
        )

    def encode_split(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each list of pre-tokens into a single list of token ids."""
        dict_array = pieces.flatten().dictionary_encode()
        return _concat_part_ids(
            self.encode_pieces(dict_array.dictionary).take(dict_array.indices), pieces
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        if dict_array.dictionary.nbytes + ids.nbytes <= REMEMBERED_BYTES:
            self._words, self._word_ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        for token in self.added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        needs_fallback = pc.invert(is_plain)
        ids = [
            self.encode_split(_pretokenize_plain_words(words.filter(is_plain))),
            self.encode_whole(words.filter(needs_fallback)),
        ]
        return pa.concat_arrays(ids).take(
            pc.rank(needs_fallback, tiebreaker="first").to_numpy() - 1
        )


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield ``texts`` in batches of about ``CHUNK_BYTES`` to limit the number of live Python objects."""
    batch_size = 1 + CHUNK_BYTES * len(texts) // (texts.nbytes + 1)
    return (
        texts[start : start + batch_size].to_numpy(False).tolist()
        for start in range(0, len(texts), batch_size)
    )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    chunks = (
        build_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )
        for ids in map(encode, iter_text_batches(texts))
    )
    return pa.chunked_array(chunks, IDS).combine_chunks()


def _pretokenize_plain_words(words: pa.Array) -> pa.ListArray:
    """Split plain words into byte-level pre-tokens. Internally, spaces delimit pre-tokens and newlines delimit words."""
    charmap = "".join(
        chr(byte) if byte in b" \n" else char for byte, char in enumerate(BYTE_LETTERS)
    )
    chunks = (
        " ".join(regex.findall(rf"{PIECE}|\n", "\n".join(batch).lower()))
        for batch in iter_text_batches(words)
    )
    mapped = pa.array(
        (
            codecs.charmap_decode(chunk.encode(), "strict", charmap)[0]
            for chunk in chunks
        ),
        pa.string(),
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.split_pattern(mapped, "\n").flatten())
    )


def _concat_part_ids(ids: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-part ``ids`` into one list for each row of ``parts``."""
    return pa.ListArray.from_arrays(
        get_list_offsets(ids)[get_list_offsets(parts)], ids.flatten()
    )


def _append_eos(ids: pa.ListArray, eos_id: int) -> pa.ListArray:
    offsets = get_list_offsets(ids)
    return build_list_array(
        np.insert(ids.flatten().to_numpy(), offsets[1:], eos_id), np.diff(offsets) + 1
    )


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORDWISE_SPLITTERS
        and not any(
            token["normalized"] or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
