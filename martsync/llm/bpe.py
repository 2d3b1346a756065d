"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and the corresponding decoder.

The distinct words in each batch of a partition are concatenated into one linked list of symbols. An
index maps each mergeable pair, identified by its rank, to all its positions. Merges are applied in
ascending rank order, each at all its positions at once, and only the pairs adjacent to a merge are
reindexed. The cost therefore scales with the number of merges applied, not words times ranks.

The ``tokenizers`` library performs no merges here. It only normalises and pre-tokenizes uncommon
characters, so that its Unicode tables apply.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from martsync.llm.tokenization import Encoder, iter_text_batches
from martsync.llm.workers import make_arrow_udf, build_list_array, get_list_offsets

NO_SYMBOL = -1
# The byte-level alphabet uses code points below this value. Placeholders for added tokens start here.
FIRST_PLACEHOLDER = 0x200


def bpe_encode(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Encode text as token ids, matching ``tokenizers`` without special tokens, truncation or padding.

    Null and empty texts yield an empty array. Rows are encoded independently, so duplicates get the same ids
    and an empty table stays empty. When pairs of the same rank overlap, the leftmost is merged. Raises
    ``ValueError`` if the file does not define a byte-level BPE model.
    """
    return BytePairCodec(tokenizer_path).column(text)


def bpe_decode(ids: Column | str, tokenizer_path: str | Path) -> Column:
    """Decode ``ids`` to text, keeping special tokens. Unknown and null ids are skipped; null input yields ``''``."""
    broadcast_codec = SparkSession.active().sparkContext.broadcast(
        BytePairCodec(tokenizer_path)
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return make_arrow_udf(decode, "string")(ids)


class Merges:
    """BPE merge rules stored as arrays: the left, right and merged ids by rank, and a pair-to-rank lookup."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        keys = self.rules[:, 0] << 32 | self.rules[:, 1]
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the mergeable pairs, and the ranks of those pairs."""
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        is_mergeable = self._keys[indices] == keys
        return is_mergeable, self._ranks[indices[is_mergeable]]


class PairIndex:
    """Words stored as a linked list of symbols, with the positions of every mergeable pair indexed by rank.

    A pair's position is that of its left symbol. Entries invalidated by an earlier merge are deleted
    lazily: they stay in the index and are skipped when their rank is processed.
    """

    def __init__(
        self, merges: Merges, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(symbols)
        self._merges, self._offsets = merges, offsets
        self._symbols = np.append(symbols.astype(np.int64), NO_SYMBOL)
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before[offsets] = self._after[offsets - 1] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(np.arange(sentinel, dtype=np.int32))

    def merge_all(self) -> pa.ListArray:
        """Apply every merge, lowest rank first, and return the token ids of each word."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(rank, np.concatenate(self._positions.pop(rank)))
        remaining = np.flatnonzero(self._symbols != NO_SYMBOL)
        return build_list_array(
            self._symbols[remaining].astype(np.int32),
            np.diff(remaining.searchsorted(self._offsets)),
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._after[positions]
        next_positions = self._after[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, NO_SYMBOL
        self._after[positions], self._before[next_positions] = next_positions, positions
        self._enter(np.concatenate([self._before[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps by keeping every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        is_mergeable, ranks = self._merges.find(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        positions = positions[is_mergeable][order]
        ranks = ranks[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])


class BytePairCodec(Encoder):
    """Encodes and decodes batches of texts with a byte-level BPE model."""

    def __init__(self, tokenizer_path: str | Path) -> None:
        super().__init__(tokenizer_path)
        definition = json.loads(self.definition)
        _check_supported(definition)
        model = definition["model"]
        added_tokens = self.added_tokens
        self._merges = Merges(model)
        self._placeholders = {
            content: chr(FIRST_PLACEHOLDER + i)
            for i, content in enumerate(added_tokens)
        }
        self._inner_ids = _build_symbol_table(model["vocab"], "", added_tokens)
        self._final_ids = _build_symbol_table(
            model["vocab"], model["end_of_word_suffix"] or "", added_tokens
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def encode_whole(self, texts: pa.Array) -> pa.ListArray:
        pieces = (
            [list(self._split(text)) for text in batch]
            for batch in iter_text_batches(texts)
        )
        return self.encode_split(
            pa.chunked_array(pieces, pa.list_(pa.string())).combine_chunks()
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        joined = pc.binary_join(build_list_array(pieces, [len(pieces)]), "")[0].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = np.cumulative_sum(
            pc.utf8_length(pieces).to_numpy(), include_initial=True
        )
        symbols = self._inner_ids[code_points]
        word_ends = offsets[offsets > 0] - 1
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        return PairIndex(self._merges, symbols, offsets).merge_all()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        id_lists = id_lists.fill_null([]) if id_lists.null_count else id_lists
        ids = id_lists.flatten().fill_null(NO_SYMBOL).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = get_list_offsets(id_lists)
        if tokens.null_count:
            offsets = np.flatnonzero(tokens.is_valid()).searchsorted(offsets)
        known_tokens = build_list_array(tokens.drop_null(), np.diff(offsets))
        if self.tokenizer.decoder is None:
            return pc.binary_join(known_tokens, " ")
        return pa.array(
            map(self.tokenizer.decoder.decode, known_tokens.to_pylist()), pa.string()
        )

    @cached_property
    def _added_token(self) -> re.Pattern:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def _split(self, text: str) -> Iterator[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for part in self._added_token.split(text):
            if part in self._placeholders:
                yield self._placeholders[part]
            elif part:
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                yield from (
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )


def _build_symbol_table(
    vocab: dict[str, int], suffix: str, added_tokens: dict[str, int]
) -> np.ndarray:
    """Map code points to token ids for each byte-level character (with ``suffix`` appended) and each placeholder."""
    table = np.array(
        [NO_SYMBOL] * FIRST_PLACEHOLDER + list(added_tokens.values()), np.int32
    )
    for char in ByteLevel.alphabet():
        table[ord(char)] = vocab[char + suffix]
    return table


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer is not a byte-level BPE model")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
