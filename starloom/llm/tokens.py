"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.batches import (
    Batches,
    to_binary_array,
    blocks,
    byte_view,
    enumerate_lists,
    lengths_to_offsets,
)
from starloom.llm.documents import text_or_empty

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BLOCK_BYTES = 1 << 22
_MAX_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 128


def token_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `max_length` tokens are split. The first piece holds the remainder, so all later pieces
    are full. `start` is the piece's token offset in the document, and `ids` holds its token ids as little-endian
    32-bit integers. `tokenizer_file` is a `tokenizers` JSON file and only needs to be readable on the driver.

    A null or empty text produces just `eos_id`. Rows with null ids and duplicate rows are treated as separate
    documents. Other columns are ignored. Empty input returns an empty result.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for block in blocks(batches, "text", _BLOCK_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            doc_idx, piece_idx = enumerate_lists(-(-doc_lengths // max_length))
            first_piece_length = (doc_lengths[doc_idx] - 1) % max_length + 1
            length = np.where(piece_idx == 0, first_piece_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": first_piece_length + piece_idx * max_length - length,
                    "length": length,
                    "ids": to_binary_array(ids, lengths_to_offsets(length)),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    A byte-level tokenizer never merges across a word's leading space, so each distinct word is encoded once and
    cached, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_at_spaces(config)
        self._words = self._word_ids = pa.array([], pa.binary())

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        self._opens_word[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        if not self._by_word:
            id_lists = self._ids_of(texts.to_pylist())
            return np.fromiter(
                chain.from_iterable(id_lists), _TOKEN_ID_DTYPE
            ), lengths_to_offsets(np.array([len(ids) for ids in id_lists]))

        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        # A text's trailing space must not become the leading space of the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        words = to_binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = byte_view(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(_TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words` as raw bytes, encoding any cache misses.

        A full cache retains its oldest entries, since common words tend to be seen first.
        """
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words = self._words[: _MAX_CACHED_WORDS // 2]
            self._word_ids = self._word_ids[: len(self._words)]
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per tokenizer call, then split the ids by word using each token's byte length."""
        data, offsets = byte_view(words)
        starts = offsets[:-1]
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        can_concat = (
            (np.diff(offsets) > 1)
            & (data[starts] == 0x20)
            & self._opens_word[second_bytes]
        )
        can_concat[::_WORDS_PER_CALL] = False
        bounds = [*starts[~can_concat].tolist(), len(data)]
        buffer = data.tobytes()
        chunks = [
            buffer[start:stop].decode() for start, stop in zip(bounds, bounds[1:])
        ]
        ids = np.fromiter(chain.from_iterable(self._ids_of(chunks)), _TOKEN_ID_DTYPE)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_compatible = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        bool(is_byte_level) and added_tokens_compatible and config["normalizer"] is None
    )
