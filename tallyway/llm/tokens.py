"""Tokenization from a `tokenizers` file, with a per-worker cache of each word's token ids."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tallyway.llm.buffers import (
    buffers_to_binary,
    slice_by_weight,
    binary_to_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from tallyway.llm.sharing import share

SLICE_BYTES = 1 << 19
CACHE_SLOT_BITS = 20
CACHED_IDS = 6 << 20

# Config of a lowercasing word tokenizer. With this config, each word is tokenized independently of its context.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORDWISE_ADDED_TOKENS = {"<|startoftext|>", "<|endoftext|>"}
# Words of lowercase Latin letters, which the config above neither changes nor splits.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"

_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_KEY_MIX = np.random.default_rng(0).integers(
    1 << 64, size=3, dtype=np.uint64
) | np.uint64(1)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an `Encoder` that each Python worker reuses across tasks. Only the tokenizer file is sent."""
    return share(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )


def _split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words and return the normalized bytes, word start offsets and word lengths.

    A period or comma after a letter starts a new word, and the initial capital of an alphabetic word is
    lowercased. This reduces the number of distinct words without changing their token ids.
    """
    is_non_space = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    is_lower = data - np.uint8(ord("a")) < 26
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] != is_non_space[1:]) | (
        is_lower[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
    ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1
    capitals = np.flatnonzero(
        is_boundary[:-2] & (data[:-1] - np.uint8(ord("A")) < 26) & is_lower[1:]
    )
    data = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    data[capitals] += ord("a") - ord("A")
    return data, starts, ends - starts


def _compute_word_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each word's first `_KEY_BYTES` bytes into three integers, padded with spaces, which no word contains."""
    windows = np.ndarray(
        len(data) - _KEY_BYTES + 1,
        f"V{_KEY_BYTES}",
        data ^ np.uint8(ord(" ")),
        strides=(1,),
    )
    return windows[starts].view(np.uint64).reshape(-1, 3) & _KEY_MASKS.take(
        lengths, axis=0, mode="clip"
    )


class _WordCache:
    """A fixed-size, direct-mapped cache from words to token ids. Cache misses fall back to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._slots = np.zeros((1 << CACHE_SLOT_BITS, 4), np.uint64)
        self._ids = np.empty(CACHED_IDS, np.uint32)
        self._used = 0

    def lookup(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        if self._used > CACHED_IDS - SLICE_BYTES:
            self._slots[:], self._used = 0, 0
        keys = _compute_word_keys(data, starts, lengths)
        slots = (
            (keys ^ (keys >> np.uint64(29))) @ _KEY_MIX
            >> np.uint64(64 - CACHE_SLOT_BITS)
        ).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        key_diff = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        misses = np.flatnonzero((key_diff != 0) | (lengths > _KEY_BYTES))
        packed_spans = entries[:, 3].astype(np.int64)
        missed_words = buffers_to_binary(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        packed_spans[misses] = self._learn(missed_words)
        cacheable = misses[lengths[misses] <= _KEY_BYTES]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [keys[to_insert], packed_spans[to_insert].view(np.uint64)]
        )
        counts = packed_spans & 0xFFFFFFFF
        return self._ids.take(concat_ranges(packed_spans >> 32, counts)), counts

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize `words` and store their ids. Return each word's offset (upper 32 bits) and count (lower 32)."""
        dict_encoded = words.dictionary_encode()
        unique_words = np.array(
            [
                word.decode(errors="replace")
                for word in dict_encoded.dictionary.to_numpy(False)
            ],
            object,
        )
        is_plain = pc.match_substring_regex(
            pa.array(unique_words, pa.string()), _PLAIN_WORD
        ).to_numpy(False)
        packed_spans = np.empty(len(unique_words), np.int64)
        for tokenizer, mask in (
            (self._model_only, is_plain),
            (self._tokenizer, ~is_plain),
        ):
            encoding = tokenizer.encode(
                unique_words[mask].tolist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=mask.sum()
            )
            offsets = self._used + lengths_to_offsets(counts)
            if offsets[-1] > len(self._ids):
                self._ids = np.resize(self._ids, offsets[-1])
            self._ids[self._used : offsets[-1]], self._used = encoding.ids, offsets[-1]
            packed_spans[mask] = offsets[:-1] << 32 | counts
        return packed_spans[dict_encoded.indices.to_numpy()]


class Encoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id` to each.

    Tokenizers known to encode words independently use a word cache; all others encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._json, self._end_id = tokenizer_json, end_id
        config = json.loads(tokenizer_json)
        added_tokens = {token["content"] for token in config["added_tokens"]}
        self._wordwise = added_tokens <= _WORDWISE_ADDED_TOKENS and all(
            config[key] == _WORDWISE[key] for key in _WORDWISE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a column of UTF-8 bytes. Return little-endian 32-bit token ids and each text's offset into them."""
        ids, offsets = (
            self._by_words(texts) if self._wordwise else self._by_texts(texts)
        )
        return np.insert(
            ids.astype("<u4", copy=False), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in decoded
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_tokens) for text_tokens in ids]
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = binary_to_buffers(texts)
        data, starts, lengths = _split_words(data, offsets)
        results = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for word_slice in slice_by_weight(lengths, SLICE_BYTES):
            start = starts[word_slice.start]
            end = starts[word_slice.stop - 1] + lengths[word_slice.stop - 1]
            results.append(
                self._cache.lookup(
                    data[start : end + _KEY_BYTES],
                    starts[word_slice] - start,
                    lengths[word_slice],
                )
            )
        ids, counts = map(np.concatenate, zip(*results))
        return ids, lengths_to_offsets(counts)[np.searchsorted(starts, offsets)]
