"""Byte-level BPE tokenization of full texts, with a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carequeue.llm.tasks import lengths_to_offsets
from carequeue.llm.words import hash_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its cache once the cached words and token ids exceed this many bytes.
_REMEMBERED_BYTES = 28 << 20
_WORDS_PER_CALL = 32
# UTF-8 lead bytes that can start a whitespace or control character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` JSON definition, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    spans_words = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if (
        not splits_words
        or spans_words
        or config["normalizer"]
        or config["truncation"]
        or config["padding"]
    ):
        raise ValueError(
            "only byte-level tokenizers that neither change a text nor join its words are supported"
        )
    return definition


class WordCachingEncoder:
    """Encoder that produces exactly the same ids as the underlying tokenizer, several times faster.

    Supported tokenizers never merge across a space that precedes a visible character. Texts are split into words at
    those spaces, and each word's token ids are cached the first time it is seen.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the ``len(texts) + 1`` text offsets. Null texts are treated as empty."""
        words, word_offsets = self._cut(texts)
        words = words.dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        token_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[word_offsets]

    def _forget(self) -> None:
        # The cache is stored in arrays and looked up by sorted hash. A dict would use ten times the memory.
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )
        self._hashes, self._places = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into UTF-8 words. Return the flattened words and the ``len(texts) + 1`` offsets into them."""
        encoded = texts.fill_null("").cast(pa.large_binary())
        content = b"".join(encoded.to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy())
        byte_values = np.frombuffer(content, np.uint8)
        space_indices = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[
            space_indices[self._begins_word[byte_values[space_indices + 1]]]
        ] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_offsets)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        hashes = hash_strings(words)
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices = np.zeros(len(words), np.int32)
        is_new = np.ones(len(words), bool)
        if len(self._words):
            cache_indices[hash_order] = self._places.take(slots, mode="clip")
            is_new = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )

        new_words = words.filter(is_new)
        is_new_sorted = is_new[hash_order]
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._hashes = np.insert(
            self._hashes, slots[is_new_sorted], hashes[hash_order[is_new_sorted]]
        )
        self._places = np.insert(
            self._places, slots[is_new_sorted], cache_indices[hash_order[is_new_sorted]]
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, self._ids_of(new_words)])
        return cache_indices

    def _ids_of(self, words: pa.Array) -> pa.Array:
        lines = self._lines(words.to_numpy(zero_copy_only=False))
        token_ids = np.concatenate([np.empty(0, np.uint32), *map(self._ask, lines)])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.LargeListArray.from_arrays(offsets, token_ids)

    def _ask(self, line: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [line.decode()], add_special_tokens=False
            )[0].ids,
            np.uint32,
        )

    def _lines(self, words: np.ndarray) -> list[bytes]:
        """Join words into lines to amortize per-call overhead, only where the tokenizer would split them again."""
        prefixes = words.astype("S2").view(np.uint8).reshape(-1, 2)
        joins_previous = (prefixes[:, 0] == ord(" ")) & self._begins_word[
            prefixes[:, 1]
        ]
        joins_previous[::_WORDS_PER_CALL] = False
        return [
            b"".join(words[start:end])
            for start, end in pairwise([*np.flatnonzero(~joins_previous), len(words)])
        ]


@dataclass(frozen=True)
class SharedTokenizer:
    """Broadcastable tokenizer definition. Workers reuse the encoder across tasks and free it with the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> WordCachingEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return WordCachingEncoder(self.definition)
