"""Byte-pair encoding (BPE) and decoding of full texts, using a byte-level ``tokenizers`` vocabulary file.

Text is split on special tokens and then pre-tokenized into pieces: words, numbers, punctuation and whitespace. The
bytes of a piece form a doubly linked list of symbols, and a priority queue orders the candidate merges of adjacent
symbols by rank. The queue uses lazy deletion: a merge whose symbols have changed is skipped when popped. Encoding a
piece of n bytes therefore takes O(n log n) time. Decoding concatenates the bytes of each token id.

No shuffle is needed. The vocabulary is broadcast, and each worker caches the token ids of recent pieces.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode_outer
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from carequeue.llm.tasks import lengths_to_offsets, configure_workers
from carequeue.llm.tokenizing import DEFAULT_TOKENIZER

# Maps (left id, right id) to (rank, merged id).
Merges = Mapping[tuple[int, int], tuple[int, int]]

# Byte-level pre-tokenization regex, with placeholders for Unicode letters (L), numbers (N) and whitespace (S).
_PRETOKENIZE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_LAST_BMP_CHAR = chr(0xFFFF)
_NON_BMP_PATTERN = re.compile(f"[^\0-{_LAST_BMP_CHAR}]")
# Sentinel for a symbol that was merged into its neighbour, and for the positions past both ends of the list.
_NO_SYMBOL = -1
# Approximate per-worker cache size at which the cache is cleared, and the estimated Python overhead per entry.
_REMEMBERED_BYTES = 128 << 20
_BYTES_PER_ENTRY = 150


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary data needed for encoding and decoding. Its size is independent of the corpus.

    Attributes:
        byte_ids: The token id of each of the 256 byte values.
        merges: The rank and merged id of each merge.
        special_ids: The id of each special token. Special tokens are never split or merged.
        strings: The bytes of each token id, followed by an empty string used for all unknown ids.
        patterns: Pre-tokenization regexes: a faster one for Basic Multilingual Plane (BMP) text, and one for any text.
    """

    byte_ids: Sequence[int]
    merges: Merges
    special_ids: Mapping[str, int]
    strings: pa.Array
    patterns: tuple[str, str]

    @cached_property
    def encoder(self) -> Encoder:
        """The per-process encoder, cached for the lifetime of the vocabulary in that process."""
        return Encoder(self)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.strings) - 1
        strings = self.strings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), strings
        )
        joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE file, by default from ``$TOKENIZER_DIR``, ignoring its truncation and padding settings."""
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_bytes()
    )
    _validate_byte_level_bpe(config)
    ids = config["model"]["vocab"]
    byte_decoder = _build_byte_decoder()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = {
        (ids[left], ids[right]): (rank, ids[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    strings = [b""] * (max(*ids.values(), *special_ids.values()) + 2)
    for token, token_id in (ids | special_ids).items():
        strings[token_id] = (
            bytes(map(byte_decoder.get, token))
            if byte_decoder.keys() >= set(token)
            else token.encode()
        )
    byte_ids = [
        ids[character] for character in sorted(byte_decoder, key=byte_decoder.get)
    ]
    return Vocabulary(
        byte_ids,
        merges,
        special_ids,
        pa.array(strings, pa.large_binary()),
        _build_pretokenize_patterns(),
    )


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add the token ids of each text as an array of ints, without truncation, padding or BOS/EOS tokens.

    Null or empty text yields an empty array. A special token that appears in the text is encoded as its id. Merges of
    equal rank are applied leftmost first. All rows are preserved, including duplicates, and empty input yields empty
    output. All columns are preserved, except that an existing ``ids_column`` is overwritten.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encoder.encode(texts)

    configure_workers(documents.sparkSession)
    # Exploding a single-element array stops Spark from re-evaluating the UDF for each reference to the ids.
    return documents.withColumn(
        ids_column, explode_outer(F.array(arrow_udf(encode, "array<int>")(text_column)))
    )


def decode_texts(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the decoded text of each array of token ids, including special tokens.

    A null or empty array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes the
    replacement character. All rows and columns are preserved, except that an existing ``text_column`` is overwritten.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(ids)

    configure_workers(encoded.sparkSession)
    return encoded.withColumn(text_column, arrow_udf(decode, "string")(ids_column))


def merge_symbols(symbols: Sequence[int], merges: Merges) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost first on ties."""
    symbols, get_merge = [*symbols, _NO_SYMBOL], merges.get
    prev_links = list(range(-1, len(symbols) - 1))
    next_links = list(range(1, len(symbols) + 1))
    queue = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(queue)
    while queue:
        merge, pos = heappop(queue)
        right_pos = next_links[pos]
        is_stale = get_merge((symbols[pos], symbols[right_pos])) is not merge
        if is_stale:
            continue
        merged_id = merge[1]
        prev_pos = prev_links[pos]
        next_pos = next_links[right_pos]
        symbols[pos], symbols[right_pos] = merged_id, _NO_SYMBOL
        next_links[pos], prev_links[next_pos] = next_pos, pos
        if merge := get_merge((symbols[prev_pos], merged_id)):
            heappush(queue, (merge, prev_pos))
        if merge := get_merge((merged_id, symbols[next_pos])):
            heappush(queue, (merge, pos))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Encoder(dict[str, bytes]):
    """BPE encoder that doubles as a size-bounded cache from piece to packed token ids, computed on a cache miss."""

    def __init__(
        self, vocabulary: Vocabulary, remembered_bytes: int = _REMEMBERED_BYTES
    ) -> None:
        super().__init__()
        self._byte_ids = vocabulary.byte_ids
        self._merges = vocabulary.merges
        self._special = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in vocabulary.special_ids.items()
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._basic_piece, self._any_piece = map(re.compile, vocabulary.patterns)
        self._room = self._remembered_bytes = remembered_bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._pack(text or "") for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(buffer) // ids.itemsize for buffer in packed]), ids
        )

    def _pack(self, text: str) -> bytes:
        pattern = (
            self._basic_piece
            if text.isascii() or not _NON_BMP_PATTERN.search(text)
            else self._any_piece
        )
        return b"".join(
            self._special.get(segment)
            or b"".join(map(self.__getitem__, pattern.findall(segment)))
            for segment in self._any_special.split(text)
        )

    def __missing__(self, piece: str) -> bytes:
        if self._room < 0:
            self.clear()
            self._room = self._remembered_bytes
        symbols = [self._byte_ids[byte] for byte in piece.encode()]
        packed = self[piece] = array(
            "i", merge_symbols(symbols, self._merges)
        ).tobytes()
        self._room -= _BYTES_PER_ENTRY + len(symbols) + len(packed)
        return packed


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    component_types = (
        model.get("type"),
        pre_tokenizer.get("type"),
        (config["decoder"] or {}).get("type"),
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if component_types != ("BPE", "ByteLevel", "ByteLevel") or any(unsupported_options):
        raise ValueError(
            "only byte-level BPE vocabularies that leave a text as it is are supported"
        )


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes map to themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


@cache
def _build_pretokenize_patterns() -> tuple[str, str]:
    """Build the regexes with explicit character ranges from ``tokenizers``, as the classes vary by Unicode version."""
    characters = "".join(
        chr(0 if 0xD800 <= code_point < 0xE000 else code_point)
        for code_point in range(sys.maxunicode + 1)
    )
    runs = {
        name: [
            run
            for run, _ in Split(
                Regex(f"{char_class}+"), "removed", invert=True
            ).pre_tokenize_str(characters)
        ]
        for name, char_class in _CHAR_CLASSES.items()
    }

    def format_ranges(name: str, max_char: str) -> str:
        return "".join(
            f"{re.escape(run[0])}-{re.escape(run[-1])}"
            for run in runs[name]
            if run[0] <= max_char
        )

    return tuple(
        _PRETOKENIZE_PATTERN.format(
            **{name: format_ranges(name, max_char) for name in runs}
        )
        for max_char in (_LAST_BMP_CHAR, characters[-1])
    )
