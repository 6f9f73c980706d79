"""Vectorized word tokenization. Texts are split on ASCII whitespace, and only A-Z is lowercased."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts, flattened in text order.

    Attributes:
        distinct: The distinct words, so that per-word processing runs only once.
        codes: The index into ``distinct`` of each word occurrence.
        rows: The text index of each word occurrence.
        counts: The word count of each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split full texts into words. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(trimmed.filter(has_words)))
    counts = np.zeros(len(texts), np.int64)
    counts[has_words] = pc.list_value_length(word_lists).to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.repeat(np.arange(len(texts)), counts),
        counts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
